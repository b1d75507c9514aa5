"""Contribution sums that can be added to and subtracted from, and the summaries made of them.

Counts and sums of separate sets of rows add up, and the sums of rows that were
replaced can be taken off again. First and last periods and distinct counts cannot
be taken back, so the sums are kept per period, and per member of an employer: a
period or member whose count falls to zero no longer counts. Each kind of sums
holds what its summary needs. ``ROW_KEY``, a hash of the grain, is what a row is
looked up by; rows that happen to share one are only looked up together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.functions.aggregates import ratio
from benefitlake.functions.dates import lit_date, period_start
from benefitlake.operators.pension.summaries import (
    EMPLOYER_KEYS,
    MEMBER_KEYS,
    join_on_keys_null_safe,
    member_summary_columns,
    month_range,
    with_period_range,
)

MEMBER_PERIODS = [*MEMBER_KEYS, "contribution_period"]
EMPLOYER_PERIODS = [*EMPLOYER_KEYS, "contribution_period"]
EMPLOYER_MEMBERS = [*EMPLOYER_KEYS, "cpr_number"]
NEEDED = {
    tuple(MEMBER_PERIODS): ("n", "total", "late", "days_if_late", "anomalies"),
    tuple(EMPLOYER_PERIODS): ("n", "total", "employer", "employee", "late", "days"),
    tuple(EMPLOYER_MEMBERS): ("n",),
}
ROW_KEY = "row_key"
MONEY, WHOLE = "decimal(28,2)", "bigint"


def contribution_sums(came: DataFrame, went: DataFrame | None, grain: list[str]) -> DataFrame:
    """Sums of enriched contributions per ``grain``, less those of the rows that ``went``.

    Each amount has a count of its non-NULL values beside it, since a sum of none is NULL and not zero.
    """
    values = {
        "total": (F.col("total_amount"), MONEY),
        "employer": (F.col("employer_amount"), MONEY),
        "employee": (F.col("employee_amount"), MONEY),
        "days": (F.col("days_late"), WHOLE),
        "days_if_late": (F.when(F.col("is_late"), F.col("days_late")).otherwise(0), WHOLE),
    }
    flags = {"n": F.lit(True), "late": F.col("is_late"), "anomalies": F.col("is_anomaly")}
    needed = NEEDED[tuple(grain)]
    values, flags = ({name: of[name] for name in of if name in needed} for of in (values, flags))
    flags |= {f"n_{name}": value.isNotNull() for name, (value, _) in values.items()}

    def measured(rows: DataFrame, sign: int) -> DataFrame:
        amounts = [(F.coalesce(v.cast(kind), F.lit(0)) * sign).cast(kind).alias(name) for name, (v, kind) in values.items()]
        return rows.select(*grain, *amounts, *[F.when(flag, sign).otherwise(0).cast(WHOLE).alias(name) for name, flag in flags.items()])

    rows = measured(came, 1)
    return added_up([rows if went is None else rows.unionAll(measured(went, -1))], grain)


def added_up(parts: list[DataFrame], grain: list[str]) -> DataFrame:
    """One row per ``grain`` with the sums of all ``parts``."""
    rows = reduce(DataFrame.unionByName, [part.drop(ROW_KEY) for part in parts])
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in grain]
    return rows.groupBy(*grain).agg(*sums).withColumn(ROW_KEY, F.xxhash64(*grain))


def without_zeros(change: DataFrame, grain: list[str]) -> DataFrame:
    """The sums that change anything; those of rows that came and went alike are all zero."""
    return change.where(reduce(Column.__or__, [F.col(c) != 0 for c in change.columns if c not in (*grain, ROW_KEY)]))


def _sum(name: str) -> Column:
    """The sum of an amount: NULL without any non-NULL value."""
    return F.when(F.sum(f"n_{name}") > 0, F.sum(name))


def first_recent_month(as_of: dt.date) -> dt.date:
    """The first month that begins within the six months up to ``as_of``."""
    month = as_of.year * 12 + as_of.month - 1 - 6 + (as_of.day > 1)
    return dt.date(month // 12, month % 12 + 1, 1)


def member_summary(periods: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The member contribution summary from sums per member and period."""
    recent = F.coalesce(period_start(F.col("contribution_period")) >= lit_date(first_recent_month(as_of)), F.lit(False))
    value = F.when(F.col("n_total") > 0, F.col("total"))
    grouped = periods.groupBy(*MEMBER_KEYS).agg(
        F.sum("n").alias("total_contributions"),
        _sum("total").cast(MONEY).alias("lifetime_contribution_value"),
        ratio(F.sum("total"), F.sum("n_total")).alias("avg_contribution_amount"),
        *month_range(),
        F.sum("late").alias("late_payment_count"),
        ratio(F.sum("days_if_late"), F.sum("n_days_if_late")).alias("avg_days_late"),
        F.sum("anomalies").alias("anomaly_count"),
        F.sum(F.when(recent, value).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias("recent_6m_contributions"),
    )
    return member_summary_columns(with_period_range(grouped, periods, MEMBER_KEYS), run_ts)


def employer_totals(periods: DataFrame, members: DataFrame) -> DataFrame:
    """Counts and sums of each employer, from sums per period and per member."""
    totals = periods.groupBy(*EMPLOYER_KEYS).agg(
        F.sum("n").alias("n"),
        _sum("total").cast(MONEY).alias("sum_total"),
        F.sum("n_total").alias("n_total"),
        _sum("employer").cast(MONEY).alias("sum_employer"),
        _sum("employee").cast(MONEY).alias("sum_employee"),
        F.sum("late").alias("late"),
        _sum("days").alias("sum_days"),
        F.sum("n_days").alias("n_days"),
        F.min("contribution_period").alias("first_contribution_period"),
        F.max("contribution_period").alias("last_contribution_period"),
        F.count("contribution_period").alias("periods_with_contributions"),
    )
    reach = members.groupBy(*EMPLOYER_KEYS).agg(F.count("cpr_number").alias("unique_members"))
    return join_on_keys_null_safe(totals, reach, EMPLOYER_KEYS)
