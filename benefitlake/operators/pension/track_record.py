"""The payment record behind each contribution, as it was known before the contribution's period began."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlake.defaults import GRACE_DAYS
from benefitlake.functions.dates import due_date, period_start, utc_day
from benefitlake.sources.tables import by_sharing, latest_per_key

RECORD = ["employer_contributions", "employer_late", "member_contributions", "member_late"]


def late_payment_features(contributions: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per contribution: its own lateness, and how many contributions of its employer and member were known, and late.

    Only rows created before the period's first day count, so nothing that a
    forecast could not have known reaches the features. A NULL id has no record.
    """
    return with_record(contributions, grace_days).where("counted").select(
        "contribution_id", "cpr_number", "cvr_number", "period_start", "is_late", *RECORD
    )


def with_record(contributions: DataFrame, grace_days: int = GRACE_DAYS, kept: Sequence[str] = ()) -> DataFrame:
    """The record behind each row with a valid period, beside the columns ``kept``.

    Rows that are ``counted`` are one for each contribution id, and those ``given``
    are the rows of ``contributions``; most are both. Periods begin with a month,
    so an employer's record is summed once per month and meets the rows as one small
    row each. A person has few contributions, so these are gone through in order.
    """
    start = period_start(F.col("contribution_period"))
    late = F.coalesce(F.col("payment_date") > due_date(start, grace_days), F.lit(False))
    facts = contributions.select(
        "contribution_id", "cpr_number", "cvr_number", start.alias("period_start"), late.alias("is_late"),
        # The first month that begins after the row was created.
        F.add_months(F.trunc(utc_day(F.col("created_at")), "month"), 1).alias("known_from"),
        *kept,
    )
    alone, shared = by_sharing(facts, "contribution_id")
    one = latest_per_key(shared, "contribution_id", ["known_from"])
    parts = [(alone, True, True), (shared, False, True), (one, True, False)]
    # Stored once, as both records and the result read it.
    facts = reduce(
        DataFrame.unionByName, [rows.withColumns({"counted": F.lit(c), "given": F.lit(g)}) for rows, c, g in parts]
    ).checkpoint()
    employers = _record(facts.where("counted"), "cvr_number", "employer")
    result = _member_record(facts).join(employers, ["cvr_number", "period_start"], "left")
    # A row created before its own period began is no part of its own record.
    own = F.when(F.col("known_from") <= F.col("period_start"), 1).otherwise(0)
    return result.withColumns(
        {
            f"{name}_{what}": F.greatest(F.col(f"{name}_{what}") - part, F.lit(0)).cast("bigint")
            for name in ("employer", "member")
            for what, part in (("contributions", own), ("late", own * F.col("is_late").cast("int")))
        }
    )


def _member_record(facts: DataFrame) -> DataFrame:
    """Facts with a period, and their member's rows and late rows known when it began; NULL without a member."""
    known, late = F.col("counted").cast("int"), (F.col("counted") & F.col("is_late")).cast("int")
    # Each row is met when it becomes known and, after all rows known by then, when its period begins.
    met = F.array(
        F.struct(F.col("known_from").alias("_at"), F.lit(False).alias("_asks"), known.alias("_rows"), late.alias("_late")),
        F.struct(F.col("period_start").alias("_at"), F.lit(True).alias("_asks"), F.lit(0).alias("_rows"), F.lit(0).alias("_late")),
    )
    so_far = Window.partitionBy("cpr_number").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    someone = facts.where("cpr_number IS NOT NULL").repartition("cpr_number").select("*", F.inline(met)).where("_at IS NOT NULL")
    recorded = someone.withColumns({"member_contributions": F.sum("_rows").over(so_far), "member_late": F.sum("_late").over(so_far)})
    nobody = facts.where("cpr_number IS NULL AND period_start IS NOT NULL")
    return recorded.where("_asks").drop("_at", "_asks", "_rows", "_late").unionByName(nobody, allowMissingColumns=True)


def _record(facts: DataFrame, key: str, name: str) -> DataFrame:
    """Rows and late rows known at the start of each month in which an employer has a contribution."""
    # Each contribution counts in the month from which it is known, and asks for its own.
    months = F.array(
        F.struct(F.col("known_from").alias("period_start"), F.lit(1).alias("rows"), F.col("is_late").cast("int").alias("late")),
        F.struct(F.col("period_start"), F.lit(0).alias("rows"), F.lit(0).alias("late")),
    )
    monthly = (
        facts.where(F.col(key).isNotNull())
        .select(key, F.inline(months))
        .where("period_start IS NOT NULL")
        .groupBy(key, "period_start")
        .agg(F.sum("rows").alias("rows"), F.sum("late").alias("late"))
    )
    so_far = Window.partitionBy(key).orderBy("period_start")
    return monthly.select(
        key, "period_start", F.sum("rows").over(so_far).alias(f"{name}_contributions"), F.sum("late").over(so_far).alias(f"{name}_late")
    )


# Reference SQL (DuckDB dialect) with default parameters.
LATE_PAYMENT_FEATURES_SQL = """
WITH facts AS (
  SELECT DISTINCT ON (contribution_id) contribution_id, cpr_number, cvr_number, created_at,
         CASE WHEN regexp_full_match(contribution_period, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(contribution_period || '-01' AS DATE) END AS period_start,
         coalesce(payment_date > CASE WHEN regexp_full_match(contribution_period, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(contribution_period || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 10 DAY END, FALSE) AS is_late
  FROM contributions
), employer AS (
  SELECT f.contribution_id, count(*) AS n, count(*) FILTER (WHERE h.is_late) AS late FROM facts f JOIN facts h
  ON h.cvr_number = f.cvr_number AND h.created_at < CAST(f.period_start AS TIMESTAMPTZ) AND h.contribution_id <> f.contribution_id
  GROUP BY 1
), member AS (
  SELECT f.contribution_id, count(*) AS n, count(*) FILTER (WHERE h.is_late) AS late FROM facts f JOIN facts h
  ON h.cpr_number = f.cpr_number AND h.created_at < CAST(f.period_start AS TIMESTAMPTZ) AND h.contribution_id <> f.contribution_id
  GROUP BY 1
)
SELECT f.contribution_id, cpr_number, cvr_number, period_start, is_late, coalesce(e.n, 0) AS employer_contributions,
       coalesce(e.late, 0) AS employer_late, coalesce(m.n, 0) AS member_contributions, coalesce(m.late, 0) AS member_late
FROM facts f LEFT JOIN employer e USING (contribution_id) LEFT JOIN member m USING (contribution_id)
WHERE period_start IS NOT NULL
"""
