"""GOLD pension summaries per member and per employer.

Aggregations run before joins where the grain allows: the fact table is reduced
to one row per key first (partial aggregation on the map side, so a hot
employer or member never reaches one task whole), and only the reduced rows
meet the dimension.  Where a dimension key repeats, the reduced row is weighted
by the number of matching dimension rows, which gives exactly the result of
joining first and aggregating afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.functions.aggregates import (
    cents,
    count_true,
    from_cents,
    mean,
    ratio,
    round_ratio_half_away,
)
from benefitlake.functions.dates import lit_date, lit_instant, period_start
from benefitlake.operators.pension.contributions import (
    CONTRIBUTIONS_ENRICHED_SQL,
    CONTRIBUTIONS_INCREMENTAL_SQL,
    PERIOD_START_SQL,
)


def distinct_count_by(df: DataFrame, keys: list[str], column) -> DataFrame:
    """Distinct non-NULL values of ``column`` per key, as ``keys + [n]``.

    Two shuffles of narrow rows instead of Spark's ``Expand`` rewrite, which
    copies every input row once per distinct aggregate of a query.
    """
    return (
        df.select(*keys, column.alias("_v"))
        .filter(F.col("_v").isNotNull())
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("n"))
    )


def join_on_keys_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).drop(*[f"_r_{k}" for k in keys])


def risk_band_from_rate(late, n):
    """Rate above 10% High, above 5% Medium, else Low, compared in integers."""
    return (
        F.when(late * 10 > n, "High Risk")
        .when(late * 20 > n, "Medium Risk")
        .otherwise("Low Risk")
    )


MEMBER_KEYS = ["cpr_number", "member_name", "member_age"]


def _period_text(month: str):
    """The stored form, YYYY-MM, of a month kept as the number YYYYMM."""
    return F.when(F.col(month).isNotNull(), F.format_string("%04d-%02d", F.floor(F.col(month) / 100), F.col(month) % 100))


def month_range() -> list[Column]:
    """The first and last month of the valid periods, as numbers YYYYMM."""
    start = period_start(F.col("contribution_period"))
    month = F.year(start) * 100 + F.month(start)
    return [F.min(month).alias("first_month"), F.max(month).alias("last_month")]


def with_period_range(grouped: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Turn the :func:`month_range` of ``rows`` grouped by ``keys`` into their first and last period.

    Periods are compared as stored strings: the valid ones, whose order is that of
    their months, as numbers, so the rows are grouped by hash instead of being
    sorted; the few malformed ones in a grouping of their own.
    """
    period = F.col("contribution_period")
    odd = rows.where(period_start(period).isNull() & period.isNotNull()).groupBy(*keys).agg(
        F.min(period).alias("first_odd"), F.max(period).alias("last_odd")
    )
    return join_on_keys_null_safe(grouped, odd, keys).withColumns({
        "first_contribution_period": F.least(_period_text("first_month"), "first_odd"),
        "last_contribution_period": F.greatest(_period_text("last_month"), "last_odd"),
    })


def member_contribution_summary(
    contributions_enriched: DataFrame, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Lifetime value, lateness, anomalies and recent value per (member id, name, age).

    Orphan contributions form their own groups; members without contributions
    are absent.
    """
    start = period_start(F.col("contribution_period"))
    recent_from = F.add_months(lit_date(as_of), -6)
    zero = F.lit(0).cast("decimal(18,2)")
    late = count_true(F.col("is_late"))
    n = F.count(F.lit(1))
    days = F.when(F.col("is_late"), F.col("days_late")).otherwise(F.lit(0))
    grouped = contributions_enriched.groupBy(*MEMBER_KEYS).agg(
        n.alias("total_contributions"),
        F.sum("total_amount").alias("lifetime_contribution_value"),
        mean(F.col("total_amount")).alias("avg_contribution_amount"),
        *month_range(),
        late.alias("late_payment_count"),
        mean(days).alias("avg_days_late"),
        count_true(F.col("is_anomaly")).alias("anomaly_count"),
        F.sum(F.when(start >= recent_from, F.col("total_amount")).otherwise(zero)).alias("recent_6m_contributions"),
    )
    return member_summary_columns(with_period_range(grouped, contributions_enriched, MEMBER_KEYS), run_ts)


def member_summary_columns(grouped: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The summary's columns from the counts, sums and means of each member."""
    return grouped.select(
        *MEMBER_KEYS,
        "total_contributions",
        "lifetime_contribution_value",
        "avg_contribution_amount",
        "first_contribution_period",
        "last_contribution_period",
        "late_payment_count",
        "avg_days_late",
        ratio(F.col("late_payment_count"), F.col("total_contributions")).alias("late_payment_rate"),
        "anomaly_count",
        "recent_6m_contributions",
        risk_band_from_rate(F.col("late_payment_count"), F.col("total_contributions")).alias("payment_risk_category"),
        lit_instant(run_ts).alias("processed_at"),
    )


EMPLOYER_KEYS = ["cvr_number", "employer_name", "employer_industry", "employer_size"]


def employer_contribution_analytics(
    contributions_enriched: DataFrame, employers: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Volume, member coverage, monthly average and compliance per employer.

    The grain is the employer attributes of the enriched rows plus the current
    head count from ``employers``; a repeated employer id yields one group per
    head count, weighted by how many employer rows carry it.
    """
    facts = contributions_enriched
    reduced = facts.groupBy(*EMPLOYER_KEYS).agg(
        F.count_distinct("cpr_number").alias("unique_members"),
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("sum_total"),
        F.count("total_amount").alias("n_total"),
        F.sum("employer_amount").alias("sum_employer"),
        F.sum("employee_amount").alias("sum_employee"),
        count_true(F.col("is_late")).alias("late"),
        F.sum("days_late").alias("sum_days"),
        F.count("days_late").alias("n_days"),
        F.min("contribution_period").alias("first_contribution_period"),
        F.max("contribution_period").alias("last_contribution_period"),
    )
    periods = distinct_count_by(facts, EMPLOYER_KEYS, F.col("contribution_period")).withColumnRenamed(
        "n", "periods_with_contributions"
    )
    return with_head_counts(join_on_keys_null_safe(reduced, periods, EMPLOYER_KEYS), employers, run_ts)


def with_head_counts(reduced: DataFrame, employers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The analytics' columns from the counts and sums of each employer and its current head counts."""
    head_counts = employers.groupBy("cvr_number", "num_employees").agg(F.count(F.lit(1)).alias("weight"))
    joined = reduced.join(head_counts, "cvr_number", "left")
    w = F.coalesce(F.col("weight"), F.lit(1))
    total_value = (F.col("sum_total") * w).cast("decimal(28,2)")
    late = F.col("late") * w
    n = F.col("n") * w
    periods_n = F.coalesce(F.col("periods_with_contributions"), F.lit(0)).cast("bigint")
    return joined.select(
        "cvr_number",
        "employer_name",
        "employer_industry",
        "employer_size",
        "num_employees",
        F.col("unique_members").cast("bigint").alias("unique_members"),
        n.cast("bigint").alias("total_contributions"),
        total_value.alias("total_contribution_value"),
        (F.col("sum_employer") * w).cast("decimal(28,2)").alias("total_employer_contribution"),
        (F.col("sum_employee") * w).cast("decimal(28,2)").alias("total_employee_contribution"),
        ratio(total_value, F.col("n_total") * w).alias("avg_contribution_per_payment"),
        ratio(total_value, periods_n).alias("avg_monthly_contribution"),
        late.cast("bigint").alias("late_payment_count"),
        ratio(late, n).alias("late_payment_rate"),
        ratio(F.col("sum_days") * w, F.col("n_days") * w).alias("avg_days_late"),
        (F.col("late") * 20 > F.col("n") * 3).alias("is_high_risk_employer"),
        "first_contribution_period",
        "last_contribution_period",
        periods_n.alias("periods_with_contributions"),
        lit_instant(run_ts).alias("processed_at"),
    )


MEMBER_RISK_KEYS = ["cpr_number", "full_name", "age", "city", "civil_status"]


def member_risk_summary(
    members_clean: DataFrame, contributions_due_date: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Every member with totals, late percentage and a risk band, idle members included.

    The percent is 100 x late / contributions (0 contributions read as 1),
    rounded half away from zero to 2 decimals; the band uses the unrounded value:
    below 5 Low, below 20 Medium, else High.
    """
    per_member = contributions_due_date.groupBy("cpr_number").agg(
        F.sum("total_amount").alias("sum_total"),
        F.count("contribution_id").alias("n"),
        count_true(F.col("is_late")).alias("late"),
        F.min("contribution_period").alias("first_contribution_period"),
        F.max("contribution_period").alias("last_contribution_period"),
    )
    groups = members_clean.groupBy(*MEMBER_RISK_KEYS).agg(F.count(F.lit(1)).alias("weight"))
    joined = groups.join(per_member, "cpr_number", "left")
    w = F.col("weight")
    n = (F.coalesce(F.col("n"), F.lit(0)) * w).cast("bigint")
    late = (F.coalesce(F.col("late"), F.lit(0)) * w).cast("bigint")
    denominator = F.greatest(n, F.lit(1))
    percent_hundredths = round_ratio_half_away(late * 10000, denominator)
    return joined.select(
        *MEMBER_RISK_KEYS,
        (F.col("sum_total") * w).cast("decimal(29,2)").alias("total_contributed_amount"),
        n.alias("total_contributions"),
        late.alias("late_contributions_count"),
        (percent_hundredths.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("late_payment_rate"),
        "first_contribution_period",
        "last_contribution_period",
        F.when(late * 20 < denominator, "Low Risk")
        .when(late * 5 < denominator, "Medium Risk")
        .otherwise("High Risk")
        .alias("payment_risk_category"),
        lit_instant(run_ts).alias("processed_at"),
    )


def risk_category_stats(member_risk_summary: DataFrame) -> DataFrame:
    """Members, mean total and mean late percent per risk band, bands in ascending order.

    Means divide by all members of the band, so a NULL total counts as zero;
    both are rounded half away from zero to 2 decimals.
    """
    grouped = member_risk_summary.groupBy("payment_risk_category").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sum(cents(F.col("total_contributed_amount"))).alias("total_cents"),
        F.sum(cents(F.col("late_payment_rate"))).alias("rate_hundredths"),
    )
    n = F.col("member_count")
    return grouped.select(
        "payment_risk_category",
        "member_count",
        from_cents(round_ratio_half_away(F.coalesce(F.col("total_cents"), F.lit(0)), n)).alias(
            "avg_total_contribution"
        ),
        from_cents(round_ratio_half_away(F.coalesce(F.col("rate_hundredths"), F.lit(0)), n)).alias(
            "avg_late_payment_rate"
        ),
    ).orderBy("payment_risk_category")


# Reference SQL (DuckDB dialect) over the raw tables with default parameters,
# joining first and aggregating afterwards.
def _enriched_sql(loaded: str = CONTRIBUTIONS_ENRICHED_SQL) -> str:
    return f"SELECT *, {PERIOD_START_SQL.format(p='contribution_period')} AS ps FROM ({loaded})"


MEMBER_CONTRIBUTION_SUMMARY_SQL = f"""
WITH ce AS ({_enriched_sql()}),
g AS (
  SELECT cpr_number, member_name, member_age,
         count(*) AS n,
         count(*) FILTER (WHERE is_late) AS late,
         sum(total_amount) AS s, count(total_amount) AS s_n,
         min(contribution_period) AS first_p, max(contribution_period) AS last_p,
         sum(CASE WHEN is_late THEN days_late ELSE 0 END) AS d,
         count(CASE WHEN is_late THEN days_late ELSE 0 END) AS d_n,
         count(*) FILTER (WHERE is_anomaly) AS anomalies,
         sum(CASE WHEN ps >= DATE '2024-07-15' THEN total_amount ELSE CAST(0 AS DECIMAL(18,2)) END) AS recent
  FROM ce GROUP BY cpr_number, member_name, member_age
)
SELECT cpr_number, member_name, member_age,
       CAST(n AS BIGINT) AS total_contributions,
       CAST(s AS DECIMAL(28,2)) AS lifetime_contribution_value,
       CAST(s AS DOUBLE) / NULLIF(s_n, 0) AS avg_contribution_amount,
       first_p AS first_contribution_period, last_p AS last_contribution_period,
       CAST(late AS BIGINT) AS late_payment_count,
       CAST(d AS DOUBLE) / NULLIF(d_n, 0) AS avg_days_late,
       CAST(late AS DOUBLE) / n AS late_payment_rate,
       CAST(anomalies AS BIGINT) AS anomaly_count,
       CAST(recent AS DECIMAL(28,2)) AS recent_6m_contributions,
       CASE WHEN late * 10 > n THEN 'High Risk' WHEN late * 20 > n THEN 'Medium Risk'
            ELSE 'Low Risk' END AS payment_risk_category,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM g
"""

EMPLOYER_CONTRIBUTION_ANALYTICS_SQL = f"""
WITH ce AS ({_enriched_sql()}),
j AS (SELECT ce.*, e.num_employees FROM ce LEFT JOIN employers e ON ce.cvr_number = e.cvr_number),
g AS (
  SELECT cvr_number, employer_name, employer_industry, employer_size, num_employees,
         count(DISTINCT cpr_number) AS members, count(*) AS n,
         sum(total_amount) AS s, count(total_amount) AS s_n,
         sum(employer_amount) AS s_er, sum(employee_amount) AS s_ee,
         count(*) FILTER (WHERE is_late) AS late,
         sum(days_late) AS d, count(days_late) AS d_n,
         min(contribution_period) AS first_p, max(contribution_period) AS last_p,
         count(DISTINCT contribution_period) AS periods
  FROM j GROUP BY cvr_number, employer_name, employer_industry, employer_size, num_employees
)
SELECT cvr_number, employer_name, employer_industry, employer_size, num_employees,
       CAST(members AS BIGINT) AS unique_members,
       CAST(n AS BIGINT) AS total_contributions,
       CAST(s AS DECIMAL(28,2)) AS total_contribution_value,
       CAST(s_er AS DECIMAL(28,2)) AS total_employer_contribution,
       CAST(s_ee AS DECIMAL(28,2)) AS total_employee_contribution,
       CAST(s AS DOUBLE) / NULLIF(s_n, 0) AS avg_contribution_per_payment,
       CAST(s AS DOUBLE) / NULLIF(periods, 0) AS avg_monthly_contribution,
       CAST(late AS BIGINT) AS late_payment_count,
       CAST(late AS DOUBLE) / n AS late_payment_rate,
       CAST(d AS DOUBLE) / NULLIF(d_n, 0) AS avg_days_late,
       late * 20 > n * 3 AS is_high_risk_employer,
       first_p AS first_contribution_period, last_p AS last_contribution_period,
       CAST(periods AS BIGINT) AS periods_with_contributions,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM g
"""

# The same summaries over contributions that were loaded in two runs.
MEMBER_SUMMARY_UPDATE_SQL, EMPLOYER_ANALYTICS_UPDATE_SQL = (
    sql.replace(_enriched_sql(), _enriched_sql(CONTRIBUTIONS_INCREMENTAL_SQL))
    for sql in (MEMBER_CONTRIBUTION_SUMMARY_SQL, EMPLOYER_CONTRIBUTION_ANALYTICS_SQL)
)


def _member_risk_sql() -> str:
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_DUE_DATE_SQL
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL

    return f"""
WITH mc AS ({MEMBERS_CLEAN_SQL}), due AS ({CONTRIBUTIONS_DUE_DATE_SQL}),
g AS (
  SELECT m.cpr_number, m.full_name, m.age, m.city, m.civil_status,
         sum(d.total_amount) AS s, count(d.contribution_id) AS n,
         count(*) FILTER (WHERE d.is_late) AS late,
         min(d.contribution_period) AS first_p, max(d.contribution_period) AS last_p
  FROM mc m LEFT JOIN due d ON m.cpr_number = d.cpr_number
  GROUP BY m.cpr_number, m.full_name, m.age, m.city, m.civil_status
)
SELECT cpr_number, full_name, age, city, civil_status,
       CAST(s AS DECIMAL(29,2)) AS total_contributed_amount,
       CAST(n AS BIGINT) AS total_contributions,
       CAST(late AS BIGINT) AS late_contributions_count,
       CAST(CAST((20000 * late + greatest(n, 1)) // (2 * greatest(n, 1)) AS DECIMAL(18,0)) / 100
            AS DECIMAL(10,2)) AS late_payment_rate,
       first_p AS first_contribution_period, last_p AS last_contribution_period,
       CASE WHEN late * 20 < greatest(n, 1) THEN 'Low Risk'
            WHEN late * 5 < greatest(n, 1) THEN 'Medium Risk' ELSE 'High Risk' END AS payment_risk_category,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM g
"""


MEMBER_RISK_SUMMARY_SQL = _member_risk_sql()

RISK_CATEGORY_STATS_SQL = f"""
WITH r AS ({MEMBER_RISK_SUMMARY_SQL}),
g AS (
  SELECT payment_risk_category, count(*) AS n,
         CAST(coalesce(sum(total_contributed_amount), 0) * 100 AS HUGEINT) AS c,
         CAST(coalesce(sum(late_payment_rate), 0) * 100 AS HUGEINT) AS h
  FROM r GROUP BY payment_risk_category
)
SELECT payment_risk_category, CAST(n AS BIGINT) AS member_count,
       CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS avg_total_contribution,
       CAST(CAST(sign(h) * ((2 * abs(h) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS avg_late_payment_rate
FROM g ORDER BY payment_risk_category
"""
