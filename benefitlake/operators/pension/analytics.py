"""Pension analytics over the incrementally maintained contributions table.

Inputs hold one row per contribution id.  Everything here aggregates map-side
before its shuffle, and per-employer sketches (distinct members, quantiles of
days late) merge partial sketches instead of collecting an employer's rows, so a
hot employer holding a third of the rows costs the same per row as any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.aggregates import count_true, ratio
from benefitlake.functions.dates import lit_instant, period_start


def employer_member_summary(
    contributions: DataFrame, employers: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Members, employer-paid total, late payments and monthly mean per member, per employer.

    Two levels of aggregation avoid a multi-distinct ``Expand``: first per
    (employer, member), counting that member's distinct periods, then per
    employer.  The monthly mean divides the total by the distinct
    (member, period) pairs with both set.
    """
    facts = contributions.filter(F.col("cvr_number").isNotNull())
    per_member = facts.groupBy("cvr_number", "cpr_number").agg(
        F.sum("employer_amount").alias("employer_total"),
        F.sum("total_amount").alias("total"),
        count_true(F.col("is_late")).alias("late"),
        F.count_distinct("contribution_period").alias("periods"),
    )
    per_employer = per_member.groupBy("cvr_number").agg(
        F.count("cpr_number").alias("total_members_contributing"),
        F.sum("employer_total").cast("decimal(28,2)").alias("total_employer_contributions"),
        F.sum("total").alias("total_value"),
        F.sum("late").alias("total_late_payments"),
        F.sum(F.when(F.col("cpr_number").isNotNull(), F.col("periods"))).alias("member_periods"),
    )
    firms = employers.select("cvr_number", "company_name", "industry_name", "size_category")
    return per_employer.join(firms, "cvr_number", "left").select(
        "cvr_number",
        "company_name",
        "industry_name",
        "size_category",
        F.col("total_members_contributing").cast("bigint"),
        "total_employer_contributions",
        ratio(F.col("total_value"), F.col("member_periods")).alias("avg_monthly_contribution_per_member"),
        F.col("total_late_payments").cast("bigint"),
        lit_instant(run_ts).alias("processed_at"),
    )


def industry_benchmark(employer_analytics: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Employers, value and pooled late rate per (industry, size band)."""
    grouped = employer_analytics.groupBy("employer_industry", "employer_size").agg(
        F.count(F.lit(1)).alias("employers"),
        F.sum("total_contribution_value").cast("decimal(38,2)").alias("total_contribution_value"),
        F.sum("total_contributions").cast("bigint").alias("total_contributions"),
        F.sum("late_payment_count").cast("bigint").alias("late_payment_count"),
        count_true(F.col("is_high_risk_employer")).alias("high_risk_employers"),
    )
    return grouped.select(
        "employer_industry",
        "employer_size",
        "employers",
        "total_contribution_value",
        "total_contributions",
        "late_payment_count",
        ratio(F.col("late_payment_count"), F.col("total_contributions")).alias("pooled_late_rate"),
        "high_risk_employers",
        lit_instant(run_ts).alias("processed_at"),
    )


def contribution_trends(contributions: DataFrame) -> DataFrame:
    """Count, value, late rate and change on the previous period, per valid period.

    The window runs over the aggregated periods (one row per calendar month),
    not over contributions.
    """
    start = period_start(F.col("contribution_period"))
    per_period = (
        contributions.select(start.alias("period_start"), "total_amount", "is_late")
        .filter(F.col("period_start").isNotNull())
        .groupBy("period_start")
        .agg(
            F.count(F.lit(1)).alias("contributions"),
            F.sum("total_amount").alias("total_value"),
            count_true(F.col("is_late")).alias("late"),
        )
    )
    previous = F.lag("total_value").over(Window.orderBy("period_start"))
    with_previous = per_period.withColumn("previous_total_value", previous)
    change = F.col("total_value") - F.col("previous_total_value")
    return with_previous.select(
        "period_start",
        "contributions",
        F.col("total_value").cast("decimal(28,2)").alias("total_value"),
        ratio(F.col("late"), F.col("contributions")).alias("late_payment_rate"),
        F.col("previous_total_value").cast("decimal(28,2)").alias("previous_total_value"),
        change.cast("decimal(29,2)").alias("total_value_change"),
        ratio(change, F.col("previous_total_value")).alias("total_value_change_pct"),
    ).orderBy("period_start")


def employer_monthly_compliance(contributions: DataFrame) -> DataFrame:
    """Payments, late payments, late rate and worst lateness per employer and valid period."""
    start = period_start(F.col("contribution_period"))
    return (
        contributions.select("cvr_number", start.alias("period_start"), "total_amount", "is_late", "days_late")
        .filter(F.col("cvr_number").isNotNull() & F.col("period_start").isNotNull())
        .groupBy("cvr_number", "period_start")
        .agg(
            F.count(F.lit(1)).alias("contributions"),
            F.sum("total_amount").cast("decimal(28,2)").alias("total_value"),
            count_true(F.col("is_late")).alias("late_payment_count"),
            F.max(F.when(F.col("is_late"), F.col("days_late"))).alias("max_days_late"),
        )
        .select(
            "cvr_number",
            "period_start",
            "contributions",
            "total_value",
            "late_payment_count",
            ratio(F.col("late_payment_count"), F.col("contributions")).alias("late_payment_rate"),
            "max_days_late",
        )
        .orderBy("cvr_number", "period_start")
    )


def approx_members_per_employer(contributions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct members per employer.

    The sketch is merged across partitions, so its memory per employer is fixed
    (about 2^14 registers at 1% standard error) however many rows it has.
    """
    return (
        contributions.filter(F.col("cvr_number").isNotNull())
        .groupBy("cvr_number")
        .agg(
            F.count(F.lit(1)).alias("contributions"),
            F.approx_count_distinct("cpr_number", relative_sd).cast("double").alias("approx_members"),
        )
    )


def days_late_quantiles(contributions_due_date: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of days late per employer over late contributions.

    ``percentile_approx`` keeps a mergeable quantile summary per employer; with
    ``accuracy`` 10000 its rank error is at most 1/10000 of the group's rows.
    """
    late = contributions_due_date.filter(F.col("is_late") & F.col("cvr_number").isNotNull())
    quantiles = late.groupBy("cvr_number").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.percentile_approx("days_late", [0.5, 0.9], accuracy).alias("q"),
    )
    return quantiles.select(
        "cvr_number",
        "late_rows",
        F.col("q")[0].cast("int").alias("p50_days_late"),
        F.col("q")[1].cast("int").alias("p90_days_late"),
    )



# Reference SQL (DuckDB dialect) with default parameters.
def _analytics_sql() -> dict[str, str]:
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_INCREMENTAL_SQL, PERIOD_START_SQL
    from benefitlake.operators.pension.members import latest_sql
    from benefitlake.operators.pension.summaries import EMPLOYER_CONTRIBUTION_ANALYTICS_SQL

    ps = PERIOD_START_SQL.format(p="contribution_period")
    from benefitlake.sources.schemas import EMPLOYERS

    employers = latest_sql("SELECT * FROM employers", "cvr_number", "num_employees", EMPLOYERS.names)
    out = {}
    out["employer_member_summary"] = f"""
WITH c AS (SELECT * FROM ({CONTRIBUTIONS_INCREMENTAL_SQL}) WHERE cvr_number IS NOT NULL),
e AS ({employers}),
pairs AS (
  SELECT cvr_number, count(*) AS n FROM (
    SELECT DISTINCT cvr_number, cpr_number, contribution_period FROM c
    WHERE cpr_number IS NOT NULL AND contribution_period IS NOT NULL) GROUP BY cvr_number
),
g AS (
  SELECT cvr_number, count(DISTINCT cpr_number) AS members, sum(employer_amount) AS er,
         sum(total_amount) AS s, count(*) FILTER (WHERE is_late) AS late
  FROM c GROUP BY cvr_number
)
SELECT g.cvr_number, e.company_name, e.industry_name, e.size_category,
       CAST(g.members AS BIGINT) AS total_members_contributing,
       CAST(g.er AS DECIMAL(28,2)) AS total_employer_contributions,
       CAST(g.s AS DOUBLE) / NULLIF(pairs.n, 0) AS avg_monthly_contribution_per_member,
       CAST(g.late AS BIGINT) AS total_late_payments,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM g LEFT JOIN pairs ON g.cvr_number = pairs.cvr_number LEFT JOIN e ON g.cvr_number = e.cvr_number
"""
    out["industry_benchmark"] = f"""
SELECT employer_industry, employer_size, CAST(count(*) AS BIGINT) AS employers,
       CAST(sum(total_contribution_value) AS DECIMAL(38,2)) AS total_contribution_value,
       CAST(sum(total_contributions) AS BIGINT) AS total_contributions,
       CAST(sum(late_payment_count) AS BIGINT) AS late_payment_count,
       CAST(sum(late_payment_count) AS DOUBLE) / NULLIF(sum(total_contributions), 0) AS pooled_late_rate,
       CAST(count(*) FILTER (WHERE is_high_risk_employer) AS BIGINT) AS high_risk_employers,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM ({EMPLOYER_CONTRIBUTION_ANALYTICS_SQL}) GROUP BY employer_industry, employer_size
"""
    out["contribution_trends"] = f"""
WITH c AS (SELECT *, {ps} AS ps FROM ({CONTRIBUTIONS_INCREMENTAL_SQL})),
p AS (
  SELECT ps, count(*) AS n, sum(total_amount) AS s, count(*) FILTER (WHERE is_late) AS late
  FROM c WHERE ps IS NOT NULL GROUP BY ps
),
w AS (SELECT *, lag(s) OVER (ORDER BY ps) AS prev FROM p)
SELECT ps AS period_start, CAST(n AS BIGINT) AS contributions, CAST(s AS DECIMAL(28,2)) AS total_value,
       CAST(late AS DOUBLE) / n AS late_payment_rate,
       CAST(prev AS DECIMAL(28,2)) AS previous_total_value,
       CAST(s - prev AS DECIMAL(29,2)) AS total_value_change,
       CAST(s - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) AS total_value_change_pct
FROM w ORDER BY ps
"""
    out["employer_monthly_compliance"] = f"""
WITH c AS (SELECT *, {ps} AS ps FROM ({CONTRIBUTIONS_INCREMENTAL_SQL}))
SELECT cvr_number, ps AS period_start, CAST(count(*) AS BIGINT) AS contributions,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_value,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_payment_count,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_payment_rate,
       max(days_late) FILTER (WHERE is_late) AS max_days_late
FROM c WHERE cvr_number IS NOT NULL AND ps IS NOT NULL
GROUP BY cvr_number, ps ORDER BY cvr_number, ps
"""
    return out


_ANALYTICS_SQL = _analytics_sql()
EMPLOYER_MEMBER_SUMMARY_SQL = _ANALYTICS_SQL["employer_member_summary"]
INDUSTRY_BENCHMARK_SQL = _ANALYTICS_SQL["industry_benchmark"]
CONTRIBUTION_TRENDS_SQL = _ANALYTICS_SQL["contribution_trends"]
EMPLOYER_MONTHLY_COMPLIANCE_SQL = _ANALYTICS_SQL["employer_monthly_compliance"]



def member_contribution_gaps(contributions: DataFrame) -> DataFrame:
    """Months each member was covered, and the months missing between first and last.

    Contributions are reduced to distinct (member, month) pairs first, so the
    window that finds gaps runs over at most one row per calendar month of a
    member, however many contributions the member has.
    """
    start = period_start(F.col("contribution_period"))
    months = (
        contributions.select("cpr_number", start.alias("period_start"))
        .filter(F.col("cpr_number").isNotNull() & F.col("period_start").isNotNull())
        .distinct()
        .withColumn("month_index", F.year("period_start") * 12 + F.month("period_start"))
    )
    previous = F.lag("month_index").over(Window.partitionBy("cpr_number").orderBy("month_index"))
    gaps = months.withColumn("gap", F.col("month_index") - previous - 1)
    per_member = gaps.groupBy("cpr_number").agg(
        F.min("period_start").alias("first_period"),
        F.max("period_start").alias("last_period"),
        F.count(F.lit(1)).alias("months_with_contributions"),
        (F.max("month_index") - F.min("month_index") + 1).cast("bigint").alias("expected_months"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_months"),
    )
    return per_member.select(
        "cpr_number",
        "first_period",
        "last_period",
        "months_with_contributions",
        "expected_months",
        (F.col("expected_months") - F.col("months_with_contributions")).alias("missing_months"),
        "longest_gap_months",
    )


def _member_contribution_gaps_sql() -> str:
    from benefitlake.operators.pension.contributions import PERIOD_START_SQL

    ps = PERIOD_START_SQL.format(p="contribution_period")
    return f"""
WITH m AS (
  SELECT DISTINCT cpr_number, ps, year(ps) * 12 + month(ps) AS idx
  FROM (SELECT cpr_number, {ps} AS ps FROM contributions)
  WHERE cpr_number IS NOT NULL AND ps IS NOT NULL
),
g AS (SELECT *, idx - lag(idx) OVER (PARTITION BY cpr_number ORDER BY idx) - 1 AS gap FROM m)
SELECT cpr_number, min(ps) AS first_period, max(ps) AS last_period,
       CAST(count(*) AS BIGINT) AS months_with_contributions,
       CAST(max(idx) - min(idx) + 1 AS BIGINT) AS expected_months,
       CAST(max(idx) - min(idx) + 1 - count(*) AS BIGINT) AS missing_months,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_months
FROM g GROUP BY cpr_number
"""


# Reference SQL (DuckDB dialect) over the raw contributions.
MEMBER_CONTRIBUTION_GAPS_SQL = _member_contribution_gaps_sql()
