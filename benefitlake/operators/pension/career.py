"""Scheduled-chain member career summary and the portfolio figure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.functions.aggregates import ratio
from benefitlake.functions.dates import lit_date, lit_instant
from benefitlake.operators.pension.summaries import distinct_count_by

CAREER_KEYS = ["cpr_number", "full_name", "age", "gender"]


def member_career_summary(
    members_profiled: DataFrame,
    contributions_employment: DataFrame,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Career totals, activity span, current employer and trend for every profiled member.

    Contributions are reduced to one row per member before meeting the member
    rows.  The current employer and last amount come from the latest row, ties
    going to the greater contribution id and then to the greater employer name
    (a contribution of an employer id listed twice).  The trend compares the mean total on
    or after ``as_of`` minus six months with the mean before, cross-multiplied in
    exact decimals.
    """
    facts = contributions_employment
    cutoff = F.add_months(lit_date(as_of), -6)
    total = F.col("total_contribution_dkk")
    recent = F.col("contribution_date") >= cutoff
    per_member = facts.groupBy("cpr_number").agg(
        F.sum(total).alias("sum_total"),
        F.count(total).alias("n_total"),
        F.sum("employee_contribution_dkk").alias("sum_employee"),
        F.sum("employer_contribution_dkk").alias("sum_employer"),
        F.min("contribution_date").alias("first_contribution_date"),
        F.max("contribution_date").alias("last_contribution_date"),
        F.sum("hours_worked").alias("sum_hours"),
        F.max_by(
            F.struct(F.col("employer_name").alias("name"), total.alias("amount")),
            F.struct("contribution_date", "contribution_id", "employer_name"),
        ).alias("latest"),
        F.sum(F.when(recent, total)).alias("recent_sum"),
        F.count(F.when(recent, total)).alias("recent_n"),
        F.sum(F.when(~recent, total)).alias("older_sum"),
        F.count(F.when(~recent, total)).alias("older_n"),
    )
    months = distinct_count_by(facts, ["cpr_number"], F.trunc("contribution_date", "month")).withColumnRenamed(
        "n", "months"
    )
    firms = distinct_count_by(facts, ["cpr_number"], F.col("employer_cvr")).withColumnRenamed("n", "firms")
    per_member = per_member.join(months, "cpr_number", "left").join(firms, "cpr_number", "left")
    groups = members_profiled.groupBy(*CAREER_KEYS).agg(F.count(F.lit(1)).alias("weight"))
    joined = groups.join(per_member, "cpr_number", "left")
    w = F.col("weight")
    recent_vs_older = F.col("recent_sum") * F.col("older_n") - F.col("older_sum") * F.col("recent_n")
    trend = (
        F.when(recent_vs_older > 0, "Increasing")
        .when(recent_vs_older < 0, "Decreasing")
        .otherwise("Stable")
    )
    return joined.select(
        *CAREER_KEYS,
        (F.col("sum_total") * w).cast("decimal(29,2)").alias("total_contributions_dkk"),
        (F.col("sum_employee") * w).cast("decimal(28,2)").alias("total_employee_contributions_dkk"),
        (F.col("sum_employer") * w).cast("decimal(28,2)").alias("total_employer_contributions_dkk"),
        ratio(F.col("sum_total"), F.col("n_total")).alias("avg_monthly_contribution_dkk"),
        "first_contribution_date",
        "last_contribution_date",
        F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months_with_contributions"),
        (F.year("last_contribution_date") - F.year("first_contribution_date")).alias("years_active"),
        (F.col("sum_hours") * w).alias("total_hours_worked"),
        F.coalesce(F.col("firms"), F.lit(0)).cast("bigint").alias("number_of_employers"),
        F.col("latest.name").alias("current_employer"),
        F.col("latest.amount").cast("decimal(19,2)").alias("last_contribution_amount_dkk"),
        trend.alias("contribution_trend"),
        lit_instant(run_ts).alias("processed_at"),
    )


def portfolio_totals(member_career_summary: DataFrame) -> DataFrame:
    """One row: members processed and their total contributions."""
    return member_career_summary.agg(
        F.count(F.lit(1)).alias("members_processed"),
        F.sum("total_contributions_dkk").cast("decimal(38,2)").alias("total_contributions"),
    )


# Reference SQL (DuckDB dialect) with default parameters, joining first.
def _member_career_summary_sql() -> str:
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_EMPLOYMENT_SQL
    from benefitlake.operators.pension.members import MEMBERS_PROFILED_SQL

    cutoff = "DATE '2024-07-15'"
    return f"""
WITH mp AS ({MEMBERS_PROFILED_SQL}), ce AS ({CONTRIBUTIONS_EMPLOYMENT_SQL}),
j AS (
  SELECT mp.cpr_number, mp.full_name, mp.age, mp.gender,
         ce.contribution_id, ce.employer_cvr, ce.employer_name, ce.contribution_date AS d,
         ce.employee_contribution_dkk AS ee, ce.employer_contribution_dkk AS er,
         ce.total_contribution_dkk AS total, ce.hours_worked AS hours
  FROM mp LEFT JOIN ce ON mp.cpr_number = ce.cpr_number
),
g AS (
  SELECT cpr_number, full_name, age, gender,
         sum(total) AS s, count(total) AS s_n, sum(ee) AS s_ee, sum(er) AS s_er,
         min(d) AS first_d, max(d) AS last_d,
         count(DISTINCT date_trunc('month', d)) AS months,
         sum(hours) AS hours,
         count(DISTINCT employer_cvr) AS firms,
         first(employer_name ORDER BY d DESC NULLS LAST, contribution_id DESC NULLS LAST,
               employer_name DESC NULLS LAST) AS current_employer,
         first(total ORDER BY d DESC NULLS LAST, contribution_id DESC NULLS LAST,
               employer_name DESC NULLS LAST) AS last_amount,
         sum(total) FILTER (WHERE d >= {cutoff}) AS rs, count(total) FILTER (WHERE d >= {cutoff}) AS rn,
         sum(total) FILTER (WHERE d < {cutoff}) AS os, count(total) FILTER (WHERE d < {cutoff}) AS o_n
  FROM j GROUP BY cpr_number, full_name, age, gender
)
SELECT cpr_number, full_name, age, gender,
       CAST(s AS DECIMAL(29,2)) AS total_contributions_dkk,
       CAST(s_ee AS DECIMAL(28,2)) AS total_employee_contributions_dkk,
       CAST(s_er AS DECIMAL(28,2)) AS total_employer_contributions_dkk,
       CAST(s AS DOUBLE) / NULLIF(s_n, 0) AS avg_monthly_contribution_dkk,
       first_d AS first_contribution_date, last_d AS last_contribution_date,
       CAST(months AS BIGINT) AS months_with_contributions,
       CAST(year(last_d) - year(first_d) AS INTEGER) AS years_active,
       hours AS total_hours_worked,
       CAST(firms AS BIGINT) AS number_of_employers,
       current_employer,
       CAST(last_amount AS DECIMAL(19,2)) AS last_contribution_amount_dkk,
       CASE WHEN rs * o_n - os * rn > 0 THEN 'Increasing'
            WHEN rs * o_n - os * rn < 0 THEN 'Decreasing' ELSE 'Stable' END AS contribution_trend,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM g
"""


MEMBER_CAREER_SUMMARY_SQL = _member_career_summary_sql()

PORTFOLIO_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS members_processed,
       CAST(sum(total_contributions_dkk) AS DECIMAL(38,2)) AS total_contributions
FROM ({MEMBER_CAREER_SUMMARY_SQL})
"""
