"""Housing-benefit applications: enrichment and monthly analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.aggregates import count_true, mean, ratio
from benefitlake.functions.compare import ratio_exceeds
from benefitlake.functions.dates import lit_instant

APPLICATION_COLUMNS = [
    "application_id",
    "cpr_number",
    "applicant_name",
    "applicant_age",
    "civil_status",
    "application_date",
    "status",
    "approval_date",
    "processing_days",
    "annual_income",
    "monthly_rent",
    "household_size",
    "dwelling_type",
    "dwelling_size_m2",
    "calculated_benefit",
    "high_rent_burden",
    "benefit_exceeds_limit",
    "last_updated",
    "processed_at",
]

RENT_BURDEN_LIMIT = "0.40"
BENEFIT_SHARE_OF_RENT = "0.80"


def applications_enriched(applications: DataFrame, members_clean: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Every application version with applicant details, processing days and two flags.

    Rent burden is yearly rent over declared income above 40%; the benefit is
    over its limit above 80% of the monthly rent.  Both are decided exactly and
    are FALSE when an input is NULL or the income is 0.
    """
    applicants = members_clean.select(
        "cpr_number",
        F.col("full_name").alias("applicant_name"),
        F.col("age").alias("applicant_age"),
        "civil_status",
    )
    rent_year = F.col("monthly_rent") * 12
    burden = ratio_exceeds(rent_year, F.col("annual_income"), RENT_BURDEN_LIMIT)
    limit = F.col("monthly_rent") * F.lit(BENEFIT_SHARE_OF_RENT).cast("decimal(3,2)")
    return applications.join(applicants, "cpr_number", "left").select(
        "application_id",
        "cpr_number",
        "applicant_name",
        "applicant_age",
        "civil_status",
        "application_date",
        "status",
        "approval_date",
        F.datediff(F.col("approval_date"), F.col("application_date")).alias("processing_days"),
        "annual_income",
        "monthly_rent",
        "household_size",
        "dwelling_type",
        "dwelling_size_m2",
        "calculated_benefit",
        F.coalesce(burden, F.lit(False)).alias("high_rent_burden"),
        F.coalesce(F.col("calculated_benefit") > limit, F.lit(False)).alias("benefit_exceeds_limit"),
        "last_updated",
        lit_instant(run_ts).alias("processed_at"),
    )


def application_analytics(applications_enriched: DataFrame) -> DataFrame:
    """Applications, approvals, rejections, approval rate and processing days per month."""
    approved = F.col("status") == "Approved"
    grouped = applications_enriched.groupBy(F.trunc("application_date", "month").alias("application_month")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_true(approved).alias("approvals"),
        count_true(F.col("status") == "Rejected").alias("rejections"),
        mean(F.when(approved, F.col("processing_days"))).alias("avg_processing_days"),
    )
    return grouped.select(
        "application_month",
        "applications",
        "approvals",
        "rejections",
        ratio(F.col("approvals"), F.col("applications")).alias("approval_rate"),
        "avg_processing_days",
    ).orderBy("application_month")


# Reference SQL (DuckDB dialect) with default parameters.
def applications_enriched_sql(applications_sql: str, members_sql: str) -> str:
    return f"""
WITH a AS ({applications_sql}), m AS ({members_sql})
SELECT a.application_id, a.cpr_number, m.full_name AS applicant_name, m.age AS applicant_age,
       m.civil_status, a.application_date, a.status, a.approval_date,
       CAST(a.approval_date - a.application_date AS INTEGER) AS processing_days,
       a.annual_income, a.monthly_rent, a.household_size, a.dwelling_type, a.dwelling_size_m2,
       a.calculated_benefit,
       coalesce(CASE WHEN a.annual_income > 0 THEN a.monthly_rent * 12 > a.annual_income * 0.40
                     WHEN a.annual_income < 0 THEN a.monthly_rent * 12 < a.annual_income * 0.40 END,
                FALSE) AS high_rent_burden,
       coalesce(a.calculated_benefit > a.monthly_rent * 0.80, FALSE) AS benefit_exceeds_limit,
       a.last_updated,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM a LEFT JOIN m ON a.cpr_number = m.cpr_number
"""


def _applications_enriched_sql() -> str:
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL

    return applications_enriched_sql("SELECT * FROM applications", MEMBERS_CLEAN_SQL)


APPLICATIONS_ENRICHED_SQL = _applications_enriched_sql()


def _applications_incremental_sql() -> str:
    from benefitlake.operators.pension.members import MEMBERS_INCREMENTAL_SQL, latest_sql
    from benefitlake.sources.schemas import APPLICATIONS

    latest_apps = latest_sql("SELECT * FROM applications", "application_id", "last_updated", APPLICATIONS.names)
    return applications_enriched_sql(latest_apps, MEMBERS_INCREMENTAL_SQL)


# After both incremental runs: the newest version per application id.
APPLICATIONS_INCREMENTAL_SQL = _applications_incremental_sql()

APPLICATION_ANALYTICS_SQL = f"""
WITH a AS ({APPLICATIONS_INCREMENTAL_SQL})
SELECT CAST(date_trunc('month', application_date) AS DATE) AS application_month,
       CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE status = 'Approved') AS BIGINT) AS approvals,
       CAST(count(*) FILTER (WHERE status = 'Rejected') AS BIGINT) AS rejections,
       CAST(count(*) FILTER (WHERE status = 'Approved') AS DOUBLE) / count(*) AS approval_rate,
       CAST(sum(processing_days) FILTER (WHERE status = 'Approved') AS DOUBLE)
         / NULLIF(count(processing_days) FILTER (WHERE status = 'Approved'), 0) AS avg_processing_days
FROM a GROUP BY 1 ORDER BY 1
"""
