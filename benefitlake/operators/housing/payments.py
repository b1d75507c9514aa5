"""Benefit payments: per-application totals and the GOLD summaries built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.aggregates import count_true, mean, ratio
from benefitlake.functions.dates import lit_instant


def payment_totals(payments: DataFrame) -> DataFrame:
    """Count, sum, mean, first and last date and errors per application id (NULL is an id)."""
    return payments.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.sum("actual_amount").alias("total_amount_paid"),
        mean(F.col("actual_amount")).alias("avg_monthly_benefit"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        count_true(F.col("has_error")).alias("error_count"),
    )


def housing_benefits_summary(
    applications_enriched: DataFrame, payments: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Payment history and utilization per approved application.

    Payments are reduced per application before the join.  An application
    without payments keeps NULL in every payment metric, counts included.
    """
    totals = payment_totals(payments).filter(F.col("application_id").isNotNull())
    approved = applications_enriched.filter(F.col("status") == "Approved")
    joined = approved.join(totals, "application_id", "left")
    expected = F.col("calculated_benefit") * F.col("total_payments")
    return joined.select(
        "application_id",
        "cpr_number",
        "applicant_name",
        "applicant_age",
        "status",
        "application_date",
        "approval_date",
        "processing_days",
        "dwelling_type",
        "dwelling_size_m2",
        "household_size",
        "monthly_rent",
        "annual_income",
        "calculated_benefit",
        F.col("avg_monthly_benefit").alias("actual_avg_monthly_benefit"),
        F.col("total_amount_paid").alias("total_benefits_received"),
        F.col("total_payments").alias("months_receiving_benefits"),
        ratio(F.col("total_amount_paid"), expected).alias("benefit_utilization_rate"),
        "high_rent_burden",
        "benefit_exceeds_limit",
        "error_count",
        lit_instant(run_ts).alias("processed_at"),
    )


def member_housing_summary(
    applications: DataFrame, payments: DataFrame, members: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Applications, approvals, benefits paid and last payment per applicant.

    ``applications`` holds one row per application id and ``members`` one row
    per person id.  The mean payment is the amount paid over the number of
    payments with an amount.
    """
    per_application = (
        payments.filter(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.sum("actual_amount").alias("paid"),
            F.count("actual_amount").alias("paid_n"),
            F.max("payment_date").alias("last_paid"),
        )
    )
    per_person = (
        applications.filter(F.col("cpr_number").isNotNull())
        .select("application_id", "cpr_number", "status")
        .join(per_application, "application_id", "left")
        .groupBy("cpr_number")
        .agg(
            F.count(F.lit(1)).alias("total_applications"),
            count_true(F.col("status") == "Approved").alias("approved_applications"),
            count_true(F.col("status") == "Rejected").alias("rejected_applications"),
            F.sum("paid").alias("total_benefits_paid"),
            F.sum("paid_n").alias("paid_n"),
            F.max("last_paid").alias("last_payment_date"),
        )
    )
    people = members.select("cpr_number", "full_name", "city")
    return per_person.join(people, "cpr_number", "left").select(
        "cpr_number",
        "full_name",
        "city",
        "total_applications",
        "approved_applications",
        "rejected_applications",
        ratio(F.col("approved_applications") * 100, F.col("total_applications")).alias("approval_rate"),
        F.col("total_benefits_paid").cast("decimal(28,2)").alias("total_benefits_paid"),
        ratio(F.col("total_benefits_paid"), F.col("paid_n")).alias("avg_monthly_benefit"),
        "last_payment_date",
        lit_instant(run_ts).alias("processed_at"),
    )


# Reference SQL (DuckDB dialect) with default parameters.
PAYMENT_TOTALS_SQL = """
SELECT application_id,
       CAST(count(*) AS BIGINT) AS total_payments,
       CAST(sum(actual_amount) AS DECIMAL(28,2)) AS total_amount_paid,
       CAST(sum(actual_amount) AS DOUBLE) / NULLIF(count(actual_amount), 0) AS avg_monthly_benefit,
       min(payment_date) AS first_payment_date,
       max(payment_date) AS last_payment_date,
       CAST(count(*) FILTER (WHERE has_error) AS BIGINT) AS error_count
FROM payments GROUP BY application_id
"""


def _housing_benefits_summary_sql() -> str:
    from benefitlake.operators.housing.applications import APPLICATIONS_ENRICHED_SQL

    return f"""
WITH ae AS ({APPLICATIONS_ENRICHED_SQL}),
pt AS (
  SELECT application_id, count(*) AS n, sum(actual_amount) AS s, count(actual_amount) AS s_n,
         count(*) FILTER (WHERE has_error) AS errors
  FROM payments WHERE application_id IS NOT NULL GROUP BY application_id
)
SELECT ae.application_id, ae.cpr_number, ae.applicant_name, ae.applicant_age, ae.status,
       ae.application_date, ae.approval_date, ae.processing_days, ae.dwelling_type,
       ae.dwelling_size_m2, ae.household_size, ae.monthly_rent, ae.annual_income,
       ae.calculated_benefit,
       CAST(pt.s AS DOUBLE) / NULLIF(pt.s_n, 0) AS actual_avg_monthly_benefit,
       CAST(pt.s AS DECIMAL(28,2)) AS total_benefits_received,
       CAST(pt.n AS BIGINT) AS months_receiving_benefits,
       CAST(pt.s AS DOUBLE) / NULLIF(CAST(ae.calculated_benefit * pt.n AS DOUBLE), 0) AS benefit_utilization_rate,
       ae.high_rent_burden, ae.benefit_exceeds_limit,
       CAST(pt.errors AS BIGINT) AS error_count,
       ae.processed_at
FROM ae LEFT JOIN pt ON ae.application_id = pt.application_id
WHERE ae.status = 'Approved'
"""


HOUSING_BENEFITS_SUMMARY_SQL = _housing_benefits_summary_sql()


def _member_housing_summary_sql() -> str:
    from benefitlake.operators.housing.applications import APPLICATIONS_INCREMENTAL_SQL
    from benefitlake.operators.pension.members import MEMBERS_INCREMENTAL_SQL

    return f"""
WITH a AS (SELECT * FROM ({APPLICATIONS_INCREMENTAL_SQL}) WHERE cpr_number IS NOT NULL),
m AS ({MEMBERS_INCREMENTAL_SQL}),
apps AS (
  SELECT cpr_number, count(*) AS n,
         count(*) FILTER (WHERE status = 'Approved') AS ap,
         count(*) FILTER (WHERE status = 'Rejected') AS rj
  FROM a GROUP BY cpr_number
),
paid AS (
  SELECT a.cpr_number, sum(p.actual_amount) AS s, count(p.actual_amount) AS s_n,
         max(p.payment_date) AS last_paid
  FROM a JOIN payments p ON p.application_id = a.application_id
  GROUP BY a.cpr_number
)
SELECT apps.cpr_number, m.full_name, m.city,
       CAST(apps.n AS BIGINT) AS total_applications,
       CAST(apps.ap AS BIGINT) AS approved_applications,
       CAST(apps.rj AS BIGINT) AS rejected_applications,
       CAST(100 * apps.ap AS DOUBLE) / apps.n AS approval_rate,
       CAST(paid.s AS DECIMAL(28,2)) AS total_benefits_paid,
       CAST(paid.s AS DOUBLE) / NULLIF(paid.s_n, 0) AS avg_monthly_benefit,
       paid.last_paid AS last_payment_date,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM apps
LEFT JOIN paid ON apps.cpr_number = paid.cpr_number
LEFT JOIN m ON apps.cpr_number = m.cpr_number
"""


MEMBER_HOUSING_SUMMARY_SQL = _member_housing_summary_sql()



def benefit_overpayment_check(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Application months in which more was paid than the calculated benefit.

    ``applications`` holds one row per application id.  Payments are summed
    per (application, month) before the join, so the join meets one row per
    application month.
    """
    monthly = (
        payments.filter(F.col("application_id").isNotNull())
        .groupBy("application_id", F.trunc("payment_date", "month").alias("payment_month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("actual_amount").alias("amount_paid"))
    )
    benefits = applications.select("application_id", "cpr_number", "calculated_benefit")
    joined = monthly.join(benefits, "application_id", "inner")
    return joined.filter(F.col("amount_paid") > F.col("calculated_benefit")).select(
        "application_id",
        "cpr_number",
        "payment_month",
        "payments",
        F.col("amount_paid").cast("decimal(28,2)").alias("amount_paid"),
        "calculated_benefit",
        (F.col("amount_paid") - F.col("calculated_benefit")).cast("decimal(29,2)").alias("excess"),
    )


def _benefit_overpayment_check_sql() -> str:
    from benefitlake.operators.housing.applications import APPLICATIONS_INCREMENTAL_SQL

    return f"""
WITH a AS ({APPLICATIONS_INCREMENTAL_SQL}),
m AS (
  SELECT application_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
         count(*) AS n, sum(actual_amount) AS paid
  FROM payments WHERE application_id IS NOT NULL GROUP BY 1, 2
)
SELECT m.application_id, a.cpr_number, m.payment_month, CAST(m.n AS BIGINT) AS payments,
       CAST(m.paid AS DECIMAL(28,2)) AS amount_paid, a.calculated_benefit,
       CAST(m.paid - a.calculated_benefit AS DECIMAL(29,2)) AS excess
FROM m JOIN a ON m.application_id = a.application_id
WHERE m.paid > a.calculated_benefit
"""


# Reference SQL (DuckDB dialect) with default parameters.
BENEFIT_OVERPAYMENT_CHECK_SQL = _benefit_overpayment_check_sql()
