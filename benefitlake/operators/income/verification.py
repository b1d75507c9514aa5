"""Income checks: declared application income against tax-reported income."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.aggregates import ratio
from benefitlake.functions.compare import ratio_at_most, ratio_below, ratio_exceeds
from benefitlake.functions.dates import lit_instant

VERIFIED_BELOW = "0.05"
MINOR_BELOW = "0.10"
REVIEW_ABOVE = "0.20"
MATCH_AT_MOST = "0.10"


def income_verification(
    applications_enriched: DataFrame, tax_income: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Each application beside the tax rows of its person and application year.

    The variance is the absolute difference of the incomes and its ratio is
    taken over the tax-reported income: below 5% Verified, below 10% Minor
    Discrepancy, otherwise (a zero or NULL ratio included) Major Discrepancy;
    above 20% needs manual review.  k tax rows give k output rows.
    """
    apps = applications_enriched.select(
        "application_id",
        "cpr_number",
        "applicant_name",
        "application_date",
        F.col("annual_income").alias("declared_income"),
    )
    tax = tax_income.select(
        F.col("cpr_number").alias("tax_cpr"),
        "tax_year",
        F.col("annual_income").alias("verified_income"),
        "tax_paid",
    )
    joined = apps.join(
        tax,
        (apps["cpr_number"] == tax["tax_cpr"]) & (F.year(apps["application_date"]).cast("bigint") == tax["tax_year"]),
        "left",
    )
    variance = F.abs(F.col("declared_income") - F.col("verified_income"))
    verified = F.col("verified_income")
    status = (
        F.when(verified.isNull(), "No SKAT Data")
        .when(ratio_below(variance, verified, VERIFIED_BELOW), "Verified")
        .when(ratio_below(variance, verified, MINOR_BELOW), "Minor Discrepancy")
        .otherwise("Major Discrepancy")
    )
    return joined.select(
        "application_id",
        "cpr_number",
        "applicant_name",
        "application_date",
        "declared_income",
        "verified_income",
        "tax_year",
        "tax_paid",
        variance.alias("income_variance"),
        ratio(variance, verified).alias("income_variance_pct"),
        status.alias("verification_status"),
        F.coalesce(ratio_exceeds(variance, verified, REVIEW_ABOVE), F.lit(False)).alias("requires_manual_review"),
        lit_instant(run_ts).alias("processed_at"),
    )


def _join_key(cpr: Column, year: Column, side: int, *rest: str) -> Column:
    """Join key whose NULL parts never match and are spread over many partitions.

    Rows with a NULL person or year cannot match; giving each a side tag and a
    salt keeps a mass of such rows from landing in one task of the full outer
    join, which adaptive skew handling does not split.  The salt is a hash of the
    row's columns (``rest`` too), so a repeated task deals its rows out alike.
    """
    missing = cpr.isNull() | year.isNull()
    return F.struct(
        F.when(missing, F.lit(side)).otherwise(F.lit(0)).alias("tag"),
        cpr.alias("cpr"),
        year.alias("year"),
        F.when(missing, F.pmod(F.xxhash64(cpr, year, *rest), F.lit(1024)).cast("int")).otherwise(F.lit(0)).alias("salt"),
    )


def income_match(
    applications: DataFrame, tax_income: DataFrame, members: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Applications and tax rows matched in both directions by person and year.

    ``applications`` holds one row per application id; ``members`` one row per
    person id.  A pair within 10% of the tax income is a Match, otherwise a
    Discrepancy; unmatched rows are No SKAT Data or No Application Data.
    """
    apps = applications.select(
        F.col("cpr_number").alias("app_cpr"),
        F.year("application_date").cast("bigint").alias("app_year"),
        F.col("annual_income").alias("application_annual_income"),
        F.lit(True).alias("has_application"),
    ).withColumn("k", _join_key(F.col("app_cpr"), F.col("app_year"), 1, "application_annual_income"))
    tax = tax_income.select(
        F.col("cpr_number").alias("tax_cpr"),
        "tax_year",
        F.col("annual_income").alias("skat_annual_income"),
        "tax_paid",
        F.lit(True).alias("has_tax"),
    ).withColumn("k", _join_key(F.col("tax_cpr"), F.col("tax_year"), 2, "skat_annual_income", "tax_paid"))
    joined = apps.join(tax, "k", "full_outer")
    matched = joined.select(
        F.when(F.col("has_application"), F.col("app_cpr")).otherwise(F.col("tax_cpr")).alias("cpr_number"),
        F.when(F.col("has_tax"), F.col("tax_year")).otherwise(F.col("app_year")).alias("tax_year"),
        "skat_annual_income",
        "tax_paid",
        "application_annual_income",
        "has_application",
        "has_tax",
    )
    people = members.select("cpr_number", "full_name", "age", "city")
    difference = F.abs(F.col("application_annual_income") - F.col("skat_annual_income"))
    status = (
        F.when(F.col("has_tax").isNull(), "No SKAT Data")
        .when(F.col("has_application").isNull(), "No Application Data")
        .when(F.coalesce(ratio_at_most(difference, F.col("skat_annual_income"), MATCH_AT_MOST), F.lit(False)), "Match")
        .otherwise("Discrepancy")
    )
    return matched.join(people, "cpr_number", "left").select(
        "cpr_number",
        "full_name",
        "age",
        "city",
        "tax_year",
        "skat_annual_income",
        "tax_paid",
        "application_annual_income",
        status.alias("income_match_status"),
        lit_instant(run_ts).alias("processed_at"),
    )


# Reference SQL (DuckDB dialect) with default parameters.
def _below(v: str, t: str, threshold: str) -> str:
    return f"(CASE WHEN {t} > 0 THEN {v} < {t} * {threshold} WHEN {t} < 0 THEN {v} > {t} * {threshold} END)"


def _above(v: str, t: str, threshold: str) -> str:
    return f"(CASE WHEN {t} > 0 THEN {v} > {t} * {threshold} WHEN {t} < 0 THEN {v} < {t} * {threshold} END)"


def _at_most(v: str, t: str, threshold: str) -> str:
    return f"(CASE WHEN {t} > 0 THEN {v} <= {t} * {threshold} WHEN {t} < 0 THEN {v} >= {t} * {threshold} END)"


def _income_verification_sql() -> str:
    from benefitlake.operators.housing.applications import APPLICATIONS_ENRICHED_SQL

    v, t = "abs(ae.annual_income - tx.annual_income)", "tx.annual_income"
    return f"""
WITH ae AS ({APPLICATIONS_ENRICHED_SQL})
SELECT ae.application_id, ae.cpr_number, ae.applicant_name, ae.application_date,
       ae.annual_income AS declared_income, tx.annual_income AS verified_income,
       tx.tax_year, tx.tax_paid,
       CAST({v} AS DECIMAL(19,2)) AS income_variance,
       CAST({v} AS DOUBLE) / NULLIF(CAST({t} AS DOUBLE), 0) AS income_variance_pct,
       CASE WHEN {t} IS NULL THEN 'No SKAT Data'
            WHEN {_below(v, t, '0.05')} THEN 'Verified'
            WHEN {_below(v, t, '0.10')} THEN 'Minor Discrepancy'
            ELSE 'Major Discrepancy' END AS verification_status,
       coalesce({_above(v, t, '0.20')}, FALSE) AS requires_manual_review,
       ae.processed_at
FROM ae LEFT JOIN tax_income tx
  ON ae.cpr_number = tx.cpr_number AND tx.tax_year = year(ae.application_date)
"""


INCOME_VERIFICATION_SQL = _income_verification_sql()


def _income_match_sql() -> str:
    from benefitlake.operators.housing.applications import APPLICATIONS_INCREMENTAL_SQL
    from benefitlake.operators.pension.members import MEMBERS_INCREMENTAL_SQL

    v, t = "abs(j.app_income - j.tax_income)", "j.tax_income"
    return f"""
WITH a AS (
  SELECT cpr_number, CAST(year(application_date) AS BIGINT) AS app_year,
         annual_income AS app_income, TRUE AS has_a
  FROM ({APPLICATIONS_INCREMENTAL_SQL})
),
tx AS (SELECT cpr_number, tax_year, annual_income AS tax_income, tax_paid, TRUE AS has_t FROM tax_income),
m AS ({MEMBERS_INCREMENTAL_SQL}),
j AS (
  SELECT CASE WHEN a.has_a THEN a.cpr_number ELSE tx.cpr_number END AS cpr_number,
         CASE WHEN tx.has_t THEN tx.tax_year ELSE a.app_year END AS tax_year,
         tx.tax_income, tx.tax_paid, a.app_income, a.has_a, tx.has_t
  FROM a FULL OUTER JOIN tx ON a.cpr_number = tx.cpr_number AND a.app_year = tx.tax_year
)
SELECT j.cpr_number, m.full_name, m.age, m.city, j.tax_year,
       j.tax_income AS skat_annual_income, j.tax_paid,
       j.app_income AS application_annual_income,
       CASE WHEN j.has_t IS NULL THEN 'No SKAT Data'
            WHEN j.has_a IS NULL THEN 'No Application Data'
            WHEN coalesce({_at_most(v, t, '0.10')}, FALSE) THEN 'Match'
            ELSE 'Discrepancy' END AS income_match_status,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM j LEFT JOIN m ON j.cpr_number = m.cpr_number
"""


INCOME_MATCH_SQL = _income_match_sql()
