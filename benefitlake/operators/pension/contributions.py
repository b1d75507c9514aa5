"""Contribution enrichment: SILVER contributions in three variants.

* :func:`contributions_enriched` keeps the stored total and lateness flag and
  counts days late from the first day of the period.
* :func:`contributions_due_date` recomputes the total and lateness against a
  due date ``grace_days`` after the first of the following month.
* :func:`contributions_employment` is the scheduled chain's dated build with
  calendar parts and an employment type from weekly hours.

All three are left joins of the fact table to two dimensions.  The member
dimension grows with the scheme and is joined by a shuffle, which hashes the members;
employers are small and Spark broadcasts them when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold``.  AQE splits a hot employer or
member partition when a sort-merge join is chosen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import ANOMALY_HIGH, ANOMALY_LOW, EXPECTED_AMOUNT, GRACE_DAYS, RUN_TS
from benefitlake.functions.dates import due_date, lit_instant, period_start

ENRICHED_COLUMNS = [
    "contribution_id",
    "cpr_number",
    "member_name",
    "member_age",
    "cvr_number",
    "employer_name",
    "employer_industry",
    "employer_size",
    "contribution_period",
    "contribution_year",
    "contribution_month",
    "employer_amount",
    "employee_amount",
    "total_amount",
    "payment_date",
    "is_late",
    "days_late",
    "is_anomaly",
    "expected_amount",
    "amount_variance",
    "created_at",
    "processed_at",
]


def _member_lookup(members_clean: DataFrame) -> DataFrame:
    return members_clean.select(
        "cpr_number", F.col("full_name").alias("member_name"), F.col("age").alias("member_age")
    )


def _employer_lookup(employers: DataFrame) -> DataFrame:
    return employers.select(
        "cvr_number",
        F.col("company_name").alias("employer_name"),
        F.col("industry_name").alias("employer_industry"),
        F.col("size_category").alias("employer_size"),
    )


def is_anomaly(total):
    return F.when((total < ANOMALY_LOW) | (total > ANOMALY_HIGH), F.lit(True)).otherwise(F.lit(False))


def _expected():
    return F.lit(EXPECTED_AMOUNT).cast("decimal(18,2)")


def _joined(contributions: DataFrame, members_clean: DataFrame, employers: DataFrame) -> DataFrame:
    return contributions.join(_member_lookup(members_clean), "cpr_number", "left").join(
        _employer_lookup(employers), "cvr_number", "left"
    )


def contributions_enriched(
    contributions: DataFrame,
    members_clean: DataFrame,
    employers: DataFrame,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Every contribution with member and employer attributes, period parts and checks.

    A key matching k dimension rows yields k rows; a NULL or unknown key one row
    with NULL attributes.  Days late count from the first day of the period for
    rows flagged late.
    """
    start = period_start(F.col("contribution_period"))
    return _joined(contributions, members_clean, employers).select(
        "contribution_id",
        "cpr_number",
        "member_name",
        "member_age",
        "cvr_number",
        "employer_name",
        "employer_industry",
        "employer_size",
        "contribution_period",
        F.year(start).alias("contribution_year"),
        F.month(start).alias("contribution_month"),
        "employer_amount",
        "employee_amount",
        "total_amount",
        "payment_date",
        "is_late",
        F.when(F.col("is_late"), F.datediff(F.col("payment_date"), start)).otherwise(F.lit(0)).alias("days_late"),
        is_anomaly(F.col("total_amount")).alias("is_anomaly"),
        _expected().alias("expected_amount"),
        (F.col("total_amount") - _expected()).alias("amount_variance"),
        "created_at",
        lit_instant(run_ts).alias("processed_at"),
    )


def contributions_due_date(
    contributions: DataFrame,
    members_clean: DataFrame,
    employers: DataFrame,
    run_ts: dt.datetime = RUN_TS,
    grace_days: int = GRACE_DAYS,
    kept: Sequence[str] = (),
) -> DataFrame:
    """As :func:`contributions_enriched`, recomputing total and lateness.

    The total is employer plus employee amount; a row is late when paid after
    the due date, and days late count from the due date.  A NULL payment date or
    malformed period is on time.  Columns of ``contributions`` named in ``kept``
    come last.
    """
    return with_due_dates(_joined(contributions, members_clean, employers), run_ts, grace_days, kept)


def with_due_dates(
    looked_up: DataFrame, run_ts: dt.datetime = RUN_TS, grace_days: int = GRACE_DAYS, kept: Sequence[str] = ()
) -> DataFrame:
    """:func:`contributions_due_date` of contributions that have their member and employer attributes, as enriched ones do."""
    start = period_start(F.col("contribution_period"))
    due = due_date(start, grace_days)
    total = F.col("employer_amount") + F.col("employee_amount")
    late = F.coalesce(F.col("payment_date") > due, F.lit(False))
    return looked_up.select(
        "contribution_id",
        "cpr_number",
        "member_name",
        "member_age",
        "cvr_number",
        "employer_name",
        "employer_industry",
        "employer_size",
        "contribution_period",
        F.year(start).alias("contribution_year"),
        F.month(start).alias("contribution_month"),
        "employer_amount",
        "employee_amount",
        total.alias("total_amount"),
        "payment_date",
        late.alias("is_late"),
        F.when(late, F.datediff(F.col("payment_date"), due)).otherwise(F.lit(0)).alias("days_late"),
        is_anomaly(total).alias("is_anomaly"),
        _expected().alias("expected_amount"),
        (total - _expected()).alias("amount_variance"),
        "created_at",
        lit_instant(run_ts).alias("processed_at"),
        *kept,
    )


def employment_type(hours):
    return F.when(hours >= 37, "Full-time").when(hours >= 20, "Part-time").otherwise("Minimal")


EMPLOYMENT_COLUMNS = [
    "contribution_id",
    "cpr_number",
    "employer_cvr",
    "employer_name",
    "contribution_date",
    "contribution_year",
    "contribution_month",
    "contribution_quarter",
    "employee_contribution_dkk",
    "employer_contribution_dkk",
    "total_contribution_dkk",
    "hours_worked",
    "employment_type",
    "member_age",
    "member_gender",
    "processed_at",
]


def contributions_employment(
    contributions: DataFrame,
    members_profiled: DataFrame,
    employers: DataFrame,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Scheduled-chain contribution build from dated rows, with an employment type."""
    members = members_profiled.select(
        "cpr_number", F.col("age").alias("member_age"), F.col("gender").alias("member_gender")
    )
    firms = employers.select("cvr_number", F.col("company_name").alias("employer_name"))
    dated = contributions.filter(F.col("contribution_date").isNotNull())
    return (
        dated.join(members, "cpr_number", "left")
        .join(firms, "cvr_number", "left")
        .select(
            "contribution_id",
            "cpr_number",
            F.col("cvr_number").alias("employer_cvr"),
            "employer_name",
            "contribution_date",
            F.year("contribution_date").alias("contribution_year"),
            F.month("contribution_date").alias("contribution_month"),
            F.quarter("contribution_date").alias("contribution_quarter"),
            F.col("employee_amount").alias("employee_contribution_dkk"),
            F.col("employer_amount").alias("employer_contribution_dkk"),
            (F.col("employee_amount") + F.col("employer_amount")).alias("total_contribution_dkk"),
            "hours_worked",
            employment_type(F.col("hours_worked")).alias("employment_type"),
            "member_age",
            "member_gender",
            lit_instant(run_ts).alias("processed_at"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables with default parameters.
PERIOD_START_SQL = (
    "CASE WHEN regexp_full_match(coalesce({p}, ''), '[0-9]{{4}}-(0[1-9]|1[0-2])') "
    "THEN make_date(CAST(substr({p}, 1, 4) AS INTEGER), CAST(substr({p}, 6, 2) AS INTEGER), 1) END"
)

_MEMBERS_CLEAN_CTE = """
members_clean AS (
  SELECT cpr_number, first_name || ' ' || last_name AS full_name,
         CAST(year(DATE '2025-01-15') - year(birth_date) AS INTEGER) AS age,
         civil_status, city
  FROM members
)"""

CONTRIBUTIONS_ENRICHED_SQL = f"""
WITH {_MEMBERS_CLEAN_CTE},
c AS (SELECT *, {PERIOD_START_SQL.format(p='contribution_period')} AS ps FROM contributions)
SELECT c.contribution_id, c.cpr_number, m.full_name AS member_name, m.age AS member_age,
       c.cvr_number, e.company_name AS employer_name, e.industry_name AS employer_industry,
       e.size_category AS employer_size, c.contribution_period,
       CAST(year(c.ps) AS INTEGER) AS contribution_year,
       CAST(month(c.ps) AS INTEGER) AS contribution_month,
       c.employer_amount, c.employee_amount, c.total_amount, c.payment_date, c.is_late,
       CASE WHEN c.is_late THEN CAST(c.payment_date - c.ps AS INTEGER) ELSE 0 END AS days_late,
       CASE WHEN c.total_amount < 100 OR c.total_amount > 500 THEN TRUE ELSE FALSE END AS is_anomaly,
       CAST(270.00 AS DECIMAL(18,2)) AS expected_amount,
       CAST(c.total_amount - CAST(270.00 AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS amount_variance,
       c.created_at,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM c
LEFT JOIN members_clean m ON c.cpr_number = m.cpr_number
LEFT JOIN employers e ON c.cvr_number = e.cvr_number
"""

CONTRIBUTIONS_DUE_DATE_SQL = f"""
WITH {_MEMBERS_CLEAN_CTE},
c AS (
  SELECT *, CAST(employer_amount + employee_amount AS DECIMAL(19,2)) AS total,
         {PERIOD_START_SQL.format(p='contribution_period')} AS ps
  FROM contributions
),
d AS (
  SELECT *, CAST(ps + INTERVAL 1 MONTH + INTERVAL 10 DAY AS DATE) AS due,
         coalesce(payment_date > CAST(ps + INTERVAL 1 MONTH + INTERVAL 10 DAY AS DATE), FALSE) AS late
  FROM c
)
SELECT d.contribution_id, d.cpr_number, m.full_name AS member_name, m.age AS member_age,
       d.cvr_number, e.company_name AS employer_name, e.industry_name AS employer_industry,
       e.size_category AS employer_size, d.contribution_period,
       CAST(year(d.ps) AS INTEGER) AS contribution_year,
       CAST(month(d.ps) AS INTEGER) AS contribution_month,
       d.employer_amount, d.employee_amount, d.total AS total_amount, d.payment_date,
       d.late AS is_late,
       CASE WHEN d.late THEN CAST(d.payment_date - d.due AS INTEGER) ELSE 0 END AS days_late,
       CASE WHEN d.total < 100 OR d.total > 500 THEN TRUE ELSE FALSE END AS is_anomaly,
       CAST(270.00 AS DECIMAL(18,2)) AS expected_amount,
       CAST(d.total - CAST(270.00 AS DECIMAL(18,2)) AS DECIMAL(20,2)) AS amount_variance,
       d.created_at,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM d
LEFT JOIN members_clean m ON d.cpr_number = m.cpr_number
LEFT JOIN employers e ON d.cvr_number = e.cvr_number
"""


def _contributions_incremental_sql() -> str:
    from benefitlake.operators.pension.members import MEMBERS_INCREMENTAL_SQL, latest_sql
    from benefitlake.sources.schemas import CONTRIBUTIONS, EMPLOYERS

    return f"""
WITH m AS ({MEMBERS_INCREMENTAL_SQL}),
e AS ({latest_sql("SELECT * FROM employers", "cvr_number", "num_employees", EMPLOYERS.names)}),
c AS (
  SELECT *, {PERIOD_START_SQL.format(p='contribution_period')} AS ps
  FROM ({latest_sql("SELECT * FROM contributions", "contribution_id", "created_at", CONTRIBUTIONS.names)})
)
SELECT c.contribution_id, c.cpr_number, m.full_name AS member_name, m.age AS member_age,
       c.cvr_number, e.company_name AS employer_name, e.industry_name AS employer_industry,
       e.size_category AS employer_size, c.contribution_period,
       CAST(year(c.ps) AS INTEGER) AS contribution_year,
       CAST(month(c.ps) AS INTEGER) AS contribution_month,
       c.employer_amount, c.employee_amount, c.total_amount, c.payment_date, c.is_late,
       CASE WHEN c.is_late THEN CAST(c.payment_date - c.ps AS INTEGER) ELSE 0 END AS days_late,
       CASE WHEN c.total_amount < 100 OR c.total_amount > 500 THEN TRUE ELSE FALSE END AS is_anomaly,
       CAST(270.00 AS DECIMAL(18,2)) AS expected_amount,
       CAST(c.total_amount - CAST(270.00 AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS amount_variance,
       c.created_at,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM c
LEFT JOIN m ON c.cpr_number = m.cpr_number
LEFT JOIN e ON c.cvr_number = e.cvr_number
"""


# After both incremental runs: one row per contribution id, enriched from the
# newest member row and the largest row of a repeated employer id.
CONTRIBUTIONS_INCREMENTAL_SQL = _contributions_incremental_sql()


def _contributions_employment_sql() -> str:
    from benefitlake.operators.pension.members import MEMBERS_PROFILED_SQL

    return f"""
WITH mp AS ({MEMBERS_PROFILED_SQL})
SELECT c.contribution_id, c.cpr_number, c.cvr_number AS employer_cvr, e.company_name AS employer_name,
       c.contribution_date,
       CAST(year(c.contribution_date) AS INTEGER) AS contribution_year,
       CAST(month(c.contribution_date) AS INTEGER) AS contribution_month,
       CAST(quarter(c.contribution_date) AS INTEGER) AS contribution_quarter,
       c.employee_amount AS employee_contribution_dkk, c.employer_amount AS employer_contribution_dkk,
       CAST(c.employee_amount + c.employer_amount AS DECIMAL(19,2)) AS total_contribution_dkk,
       c.hours_worked,
       CASE WHEN c.hours_worked >= 37 THEN 'Full-time' WHEN c.hours_worked >= 20 THEN 'Part-time'
            ELSE 'Minimal' END AS employment_type,
       mp.age AS member_age, mp.gender AS member_gender,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM contributions c
LEFT JOIN mp ON c.cpr_number = mp.cpr_number
LEFT JOIN employers e ON c.cvr_number = e.cvr_number
WHERE c.contribution_date IS NOT NULL
"""


CONTRIBUTIONS_EMPLOYMENT_SQL = _contributions_employment_sql()
