"""Table profiles, script-style build checks, id audits and the quality scorecard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.functions.aggregates import count_true, ratio
from benefitlake.functions.dates import lit_date, lit_instant
from benefitlake.functions.identity import (
    cpr_birth_date_matches,
    cpr_date_ok,
    cpr_format_ok,
    cpr_gender_matches,
    cvr_checksum_ok,
    cvr_format_ok,
)
from benefitlake.operators.quality.checks import duplicate_count, null_any_count, out_of_range_count

# Cleaned tables and their keys, as profiled for reviewers.
PROFILED_KEYS = (
    ("members_clean", "cpr_number"),
    ("contributions_enriched", "contribution_id"),
    ("applications_enriched", "application_id"),
)


def key_profile(tables: Mapping[str, DataFrame], keys=PROFILED_KEYS) -> DataFrame:
    """Row count and distinct non-NULL key count of each table."""
    frames = [
        tables[name].agg(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(key)).alias("unique_keys"),
        )
        for name, key in keys
    ]
    return reduce(DataFrame.unionByName, frames)


def null_profile(tables: Mapping[str, DataFrame], keys=PROFILED_KEYS) -> DataFrame:
    """Rows and NULL keys of each table."""
    frames = [
        tables[name].agg(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        )
        for name, key in keys
    ]
    return reduce(DataFrame.unionByName, frames)


def members_script_checks(members_clean: DataFrame, rows_written: int | None = None) -> DataFrame:
    """Row count and three checks of a members_clean build, in one aggregation.

    Duplicate ids are rows minus distinct ids, NULL counting as one id; missing
    names fail the build; ages outside 18-100 warn.
    """
    checks = members_clean.agg(
        F.count(F.lit(1)).alias("rows_written"),
        duplicate_count(members_clean, "cpr_number").alias("duplicate_ids"),
        null_any_count("first_name", "last_name").alias("missing_names"),
        out_of_range_count("age", 18, 100).alias("age_out_of_range"),
    )
    status = (
        F.when(F.col("missing_names") > 0, "FAIL")
        .when((F.col("duplicate_ids") > 0) | (F.col("age_out_of_range") > 0), "WARN")
        .otherwise("PASS")
    )
    return checks.select(
        F.col("rows_written").cast("bigint"),
        F.col("duplicate_ids").cast("bigint"),
        F.col("missing_names").cast("bigint"),
        F.col("age_out_of_range").cast("bigint"),
        status.alias("status"),
    )


def contributions_script_checks(contributions_due_date: DataFrame) -> DataFrame:
    """Row count, employer amounts outside 0-10,000 (a warning) and late rows of a build."""
    checks = contributions_due_date.agg(
        F.count(F.lit(1)).alias("rows_written"),
        out_of_range_count("employer_amount", 0, 10000).alias("employer_amount_out_of_range"),
        count_true(F.col("is_late")).alias("late_rows"),
    )
    return checks.select(
        F.col("rows_written").cast("bigint"),
        F.col("employer_amount_out_of_range").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.when(F.col("employer_amount_out_of_range") > 0, "WARN").otherwise("PASS").alias("status"),
    )


def cpr_validation(members: DataFrame) -> DataFrame:
    """Format, real date, birth-date agreement and gender-digit agreement of each person id."""
    cpr = F.col("cpr_number")
    return members.filter(cpr.isNotNull()).select(
        "cpr_number",
        cpr_format_ok(cpr).alias("format_ok"),
        cpr_date_ok(cpr).alias("date_ok"),
        cpr_birth_date_matches(cpr, F.col("birth_date")).alias("birth_date_matches"),
        cpr_gender_matches(cpr, F.col("gender")).alias("gender_matches"),
    )


def cvr_validation(employers: DataFrame) -> DataFrame:
    """Format and modulus-11 check digit of each company id."""
    cvr = F.col("cvr_number")
    return employers.select("cvr_number", cvr_format_ok(cvr).alias("format_ok"), cvr_checksum_ok(cvr).alias("checksum_ok"))


def check_temporal(applications: DataFrame, lo: dt.date = dt.date(2000, 1, 1), as_of: dt.date = AS_OF) -> DataFrame:
    """Applications approved before they were made, or dated outside [lo, as_of]."""
    low, high = lit_date(lo), lit_date(as_of)

    def outside(c):
        return F.coalesce((F.col(c) < low) | (F.col(c) > high), F.lit(False))

    before = F.coalesce(F.col("approval_date") < F.col("application_date"), F.lit(False))
    out = outside("application_date") | outside("approval_date")
    return applications.select(
        "application_id",
        "application_date",
        "approval_date",
        before.alias("approved_before_applied"),
        out.alias("out_of_range"),
    ).filter(F.col("approved_before_applied") | F.col("out_of_range"))


COMPLETENESS_COLUMNS = (
    "cpr_number",
    "first_name",
    "last_name",
    "full_name",
    "gender",
    "birth_date",
    "age",
    "postal_code",
    "city",
    "is_active",
)


def quality_scorecard(
    members_clean: DataFrame, members: DataFrame, report: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Completeness, valid records, freshness and checks passed against their targets."""
    filled = sum(F.count(F.col(c)) for c in COMPLETENESS_COLUMNS)
    cells = F.count(F.lit(1)) * len(COMPLETENESS_COLUMNS)
    member_metrics = members_clean.agg(
        ratio(filled, cells).alias("completeness"),
        ratio(count_true(F.col("is_valid_record")), F.count(F.lit(1))).alias("valid_records"),
    )
    hours = (F.unix_micros(lit_instant(run_ts)) - F.max(F.unix_micros("last_updated"))).cast("double") / 3.6e9
    freshness = members.agg(F.lit("freshness_hours").alias("metric"), hours.alias("value"))
    passed = report.agg(
        F.lit("checks_passed").alias("metric"),
        ratio(F.count_if(F.col("status") == "PASS"), F.count(F.lit(1))).alias("value"),
    )
    long = reduce(
        DataFrame.unionByName,
        [member_metrics.unpivot([], ["completeness", "valid_records"], "metric", "value"), freshness, passed],
    )
    target = (
        F.when(F.col("metric") == "completeness", 0.99)
        .when(F.col("metric") == "valid_records", 0.95)
        .otherwise(1.0)
    )
    passed_col = (
        F.when(F.col("metric") == "freshness_hours", F.col("value") < F.col("target"))
        .when(F.col("metric") == "checks_passed", F.col("value") == F.col("target"))
        .otherwise(F.col("value") >= F.col("target"))
    )
    return long.withColumn("target", target).select("metric", "value", "target", passed_col.alias("passed"))



# Reference SQL (DuckDB dialect) with default parameters.
def _profile_sql(kind: str) -> str:
    from benefitlake.operators.quality.checks import _source

    parts = []
    for name, key in PROFILED_KEYS:
        if kind == "keys":
            parts.append(
                f"SELECT '{name}' AS model, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(DISTINCT {key}) AS BIGINT) AS unique_keys FROM {_source(name)} AS t"
            )
        else:
            parts.append(
                f"SELECT '{name}' AS model, CAST(count(*) AS BIGINT) AS total_rows, "
                f"CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_keys FROM {_source(name)} AS t"
            )
    return "\nUNION ALL\n".join(parts)


KEY_PROFILE_SQL = _profile_sql("keys")
NULL_PROFILE_SQL = _profile_sql("nulls")


def _members_script_checks_sql() -> str:
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL

    return f"""
WITH m AS ({MEMBERS_CLEAN_SQL}),
c AS (
  SELECT count(*) AS n,
         count(*) - (count(DISTINCT cpr_number) + max(CASE WHEN cpr_number IS NULL THEN 1 ELSE 0 END)) AS dup,
         count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL) AS missing,
         count(*) FILTER (WHERE age < 18 OR age > 100) AS out_of_range
  FROM m
)
SELECT CAST(n AS BIGINT) AS rows_written, CAST(dup AS BIGINT) AS duplicate_ids,
       CAST(missing AS BIGINT) AS missing_names, CAST(out_of_range AS BIGINT) AS age_out_of_range,
       CASE WHEN missing > 0 THEN 'FAIL' WHEN dup > 0 OR out_of_range > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
"""


MEMBERS_SCRIPT_CHECKS_SQL = _members_script_checks_sql()


def _contributions_script_checks_sql() -> str:
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_DUE_DATE_SQL

    return f"""
WITH d AS ({CONTRIBUTIONS_DUE_DATE_SQL}),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE employer_amount < 0 OR employer_amount > 10000) AS bad,
         count(*) FILTER (WHERE is_late) AS late
  FROM d
)
SELECT CAST(n AS BIGINT) AS rows_written, CAST(bad AS BIGINT) AS employer_amount_out_of_range,
       CAST(late AS BIGINT) AS late_rows, CASE WHEN bad > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
"""


CONTRIBUTIONS_SCRIPT_CHECKS_SQL = _contributions_script_checks_sql()

CPR_VALIDATION_SQL = """
WITH v AS (
  SELECT cpr_number, birth_date, gender,
         coalesce(regexp_full_match(cpr_number, '[0-9]{6}-[0-9]{4}'), FALSE) AS format_ok
  FROM members WHERE cpr_number IS NOT NULL
),
d AS (
  SELECT *, format_ok AND try_strptime('20' || substr(cpr_number, 5, 2) || '-' || substr(cpr_number, 3, 2)
                                       || '-' || substr(cpr_number, 1, 2), '%Y-%m-%d') IS NOT NULL AS date_ok
  FROM v
)
SELECT cpr_number, format_ok, date_ok,
       date_ok AND coalesce(strftime(birth_date, '%d%m%y') = substr(cpr_number, 1, 6), FALSE) AS birth_date_matches,
       format_ok AND coalesce(gender = CASE WHEN format_ok AND CAST(substr(cpr_number, 11, 1) AS INTEGER) % 2 = 1
                                            THEN 'M' ELSE 'F' END, FALSE) AS gender_matches
FROM d
"""

CVR_VALIDATION_SQL = """
WITH v AS (SELECT cvr_number, coalesce(regexp_full_match(cvr_number, '[0-9]{8}'), FALSE) AS format_ok FROM employers)
SELECT cvr_number, format_ok,
       format_ok AND coalesce(CASE WHEN format_ok THEN (
           2 * CAST(substr(cvr_number, 1, 1) AS INTEGER) + 7 * CAST(substr(cvr_number, 2, 1) AS INTEGER)
         + 6 * CAST(substr(cvr_number, 3, 1) AS INTEGER) + 5 * CAST(substr(cvr_number, 4, 1) AS INTEGER)
         + 4 * CAST(substr(cvr_number, 5, 1) AS INTEGER) + 3 * CAST(substr(cvr_number, 6, 1) AS INTEGER)
         + 2 * CAST(substr(cvr_number, 7, 1) AS INTEGER) + 1 * CAST(substr(cvr_number, 8, 1) AS INTEGER)) % 11 = 0
       END, FALSE) AS checksum_ok
FROM v
"""

CHECK_TEMPORAL_SQL = """
WITH t AS (
  SELECT application_id, application_date, approval_date,
         coalesce(approval_date < application_date, FALSE) AS approved_before_applied,
         coalesce(application_date < DATE '2000-01-01' OR application_date > DATE '2025-01-15', FALSE)
           OR coalesce(approval_date < DATE '2000-01-01' OR approval_date > DATE '2025-01-15', FALSE) AS out_of_range
  FROM applications
)
SELECT * FROM t WHERE approved_before_applied OR out_of_range
"""


def _quality_scorecard_sql() -> str:
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL
    from benefitlake.operators.quality.checks import QUALITY_REPORT_SQL

    filled = " + ".join(f"count({c})" for c in COMPLETENESS_COLUMNS)
    return f"""
WITH m AS ({MEMBERS_CLEAN_SQL}), r AS ({QUALITY_REPORT_SQL}),
v AS (
  SELECT 'completeness' AS metric, CAST({filled} AS DOUBLE) / (count(*) * {len(COMPLETENESS_COLUMNS)}) AS value FROM m
  UNION ALL
  SELECT 'valid_records', CAST(count(*) FILTER (WHERE is_valid_record) AS DOUBLE) / count(*) FROM m
  UNION ALL
  SELECT 'freshness_hours',
         CAST(epoch_us(TIMESTAMPTZ '2025-01-31 00:00:00+00') - max(epoch_us(last_updated)) AS DOUBLE) / 3.6e9
  FROM members
  UNION ALL
  SELECT 'checks_passed', CAST(count(*) FILTER (WHERE status = 'PASS') AS DOUBLE) / count(*) FROM r
),
t AS (
  SELECT metric, value,
         CASE metric WHEN 'completeness' THEN 0.99 WHEN 'valid_records' THEN 0.95 ELSE 1.0 END::DOUBLE AS target
  FROM v
)
SELECT metric, value, target,
       CASE metric WHEN 'freshness_hours' THEN value < target WHEN 'checks_passed' THEN value = target
                   ELSE value >= target END AS passed
FROM t
"""


QUALITY_SCORECARD_SQL = _quality_scorecard_sql()
