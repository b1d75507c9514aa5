"""Declared data checks: not-null, unique, accepted values and references.

Each check returns its violations and passes when there are none.  Checks on
one table are fused into one aggregation (one scan computes every NULL count of
the table), and reference checks reduce the child to its distinct keys before
the anti-join, so a fact table is never shuffled whole to find a handful of
orphans.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The declared suite, as (table, column) or (table, column, allowed values) or
# (child table, child column, parent table, parent column).
NOT_NULL_CHECKS = (
    ("members", "cpr_number"),
    ("employers", "cvr_number"),
    ("contributions", "contribution_id"),
    ("contributions", "total_amount"),
    ("applications", "application_id"),
    ("employments", "cpr_number"),
    ("employments", "cvr_number"),
)

UNIQUE_CHECKS = (
    ("members", "cpr_number"),
    ("employers", "cvr_number"),
    ("contributions", "contribution_id"),
    ("applications", "application_id"),
)

ACCEPTED_VALUE_CHECKS = (
    ("members_clean", "gender", ("M", "F")),
    ("members_clean", "civil_status", ("Single", "Married", "Divorced", "Widowed")),
    ("contributions_enriched", "employer_size", ("Micro", "Small", "Medium", "Large")),
    ("applications_enriched", "status", ("Pending", "Approved", "Rejected", "Under Review")),
    ("applications_enriched", "dwelling_type", ("Apartment", "House", "Room", "Other")),
)

RELATIONSHIP_CHECKS = (
    ("contributions_enriched", "cpr_number", "members_clean", "cpr_number"),
    ("contributions_enriched", "cvr_number", "employers", "cvr_number"),
    ("applications_enriched", "cpr_number", "members_clean", "cpr_number"),
    ("income_verification", "cpr_number", "members_clean", "cpr_number"),
    ("members_clean", "cpr_number", "members", "cpr_number"),
)


# The full declared suite over raw, SILVER and GOLD tables: 96 checks.
_SIZES = ("Micro", "Small", "Medium", "Large")
FULL_NOT_NULL_CHECKS = NOT_NULL_CHECKS + tuple(
    (table, column)
    for table, columns in (
        ("members_clean", "cpr_number first_name last_name full_name gender birth_date age postal_code city "
                          "is_active is_valid_record processed_at"),
        ("contributions_enriched", "contribution_id cpr_number cvr_number contribution_period contribution_year "
                                   "contribution_month employer_amount employee_amount total_amount payment_date "
                                   "is_late days_late is_anomaly created_at processed_at"),
        ("member_risk_summary", "cpr_number full_name total_contributed_amount total_contributions "
                                "late_contributions_count late_payment_rate first_contribution_period "
                                "last_contribution_period payment_risk_category processed_at"),
        ("employer_member_summary", "cvr_number company_name industry_name total_members_contributing "
                                    "total_employer_contributions avg_monthly_contribution_per_member "
                                    "total_late_payments processed_at"),
        ("applications_enriched", "application_id cpr_number application_date status annual_income monthly_rent "
                                  "household_size dwelling_size_m2 processed_at"),
        ("member_housing_summary", "cpr_number full_name total_applications approved_applications "
                                   "rejected_applications approval_rate processed_at"),
        ("income_match", "cpr_number full_name tax_year income_match_status processed_at"),
    )
    for column in columns.split()
)
FULL_UNIQUE_CHECKS = UNIQUE_CHECKS + (
    ("members_clean", "cpr_number"),
    ("contributions_enriched", "contribution_id"),
    ("member_risk_summary", "cpr_number"),
    ("employer_member_summary", "cvr_number"),
    ("applications_enriched", "application_id"),
    ("member_housing_summary", "cpr_number"),
)
FULL_ACCEPTED_VALUE_CHECKS = ACCEPTED_VALUE_CHECKS + (
    ("member_risk_summary", "payment_risk_category", ("Low Risk", "Medium Risk", "High Risk")),
    ("employer_member_summary", "size_category", _SIZES),
    ("income_match", "income_match_status", ("Match", "Discrepancy", "No SKAT Data", "No Application Data")),
)
FULL_RELATIONSHIP_CHECKS = RELATIONSHIP_CHECKS[:3] + (
    ("income_match", "cpr_number", "members_clean", "cpr_number"),
    RELATIONSHIP_CHECKS[4],
)

def _status(failures):
    return F.when(failures == 0, "PASS").otherwise("FAIL")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: Mapping[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """NULL rows per checked column, one row per check, passing checks included."""
    by_table: dict[str, list[str]] = {}
    for table, column in checks:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(
            counts.unpivot([], columns, "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames).select("table_name", "column_name", "null_rows", _status(F.col("null_rows")).alias("status"))


def check_unique(tables: Mapping[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """Each non-NULL key value that occurs in more than one row, with its row count."""
    frames = [
        tables[table]
        .filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        # Numbers take less memory than their text, so only repeated ones become text.
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("key_value").cast("string").alias("key_value"), "occurrences",
        )
        for table, column in checks
    ]
    return _union(frames)


def check_accepted_values(tables: Mapping[str, DataFrame], checks=ACCEPTED_VALUE_CHECKS) -> DataFrame:
    """Each non-NULL value outside its allowed set, compared exactly, with its row count."""
    frames = [
        tables[table]
        .filter(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        for table, column, allowed in checks
    ]
    return _union(frames)


def check_relationships(tables: Mapping[str, DataFrame], checks=RELATIONSHIP_CHECKS) -> DataFrame:
    """Each non-NULL child key with no parent row, with the number of child rows holding it."""
    frames = []
    for child, column, parent, field in checks:
        child_keys = (
            tables[child]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("orphan_rows"))
        )
        parent_keys = tables[parent].select(F.col(field).alias("key_value")).filter(F.col("key_value").isNotNull()).distinct()
        frames.append(
            child_keys.join(parent_keys, "key_value", "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col("key_value").cast("string").alias("key_value"),
                "orphan_rows",
            )
        )
    return _union(frames)


def _suite(spark: SparkSession, not_null, unique, accepted, relationships) -> DataFrame:
    rows = (
        [("not_null", t, c) for t, c in not_null]
        + [("unique", t, c) for t, c in unique]
        + [("accepted_values", t, c) for t, c, _ in accepted]
        + [("relationships", t, c) for t, c, _, _ in relationships]
    )
    return spark.createDataFrame(rows, "check_type string, table_name string, column_name string")


def quality_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    not_null=NOT_NULL_CHECKS,
    unique=UNIQUE_CHECKS,
    accepted=ACCEPTED_VALUE_CHECKS,
    relationships=RELATIONSHIP_CHECKS,
) -> DataFrame:
    """One row per declared check with its violating rows and PASS or FAIL.

    Failures are NULL rows, rows whose key repeats (all of them), rows with a
    value outside the list, and orphan child rows.  Every check is reported,
    also when others fail.
    """
    failures = _union(
        [
            check_not_null(tables, not_null).select(F.lit("not_null").alias("check_type"), "table_name", "column_name",
                                          F.col("null_rows").alias("failures")),
            check_unique(tables, unique).groupBy("table_name", "column_name").agg(F.sum("occurrences").alias("failures"))
            .select(F.lit("unique").alias("check_type"), "table_name", "column_name", "failures"),
            check_accepted_values(tables, accepted).groupBy("table_name", "column_name").agg(F.sum("rows").alias("failures"))
            .select(F.lit("accepted_values").alias("check_type"), "table_name", "column_name", "failures"),
            check_relationships(tables, relationships)
            .groupBy(F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"))
            .agg(F.sum("orphan_rows").alias("failures"))
            .select(F.lit("relationships").alias("check_type"), "table_name", "column_name", "failures"),
        ]
    )
    keys = ["check_type", "table_name", "column_name"]
    report = _suite(spark, not_null, unique, accepted, relationships).join(failures, keys, "left")
    failures_col = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return report.select(*keys, failures_col.alias("failures"), _status(failures_col).alias("status"))




def duplicate_count(df: DataFrame, key: str):
    """Rows minus distinct keys, NULL counting as one key, as an aggregate column."""
    distinct = F.count_distinct(key) + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))
    return F.count(F.lit(1)) - F.coalesce(distinct, F.lit(0))


def null_any_count(*columns: str):
    """Rows where any of the columns is NULL, as an aggregate column."""
    condition = F.lit(False)
    for c in columns:
        condition = condition | F.col(c).isNull()
    return F.count_if(condition)


def out_of_range_count(column: str, lo, hi):
    """Rows whose value lies outside [lo, hi]; the bounds and NULL pass."""
    return F.count_if(F.coalesce((F.col(column) < lo) | (F.col(column) > hi), F.lit(False)))

# Reference SQL (DuckDB dialect) with default parameters.
def _built_tables_sql() -> dict[str, str]:
    from benefitlake.operators.housing.applications import APPLICATIONS_ENRICHED_SQL
    from benefitlake.operators.income.verification import INCOME_VERIFICATION_SQL
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_ENRICHED_SQL
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL

    from benefitlake.operators.housing.payments import MEMBER_HOUSING_SUMMARY_SQL
    from benefitlake.operators.income.verification import INCOME_MATCH_SQL
    from benefitlake.operators.pension.analytics import EMPLOYER_MEMBER_SUMMARY_SQL
    from benefitlake.operators.pension.summaries import MEMBER_RISK_SUMMARY_SQL

    built = {
        "members_clean": MEMBERS_CLEAN_SQL,
        "contributions_enriched": CONTRIBUTIONS_ENRICHED_SQL,
        "applications_enriched": APPLICATIONS_ENRICHED_SQL,
        "income_verification": INCOME_VERIFICATION_SQL,
        "member_risk_summary": MEMBER_RISK_SUMMARY_SQL,
        "employer_member_summary": EMPLOYER_MEMBER_SUMMARY_SQL,
        "member_housing_summary": MEMBER_HOUSING_SUMMARY_SQL,
        "income_match": INCOME_MATCH_SQL,
    }
    return {name: f"({sql})" for name, sql in built.items()}


def _source(name: str) -> str:
    return _built_tables_sql().get(name, name)


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}"
    for t, c in NOT_NULL_CHECKS
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_CHECKS
)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {_source(t)} AS src WHERE {c} IS NOT NULL AND {c} NOT IN ({_quoted(allowed)}) GROUP BY {c}"
    for t, c, allowed in ACCEPTED_VALUE_CHECKS
)

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, CAST(ch.{cc} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows FROM {_source(ct)} AS ch "
    f"WHERE ch.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_source(pt)} AS pa WHERE pa.{pc} = ch.{cc}) "
    f"GROUP BY ch.{cc}"
    for ct, cc, pt, pc in RELATIONSHIP_CHECKS
)


def _quality_report_sql(
    not_null=NOT_NULL_CHECKS,
    unique=UNIQUE_CHECKS,
    accepted=ACCEPTED_VALUE_CHECKS,
    relationships=RELATIONSHIP_CHECKS,
) -> str:
    parts = [
        f"SELECT 'not_null' AS check_type, '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {_source(t)} AS src"
        for t, c in not_null
    ]
    parts += [
        f"SELECT 'unique', '{t}', '{c}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
        f"(SELECT count(*) AS n FROM {_source(t)} AS src WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        for t, c in unique
    ]
    parts += [
        f"SELECT 'accepted_values', '{t}', '{c}', CAST(count(*) AS BIGINT) FROM {_source(t)} AS src "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_quoted(allowed)})"
        for t, c, allowed in accepted
    ]
    parts += [
        f"SELECT 'relationships', '{ct}', '{cc}', CAST(count(*) AS BIGINT) FROM {_source(ct)} AS ch "
        f"WHERE ch.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_source(pt)} AS pa WHERE pa.{pc} = ch.{cc})"
        for ct, cc, pt, pc in relationships
    ]
    union = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT check_type, table_name, column_name, failures, "
        f"CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ({union})"
    )


QUALITY_REPORT_SQL = _quality_report_sql()
DECLARED_CHECKS_REPORT_SQL = _quality_report_sql(
    FULL_NOT_NULL_CHECKS, FULL_UNIQUE_CHECKS, FULL_ACCEPTED_VALUE_CHECKS, FULL_RELATIONSHIP_CHECKS
)
