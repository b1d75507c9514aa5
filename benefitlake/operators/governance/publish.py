"""Governed publication: role masks, column labels, access logs and subject access.

Masks are applied last, after every join and grouping, because a masked id
no longer joins.  Labels travel in each column's schema metadata, which Parquet
keeps in its footer, so a reader (or a masking step) can find PII columns of a
table it did not build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.dates import lit_instant, shift_instant
from benefitlake.functions.masking import MASKED_ADDRESS, MASKED_CPR, effective_role, mask_address, mask_cpr

Mask = str  # "cpr" or "address"

MASKS = {"cpr": mask_cpr, "address": mask_address}


def masked(df: DataFrame, masks: Mapping[str, Mask], role: str) -> DataFrame:
    """``df`` with the named columns masked for ``role``; column order and types unchanged."""
    return df.withColumns({column: MASKS[kind](F.col(column), role).alias(column) for column, kind in masks.items()})


def publish_masked_view(df: DataFrame, masks: Mapping[str, Mask], role: str, view: str) -> DataFrame:
    """Publish the masked rows as a session view named ``<view>_<role>`` and return them.

    The name carries the role whose masks apply, so an unknown role can only
    publish the analyst's view.
    """
    out = masked(df, masks, role)
    out.createOrReplaceTempView(f"{view}_{effective_role(role)}")
    return out


# Labels of the member table's columns: classification per column, the rest shared.
CLASSIFICATION_LEVELS = ("PUBLIC", "INTERNAL", "CONFIDENTIAL", "PII", "SENSITIVE")
MEMBER_CLASSIFICATION = {
    "cpr_number": "PII",
    "first_name": "PII",
    "last_name": "PII",
    "full_name": "PII",
    "birth_date": "PII",
    "street_address": "PII",
    "gender": "SENSITIVE",
    "civil_status": "SENSITIVE",
    "age": "CONFIDENTIAL",
    "postal_code": "CONFIDENTIAL",
    "city": "CONFIDENTIAL",
    "is_active": "INTERNAL",
    "registration_date": "INTERNAL",
    "last_updated": "INTERNAL",
    "is_valid_record": "INTERNAL",
    "processed_at": "INTERNAL",
}


def tag_columns(
    df: DataFrame,
    classification: Mapping[str, str],
    domain: str,
    cost_center: str,
    owner: str,
    default_level: str = "INTERNAL",
) -> DataFrame:
    """Attach the four governance labels to every column's metadata."""
    labelled = {}
    for field in df.schema.fields:
        level = classification.get(field.name, default_level)
        if level not in CLASSIFICATION_LEVELS:
            raise ValueError(f"unknown classification {level!r} for {field.name}")
        meta = {
            **field.metadata,
            "data_classification": level,
            "data_domain": domain,
            "cost_center": cost_center,
            "data_owner": owner,
        }
        labelled[field.name] = F.col(field.name).alias(field.name, metadata=meta)
    return df.select([labelled[f.name] for f in df.schema.fields])


def columns_labelled(df: DataFrame, level: str) -> list[str]:
    """Names of the columns that carry the given classification."""
    return [f.name for f in df.schema.fields if f.metadata.get("data_classification") == level]


DOMAIN_DATABASES = ("PENSION_DB", "HOUSING_DB", "INTEGRATION_DB")

ACCESS_LOG_COLUMNS = [
    "query_id",
    "query_text",
    "user_name",
    "role_name",
    "database_name",
    "schema_name",
    "start_time",
    "end_time",
    "total_elapsed_time",
    "rows_produced",
    "execution_status",
]


def contains_ignore_case(text: Column, needle: str) -> Column:
    return F.lower(text).contains(needle.lower())


def sensitive_access_log(
    query_history: DataFrame,
    databases: tuple[str, ...] = DOMAIN_DATABASES,
    run_ts: dt.datetime = RUN_TS,
    days: int = 90,
) -> DataFrame:
    """Queries in the domain databases whose text names the person-id column, newest first.

    Only queries that name the column are found; ``SELECT *`` reads of ids are not.
    """
    since = shift_instant(lit_instant(run_ts), "day", -days)
    return (
        query_history.filter(
            F.col("database_name").isin(list(databases))
            & contains_ignore_case(F.col("query_text"), "cpr_number")
            & (F.col("start_time") >= since)
        )
        .select(ACCESS_LOG_COLUMNS)
        .orderBy(F.col("start_time").desc(), F.col("query_id").asc())
    )


SUBJECT_TABLES = ("members", "contributions", "employments", "applications", "tax_income")

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def first_members(members: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` smallest person ids of the members, as a request list."""
    return members.select("cpr_number").where("cpr_number IS NOT NULL").distinct().orderBy("cpr_number").limit(n)


def subject_access_export(tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Every row held on the requested persons, as (cpr_number, table_name, JSON record).

    Person tables are semi-joined on the id; payments through the applications
    of each requested person, once per person.  Spark plans the semi-joins by
    the measured size of the request list.
    """
    wanted = requests.select("cpr_number").distinct()
    frames = []
    for name in SUBJECT_TABLES:
        df = tables[name]
        frames.append(
            df.join(wanted, "cpr_number", "left_semi").select(
                "cpr_number",
                F.lit(name).alias("table_name"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("record"),
            )
        )
    applications = (
        tables["applications"].join(wanted, "cpr_number", "left_semi").select("application_id", "cpr_number").distinct()
    )
    payments = tables["payments"]
    frames.append(
        payments.join(applications, "application_id", "inner").select(
            "cpr_number",
            F.lit("payments").alias("table_name"),
            F.to_json(F.struct(*[F.col(c) for c in payments.columns]), JSON_OPTIONS).alias("record"),
        )
    )
    return reduce(DataFrame.unionByName, frames)


def row_access_filter(df: DataFrame, access: DataFrame, user: str, role: str, department: str) -> DataFrame:
    """Rows of ``df`` whose ``department`` is one of ``user``'s; admins see every row.

    ``access`` lists ``user_name`` and ``department_id``. Names are compared exactly.
    """
    if role.lower() == "admin":
        return df
    allowed = access.filter(F.col("user_name") == user).select(F.col("department_id").alias(department)).distinct()
    return df.join(allowed, department, "left_semi").select(df.columns)



# Reference SQL (DuckDB dialect) with default parameters.
SENSITIVE_ACCESS_LOG_SQL = """
SELECT query_id, query_text, user_name, role_name, database_name, schema_name, start_time, end_time,
       total_elapsed_time, rows_produced, execution_status
FROM query_history
WHERE database_name IN ('PENSION_DB', 'HOUSING_DB', 'INTEGRATION_DB')
  AND contains(lower(query_text), 'cpr_number')
  AND start_time >= TIMESTAMPTZ '2025-01-31 00:00:00+00' - INTERVAL 90 DAY
ORDER BY start_time DESC, query_id ASC
"""


def _masked_sql(sql: str, columns: list[str], replacements: dict[str, str]) -> str:
    select = ", ".join(replacements.get(c, c) + (f" AS {c}" if c in replacements else "") for c in columns)
    return f"SELECT {select} FROM ({sql})"


def _masked_sqls() -> tuple[str, str, str]:
    from benefitlake.operators.income.verification import INCOME_VERIFICATION_SQL
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_ENRICHED_SQL, ENRICHED_COLUMNS
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_COLUMNS, MEMBERS_CLEAN_SQL

    cpr = {"cpr_number": f"'{MASKED_CPR}'"}
    income_columns = [
        "application_id", "cpr_number", "applicant_name", "application_date", "declared_income",
        "verified_income", "tax_year", "tax_paid", "income_variance", "income_variance_pct",
        "verification_status", "requires_manual_review", "processed_at",
    ]
    return (
        _masked_sql(MEMBERS_CLEAN_SQL, MEMBERS_CLEAN_COLUMNS, {**cpr, "street_address": f"'{MASKED_ADDRESS}'"}),
        _masked_sql(CONTRIBUTIONS_ENRICHED_SQL, ENRICHED_COLUMNS, cpr),
        _masked_sql(INCOME_VERIFICATION_SQL, income_columns, cpr),
    )


# As read by an analyst, the default reader.
MASKED_MEMBERS_SQL, MASKED_CONTRIBUTIONS_SQL, MASKED_INCOME_VERIFICATION_SQL = _masked_sqls()

ROW_ACCESS_FILTER_SQL = """
WITH widest AS (
  SELECT user_name FROM user_department_access GROUP BY user_name ORDER BY count(DISTINCT department_id) DESC, user_name LIMIT 1
)
SELECT * FROM task_history
WHERE database_name IN (SELECT department_id FROM user_department_access WHERE user_name = (SELECT user_name FROM widest))
"""
