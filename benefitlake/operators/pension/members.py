"""Member cleaning: the SILVER members table and the scheduled chain's profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.functions.dates import lit_date, lit_instant, years_between_boundaries
from benefitlake.functions.identity import (
    age_group,
    data_quality_score,
    full_name,
    is_valid_record,
    region,
)

MEMBERS_CLEAN_COLUMNS = [
    "cpr_number",
    "first_name",
    "last_name",
    "full_name",
    "gender",
    "birth_date",
    "age",
    "civil_status",
    "street_address",
    "postal_code",
    "city",
    "is_active",
    "registration_date",
    "last_updated",
    "is_valid_record",
    "processed_at",
]


def members_clean(members: DataFrame, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Add full name, age and a validity flag to every member row, dropping none.

    A single projection: no shuffle, and the scan reads only the twelve source
    columns.  Source columns pass through untrimmed and in their stored case.
    """
    return members.select(
        "cpr_number",
        "first_name",
        "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "gender",
        "birth_date",
        years_between_boundaries(F.col("birth_date"), lit_date(as_of)).cast("int").alias("age"),
        "civil_status",
        "street_address",
        "postal_code",
        "city",
        "is_active",
        "registration_date",
        "last_updated",
        is_valid_record(F.col("cpr_number"), F.col("first_name"), F.col("last_name")).alias("is_valid_record"),
        lit_instant(run_ts).alias("processed_at"),
    )


MEMBERS_PROFILED_COLUMNS = [
    "cpr_number",
    "full_name",
    "gender",
    "birth_date",
    "age",
    "age_group",
    "civil_status",
    "street_address",
    "postal_code",
    "city",
    "region",
    "is_active",
    "registration_date",
    "last_updated",
    "data_quality_score",
    "processed_at",
]


def members_profiled(members: DataFrame, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Scheduled-chain member build: ids only, with age group, region and a completeness score.

    Repeated rows are kept; members are always marked active in this build.
    """
    age = years_between_boundaries(F.col("birth_date"), lit_date(as_of)).cast("bigint")
    return members.filter(F.col("cpr_number").isNotNull()).select(
        "cpr_number",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "gender",
        "birth_date",
        age.alias("age"),
        age_group(age).alias("age_group"),
        "civil_status",
        "street_address",
        "postal_code",
        "city",
        region(F.col("postal_code")).alias("region"),
        F.lit(True).alias("is_active"),
        "registration_date",
        "last_updated",
        data_quality_score().alias("data_quality_score"),
        lit_instant(run_ts).alias("processed_at"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, with the default as_of
# and run_ts; tests compare the jobs above with it.
MEMBERS_CLEAN_SQL = """
SELECT cpr_number, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       gender, birth_date,
       CAST(year(DATE '2025-01-15') - year(birth_date) AS INTEGER) AS age,
       civil_status, street_address, postal_code, city, is_active,
       registration_date, last_updated,
       CASE WHEN length(cpr_number) <> 11 OR cpr_number NOT LIKE '%-%'
                 OR first_name IS NULL OR last_name IS NULL THEN FALSE
            ELSE TRUE END AS is_valid_record,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM members
"""

MEMBERS_PROFILED_SQL = """
WITH p AS (
  SELECT *, CAST(year(DATE '2025-01-15') - year(birth_date) AS BIGINT) AS age_years
  FROM members WHERE cpr_number IS NOT NULL
)
SELECT cpr_number,
       first_name || ' ' || last_name AS full_name,
       gender, birth_date, age_years AS age,
       CASE WHEN age_years < 30 THEN '18-29' WHEN age_years < 50 THEN '30-49'
            WHEN age_years < 65 THEN '50-64' ELSE '65+' END AS age_group,
       civil_status, street_address, postal_code, city,
       CASE WHEN substr(postal_code, 1, 1) IN ('1', '2') THEN 'Capital Region'
            WHEN substr(postal_code, 1, 1) IN ('3', '4') THEN 'Zealand'
            WHEN substr(postal_code, 1, 1) = '5' THEN 'Southern Denmark'
            WHEN substr(postal_code, 1, 1) IN ('6', '7') THEN 'Central Denmark'
            WHEN substr(postal_code, 1, 1) IN ('8', '9') THEN 'North Denmark'
            ELSE 'Unknown' END AS region,
       TRUE AS is_active, registration_date, last_updated,
       CAST((CASE WHEN cpr_number IS NOT NULL THEN 25 ELSE 0 END
           + CASE WHEN first_name IS NOT NULL THEN 15 ELSE 0 END
           + CASE WHEN last_name IS NOT NULL THEN 15 ELSE 0 END
           + CASE WHEN birth_date IS NOT NULL THEN 20 ELSE 0 END
           + CASE WHEN postal_code IS NOT NULL THEN 15 ELSE 0 END
           + CASE WHEN city IS NOT NULL THEN 10 ELSE 0 END) AS DOUBLE) / 100 AS data_quality_score,
       TIMESTAMPTZ '2025-01-31 00:00:00+00' AS processed_at
FROM p
"""


def latest_sql(sql: str, key: str, version: str, columns: list[str]) -> str:
    """Reference SQL helper: the row per key greatest by ``version``, then by the other columns."""
    others = ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in (key, version))
    order = f"{version} DESC NULLS LAST" + (f", {others}" if others else "")
    return f"SELECT * FROM ({sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


# After both incremental runs the target holds the newest version per id.
MEMBERS_INCREMENTAL_SQL = latest_sql(MEMBERS_CLEAN_SQL, "cpr_number", "last_updated", MEMBERS_CLEAN_COLUMNS)

# Run one wrote the target without is_valid_record; only rows run two rewrote carry it.
UPSERT_NEW_COLUMNS_SQL = f"""
SELECT cpr_number, first_name, last_name, full_name, gender, birth_date, age, civil_status,
       street_address, postal_code, city, is_active, registration_date, last_updated,
       CASE WHEN last_updated >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN is_valid_record END AS is_valid_record,
       processed_at
FROM ({MEMBERS_INCREMENTAL_SQL})
"""
