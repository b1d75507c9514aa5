"""Bring looked-up member columns of a standing warehouse up to date, without a full refresh."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.functions.dates import lit_instant
from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL
from benefitlake.plans.incremental import TABLES, IncrementalLoads, high_water_mark
from benefitlake.plans.nightly import CUTOFFS, nightly_load

# Columns of a loaded table that were taken from members_clean, and their names there.
LOOKED_UP = {
    "contributions": ("contribution_id", {"member_name": "full_name", "member_age": "age"}),
    "applications": ("application_id", {"applicant_name": "full_name", "applicant_age": "age", "civil_status": "civil_status"}),
}
REPORT = "pension_silver/stale_lookups"


def stale_rows(table: DataFrame, members: DataFrame, row_id: str, columns: dict[str, str]) -> DataFrame:
    """Rows whose looked-up values differ from the member's record: ``row_id`` and, per column, the ``old_`` and ``new_`` value.

    Only the id and the looked-up columns are read. ``members`` holds one row per person id.
    """
    current = members.select("cpr_number", *[F.col(source).alias(f"new_{name}") for name, source in columns.items()])
    both = table.select(F.col(row_id).alias("row_id"), "cpr_number", *[F.col(name).alias(f"old_{name}") for name in columns])
    differs = reduce(lambda a, b: a | b, [~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in columns])
    return both.join(current, "cpr_number", "left").where(differs).drop("cpr_number")


def refresh_lookups(loads: IncrementalLoads) -> DataFrame:
    """Replace every stale value and return them, one row each. Only the rows concerned are written."""
    members, reports = loads.warehouse.read(TABLES["members"]), []
    for name, (row_id, columns) in LOOKED_UP.items():
        table = loads.warehouse.read(TABLES[name])
        stale = loads.warehouse.replace(stale_rows(table, members, row_id, columns), f"{REPORT}_{name}")
        new = {c: F.col(f"new_{c}") for c in columns} | {"processed_at": lit_instant(loads.run_ts)}
        fresh = table.join(stale, F.col(row_id) == F.col("row_id")).withColumns(new).select(table.columns)
        loads.warehouse.upsert(fresh, TABLES[name], row_id)
        values = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").cast("string").alias("old_value"), F.col(f"new_{c}").cast("string").alias("new_value"))
            for c in columns
        ])
        told = stale.select(F.lit(TABLES[name].rsplit("/", 1)[1]).alias("table_name"), "row_id", F.inline(values))
        reports.append(told.where("NOT old_value <=> new_value"))
    return reduce(DataFrame.unionByName, reports)


def stale_lookup_refresh(spark: SparkSession, raw_dir: str, cutoffs: tuple[dt.datetime, ...] = CUTOFFS, **run) -> DataFrame:
    """Refresh the warehouse folder given as ``warehouse``; a new one is first loaded night by night."""
    loads = IncrementalLoads(spark, raw_dir, label="stale_lookup_refresh", **run)
    if high_water_mark(loads.warehouse, TABLES["members"]) is None:
        nightly_load(spark, raw_dir, cutoffs, **{**run, "warehouse": loads.warehouse})
    return refresh_lookups(loads)


# Reference SQL (DuckDB dialect): what each night's load looked up, against the newest member records.
STALE_LOOKUP_REFRESH_SQL = f"""
WITH member AS ({MEMBERS_CLEAN_SQL}),
nights AS (
  SELECT * FROM (VALUES (TIMESTAMPTZ '1900-01-01 00:00:00+00', TIMESTAMPTZ '2024-07-01 00:00:00+00'),
    (TIMESTAMPTZ '2024-07-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00'),
    (TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '9999-01-01 00:00:00+00')) v(since, before)
), known AS (
  SELECT since, before, cpr_number, full_name, age, civil_status FROM nights JOIN member ON last_updated < before
  QUALIFY row_number() OVER (PARTITION BY before, cpr_number ORDER BY last_updated DESC) = 1
), loaded AS (
  SELECT DISTINCT 'contributions_enriched' AS table_name, contribution_id AS row_id, cpr_number, created_at AS loaded_at FROM contributions
  UNION ALL
  SELECT 'applications_enriched', application_id, cpr_number, last_updated FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY last_updated DESC) = 1
), compared AS (
  SELECT table_name, row_id, o.full_name AS old_name, n.full_name AS new_name, o.age AS old_age, n.age AS new_age,
         o.civil_status AS old_status, n.civil_status AS new_status
  FROM loaded l JOIN nights t ON loaded_at >= t.since AND loaded_at < t.before
  LEFT JOIN known o ON o.before = t.before AND o.cpr_number = l.cpr_number
  LEFT JOIN known n ON n.before = TIMESTAMPTZ '9999-01-01 00:00:00+00' AND n.cpr_number = l.cpr_number
), told AS (
  SELECT table_name, row_id, CASE table_name WHEN 'contributions_enriched' THEN 'member_name' ELSE 'applicant_name' END AS column_name,
         old_name AS old_value, new_name AS new_value FROM compared
  UNION ALL
  SELECT table_name, row_id, CASE table_name WHEN 'contributions_enriched' THEN 'member_age' ELSE 'applicant_age' END,
         CAST(old_age AS VARCHAR), CAST(new_age AS VARCHAR) FROM compared
  UNION ALL
  SELECT table_name, row_id, 'civil_status', old_status, new_status FROM compared WHERE table_name = 'applications_enriched'
)
SELECT * FROM told WHERE old_value IS DISTINCT FROM new_value
"""
