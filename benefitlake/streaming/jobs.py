"""Streaming jobs over a raw folder: each consumes what has landed and returns its result.

A job follows ``<table>.parquet`` in the raw folder: one file, or a folder to which
other jobs add files, as Spark writes its tables.  With ``pattern`` it follows all
files of the raw folder whose names match.  Sinks, result tables and checkpoints live in the job's warehouse folder; calling a job again with the
same warehouse resumes from its checkpoint.  ``max_files_per_trigger`` caps
the files of one micro-batch; by default a run takes everything that has
landed, in as few batches as the source allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.operators.housing.applications import APPLICATION_COLUMNS, applications_enriched
from benefitlake.operators.pension.contributions import ENRICHED_COLUMNS, contributions_enriched
from benefitlake.operators.pension.members import MEMBERS_CLEAN_COLUMNS, members_clean
from benefitlake.plans.build import WarehouseBuild
from benefitlake.plans.incremental import IncrementalLoads
from benefitlake.session import ensure_utc, new_warehouse_root
from benefitlake.sources.raw import is_folder, raw_path
from benefitlake.sources.schemas import RAW_SCHEMAS
from benefitlake.sources.tables import Warehouse
from benefitlake.streaming import arrears, streams

STREAM_TABLES = {
    "contributions_sink": "stream/contributions_enriched",
    "members": "stream/members_clean",
    "applications": "stream/applications_enriched",
    "compliance": "stream/employer_compliance",
    "expected_months": "stream/expected_months",
}


def _warehouse(spark: SparkSession, warehouse: Warehouse | str | None, label: str) -> Warehouse:
    ensure_utc(spark)
    if warehouse is None:
        warehouse = new_warehouse_root(spark, label)
    return warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)


def _checkpoint(wh: Warehouse, name: str) -> str:
    return wh.path(f"_checkpoints/{name}")


def _arriving(spark: SparkSession, raw_dir: str, table: str, pattern: str | None, most: int | None) -> DataFrame:
    """The rows of a raw table as they arrive."""
    folder = raw_dir
    if pattern is None:
        path = raw_path(raw_dir, table)
        folder, pattern = (path, None) if is_folder(spark, path) else (raw_dir, f"{table}.parquet")
    return streams.file_stream(spark, folder, RAW_SCHEMAS[table], pattern, most)


def contributions_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse | str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Enrich contributions as they land, against the current members_clean and employers."""
    wh = _warehouse(spark, warehouse, "contributions_stream")
    build = WarehouseBuild(spark, raw_dir, warehouse=wh, as_of=as_of, run_ts=run_ts)
    members, employers = build.members_clean, build.raw.employers
    source = _arriving(spark, raw_dir, "contributions", pattern, max_files_per_trigger)
    sink = wh.path(STREAM_TABLES["contributions_sink"])
    streams.contributions_stream(
        source,
        lambda df: contributions_enriched(df, members, employers, run_ts),
        sink,
        _checkpoint(wh, "contributions_stream"),
    )
    return spark.read.parquet(sink).select(ENRICHED_COLUMNS)


def members_change_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse | str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Keep members_clean current from member changes; the newest version per id wins."""
    wh = _warehouse(spark, warehouse, "members_change_stream")
    source = _arriving(spark, raw_dir, "members", pattern, max_files_per_trigger)
    streams.change_stream_upsert(
        source,
        lambda df: members_clean(df, as_of, run_ts),
        wh,
        STREAM_TABLES["members"],
        "cpr_number",
        "last_updated",
        _checkpoint(wh, "members_change_stream"),
    )
    return wh.read(STREAM_TABLES["members"]).select(MEMBERS_CLEAN_COLUMNS)


def applications_change_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse | str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Keep applications_enriched current from application versions; the newest wins.

    Applicant columns come from the incrementally maintained members table.
    """
    wh = _warehouse(spark, warehouse, "applications_change_stream")
    members = IncrementalLoads(spark, raw_dir, warehouse=wh, as_of=as_of, run_ts=run_ts).members()
    source = _arriving(spark, raw_dir, "applications", pattern, max_files_per_trigger)
    streams.change_stream_upsert(
        source,
        lambda df: applications_enriched(df, members, run_ts),
        wh,
        STREAM_TABLES["applications"],
        "application_id",
        "last_updated",
        _checkpoint(wh, "applications_change_stream"),
    )
    return wh.read(STREAM_TABLES["applications"]).select(APPLICATION_COLUMNS)


def employer_compliance_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse | str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running late-payment compliance per employer from the contribution stream."""
    wh = _warehouse(spark, warehouse, "employer_compliance_stream")
    source = _arriving(spark, raw_dir, "contributions", pattern, max_files_per_trigger)
    streams.employer_compliance_stream(
        source, wh, STREAM_TABLES["compliance"], _checkpoint(wh, "employer_compliance_stream")
    )
    return wh.read(STREAM_TABLES["compliance"]).select(streams.COMPLIANCE_COLUMNS)


def missing_contribution_alerts(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse | str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """People whose expected monthly contribution had not arrived by its due date, from the contribution stream."""
    wh = _warehouse(spark, warehouse, "missing_contribution_alerts")
    source = _arriving(spark, raw_dir, "contributions", pattern, max_files_per_trigger)
    arrears.follow_expected_months(
        source, wh, STREAM_TABLES["expected_months"], _checkpoint(wh, "missing_contribution_alerts")
    )
    return arrears.missing_contributions(wh.read(STREAM_TABLES["expected_months"]), as_of)
