"""Streams equal their batch counterparts, also across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
import pyarrow.parquet as pq
from conftest import compare_with_sql, spark_rows
from pyspark.sql import functions as F

from benefitlake.operators.housing import applications as app_sql
from benefitlake.operators.pension import contributions as contrib_sql
from benefitlake.operators.pension import members as member_sql
from benefitlake.streaming import arrears, jobs, streams
from benefitlake.sources.tables import Warehouse


def _landing_copy(raw_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Split a raw table into ``parts`` files in a fresh landing folder, not yet visible."""
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    data = pq.read_table(os.path.join(raw_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f".staged-{table}-{i:03d}")
        pq.write_table(data.slice(i * step, step), path)
        staged.append(path)
    return folder, staged


def _land(staged: str, table: str, i: int) -> None:
    os.rename(staged, os.path.join(os.path.dirname(staged), f"{table}-{i:03d}.parquet"))


def test_contributions_stream_matches_batch(spark, sf0001):
    compare_with_sql(jobs.contributions_stream(spark, sf0001), sf0001, contrib_sql.CONTRIBUTIONS_ENRICHED_SQL)


def test_contributions_stream_restart(spark, sf0001):
    folder, staged = _landing_copy(sf0001, "contributions", 3)
    _land(staged[0], "contributions", 0)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    # Make members and employers visible next to the landing files.
    for table in ("members", "employers"):
        os.symlink(os.path.join(sf0001, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    first = jobs.contributions_stream(spark, folder, warehouse=wh, pattern="contributions-*.parquet", max_files_per_trigger=1).count()
    _land(staged[1], "contributions", 1)
    _land(staged[2], "contributions", 2)
    result = jobs.contributions_stream(spark, folder, warehouse=wh, pattern="contributions-*.parquet", max_files_per_trigger=1)
    assert 0 < first < result.count()
    compare_with_sql(result, sf0001, contrib_sql.CONTRIBUTIONS_ENRICHED_SQL)


def test_members_change_stream_out_of_order_and_restart(spark, sf0001):
    folder, staged = _landing_copy(sf0001, "members", 4)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    # Later slices land first: arrival order must not matter.
    _land(staged[3], "members", 0)
    _land(staged[1], "members", 1)
    jobs.members_change_stream(spark, folder, warehouse=wh, pattern="members-*.parquet", max_files_per_trigger=1)
    _land(staged[0], "members", 2)
    _land(staged[2], "members", 3)
    result = jobs.members_change_stream(spark, folder, warehouse=wh, pattern="members-*.parquet", max_files_per_trigger=1)
    compare_with_sql(result, sf0001, member_sql.MEMBERS_INCREMENTAL_SQL)
    before = sorted(spark_rows(result), key=str)
    again = jobs.members_change_stream(spark, folder, warehouse=wh, pattern="members-*.parquet", max_files_per_trigger=1)
    assert sorted(spark_rows(again), key=str) == before


def test_members_change_stream_replayed_batch_is_harmless(spark, sf0001):
    from benefitlake.operators.pension.members import members_clean
    from benefitlake.sources.raw import read_raw

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    members = read_raw(spark, sf0001, "members")
    batch = members_clean(members)
    newest = streams.latest_per_key(batch, "cpr_number", ["last_updated"])
    wh.upsert_newer(newest, "m", "cpr_number", "last_updated")
    once = sorted(spark_rows(wh.read("m")), key=str)
    wh.upsert_newer(newest, "m", "cpr_number", "last_updated")
    wh.upsert_newer(batch.filter("last_updated < timestamp'2022-01-01'"), "m", "cpr_number", "last_updated")
    assert sorted(spark_rows(wh.read("m")), key=str) == once


def test_applications_change_stream(spark, sf001):
    compare_with_sql(jobs.applications_change_stream(spark, sf001), sf001, app_sql.APPLICATIONS_INCREMENTAL_SQL)


def test_employer_compliance_stream_restart(spark, sf0001):
    folder, staged = _landing_copy(sf0001, "contributions", 3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    _land(staged[0], "contributions", 0)
    jobs.employer_compliance_stream(spark, folder, warehouse=wh, pattern="contributions-*.parquet", max_files_per_trigger=1)
    _land(staged[1], "contributions", 1)
    _land(staged[2], "contributions", 2)
    result = jobs.employer_compliance_stream(spark, folder, warehouse=wh, pattern="contributions-*.parquet", max_files_per_trigger=1)
    compare_with_sql(result, sf0001, streams.EMPLOYER_COMPLIANCE_STREAM_SQL)


STREAMS = [
    (jobs.contributions_stream, "contributions", contrib_sql.CONTRIBUTIONS_ENRICHED_SQL),
    (jobs.members_change_stream, "members", member_sql.MEMBERS_INCREMENTAL_SQL),
    (jobs.applications_change_stream, "applications", app_sql.APPLICATIONS_INCREMENTAL_SQL),
    (jobs.employer_compliance_stream, "contributions", streams.EMPLOYER_COMPLIANCE_STREAM_SQL),
    (jobs.missing_contribution_alerts, "contributions", arrears.MISSING_CONTRIBUTION_ALERTS_SQL),
]


@pytest.mark.parametrize("job, table, sql", STREAMS, ids=[job.__name__ for job, *_ in STREAMS])
def test_stream_follows_a_table_folder_across_a_restart(spark, sf0001, job, table, sql):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(sf0001):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    stored = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
    halves = stored.randomSplit([0.5, 0.5], seed=3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for half in halves:
        half.repartition(2).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        result = job(spark, folder, warehouse=wh, max_files_per_trigger=1)
    compare_with_sql(result, sf0001, sql)


def test_missing_contribution_alerts_from_one_file(spark, sf001):
    assert compare_with_sql(jobs.missing_contribution_alerts(spark, sf001), sf001, arrears.MISSING_CONTRIBUTION_ALERTS_SQL)


def test_alerts_hang_on_the_last_moment_of_the_due_day(spark):
    # Made-up arrivals: (person, period, created_at, contribution_id, employer).
    rows = [
        ("paid", "2024-01", "2024-02-01 00:00:00", 1, "a"), ("paid", "2024-02", "2024-03-11 23:59:59.999999", 2, "b"),
        ("late", "2024-01", "2024-02-01 00:00:00", 3, "a"), ("late", "2024-01", "2024-03-11 23:00:00", 4, None),
        ("late", "2024-01", "2024-03-12 00:00:00", 5, "c"), ("late", "2024-02", "2024-03-12 00:00:00", 6, "a"),
        ("odd", "2024-13", "2024-02-01 00:00:00", 7, "a"), (None, "2024-01", "2024-02-01 00:00:00", 8, "a"),
    ]
    columns = "cpr_number string, contribution_period string, created_at string, contribution_id long, cvr_number string"
    table = spark.createDataFrame(rows + rows, columns).withColumn("created_at", F.col("created_at").cast("timestamp"))
    alerts = arrears.missing_contributions(arrears.expected_months(table), dt.date(2024, 4, 12)).collect()
    assert {tuple(map(str, r)) for r in alerts} == {
        ("late", "2024-02-01", "2024-03-11", "None"), ("paid", "2024-03-01", "2024-04-11", "b"), ("late", "2024-03-01", "2024-04-11", "a"),
    }
    assert len(alerts) == 3
    assert arrears.missing_contributions(arrears.expected_months(table), dt.date(2024, 3, 11)).count() == 0
