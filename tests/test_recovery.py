"""Loads that die halfway, empty sources, published names and written order, on made-up member rows."""

import datetime as dt
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from conftest import compare_with_sql
from pyspark.sql import functions as F

from benefitlake.operators.governance.publish import publish_masked_view
from benefitlake.operators.housing.lapses import MEMBER_BENEFIT_INTERACTION_SQL
from benefitlake.operators.pension.history import MEMBER_HISTORY_SQL, member_history, record_versions
from benefitlake.plans import reports
from benefitlake.plans.incremental import incremental_upsert
from benefitlake.session import new_warehouse_root
from benefitlake.sources.raw import read_raw
from benefitlake.sources.schemas import RAW_SCHEMAS
from benefitlake.sources.tables import Warehouse


def _rows(spark, ids, day):
    stamp = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, day, stamp) for i in ids], "id string, day int, last_updated timestamp")


def test_a_load_killed_at_any_write_leaves_the_old_table(spark, monkeypatch):
    store = Warehouse(spark, new_warehouse_root(spark, "test-recovery"))
    old = _rows(spark, [f"p{i}" for i in range(20)], 1)
    new = old.union(_rows(spark, [f"p{i}" for i in range(15, 60)], 2))

    def load(source):
        incremental_upsert(store, "people", source, "last_updated", "id", lambda batch: batch)

    def stored():
        return {(r.id, r.day) for r in store.read("people").collect()}

    load(old)
    before, mark = stored(), store.state("people").mark
    killed = 0
    while True:
        calls = []

        def dying(write):
            def run(*args, **kwargs):
                calls.append(write)
                if len(calls) > killed:
                    raise OSError("the machine went away")
                return write(*args, **kwargs)

            return run

        with monkeypatch.context() as patch:
            for step in ("_write", "_publish"):
                patch.setattr(store, step, dying(getattr(store, step)))
            try:
                load(new)
                break
            except OSError:
                killed += 1
        assert stored() == before and store.state("people").mark == mark
    # The batch, the merged layers and the swap of the pointer.
    assert killed == 3
    assert stored() == {(f"p{i}", 1 if i < 15 else 2) for i in range(60)} and store.state("people").mark > mark


def test_a_table_can_be_rebuilt_from_itself(spark):
    store = Warehouse(spark, new_warehouse_root(spark, "test-replace"))
    store.replace(_rows(spark, ["a", "b"], 1), "people")
    reader = store.read("people")
    store.replace(store.read("people").where("id = 'a'"), "people")
    store.append(_rows(spark, ["c"], 2), "people")
    assert {r.id for r in store.read("people").collect()} == {"a", "c"}
    # A reader that began before the change still finds its files.
    assert {r.id for r in reader.collect()} == {"a", "b"}


def test_an_empty_source_makes_an_empty_table(spark):
    store = Warehouse(spark, new_warehouse_root(spark, "test-empty"))
    for _ in range(2):
        incremental_upsert(store, "people", _rows(spark, ["a"], 1).limit(0), "last_updated", "id", lambda batch: batch)
    assert store.read("people").columns == ["id", "day", "last_updated"] and store.read("people").count() == 0


def test_unknown_roles_publish_the_analyst_view(spark):
    people = spark.createDataFrame([("010190-1234",)], "cpr_number string")
    publish_masked_view(people, {"cpr_number": "cpr"}, "admin", "published")
    for role in ("ADMIN", "case worker"):
        publish_masked_view(people, {"cpr_number": "cpr"}, role, "published")
    assert spark.table("published_admin").first()[0] == "010190-1234"
    assert spark.table("published_analyst").first()[0] == "******-****"


def test_layout_keeps_rows_in_order_within_files(spark, sf0001):
    from pyspark.sql import functions as F

    store = Warehouse(spark, new_warehouse_root(spark, "test-layout"))
    rows = read_raw(spark, sf0001, "contributions").select("contribution_period", "cpr_number", "contribution_id")
    store.write_partitioned(rows, "laid", F.substring("contribution_period", 1, 4), ["contribution_period", "cpr_number"], "year")
    files = {unquote(f.removeprefix("file://")) for f in spark.read.parquet(store.path("laid")).inputFiles()}
    for file in files:
        found = pq.ParquetFile(file).read(["contribution_period", "cpr_number"]).to_pylist()
        keys = [tuple((v is not None, v or "") for v in r.values()) for r in found]
        assert keys == sorted(keys)


def test_preview_reads_without_a_shuffle(spark, sf0001):
    plan = reports.contributions_preview(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan


def test_member_history_takes_late_and_repeated_versions(spark, sf0001):
    schema = RAW_SCHEMAS["members"]

    def member(cpr, city, day):
        values = {"cpr_number": cpr, "city": city, "last_updated": dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)}
        return tuple(values.get(c) for c in schema.names)

    rows = [member("a", "x", 1), member("a", "y", 5), member("a", "z", 3), member("b", "x", 2), member(None, "x", 2)]
    store = Warehouse(spark, new_warehouse_root(spark, "test-history"))
    for batch in (rows[:2], rows[2:], rows[:1]):
        nullable = spark.createDataFrame(batch, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))
        record_versions(store, nullable)
    found = {(r.cpr_number, r.city, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in member_history(store).collect()}
    assert found == {("a", "x", 1, 3, False), ("a", "z", 3, 5, False), ("a", "y", 5, None, True), ("b", "x", 2, None, True)}


def test_member_history_keeps_rows_without_a_time(spark, sf0001, tmp_path):
    members = spark.read.parquet(f"{sf0001}/members.parquet").limit(20)
    untimed = F.when(F.col("cpr_number") != members.agg(F.min("cpr_number")).first()[0], F.col("last_updated"))
    members.withColumn("last_updated", untimed).write.parquet(f"{tmp_path}/members.parquet")
    ids = {r.cpr_number for r in spark.read.parquet(f"{tmp_path}/members.parquet").collect()}
    assert {r.cpr_number for r in reports.member_history(spark, str(tmp_path)).collect()} == ids


def test_member_history_and_benefit_months_match_sql(spark, sf001):
    history = reports.member_history(spark, sf001)
    compare_with_sql(history.select("cpr_number", "valid_from", "valid_to", "is_current"), sf001, MEMBER_HISTORY_SQL)
    assert compare_with_sql(reports.member_benefit_interaction(spark, sf001), sf001, MEMBER_BENEFIT_INTERACTION_SQL)


def test_rows_with_new_keys_leave_the_older_layers_alone(spark):
    store = Warehouse(spark, new_warehouse_root(spark, "test-new-keys"))
    store.upsert(_rows(spark, [f"p{i}" for i in range(20)], 1), "people", "id")
    old = store.state("people").folders
    store.upsert(_rows(spark, [f"q{i}" for i in range(5)], 2), "people", "id")
    assert store.state("people").folders[:1] == old and store.read("people").count() == 25
    came, went = store.changes("people", old)
    assert came.count() == 5 and went.isEmpty()

    # A key deleted and added again, and a replaced one, are not new.
    gone = _rows(spark, ["q1"], 3).withColumn("_deleted", F.lit(True))
    store.upsert(gone, "people", "id")
    assert store.read("people").count() == 24
    store.upsert(_rows(spark, ["q1", "p1"], 4), "people", "id")
    assert {r.id: r.day for r in store.read("people").collect()} == {f"p{i}": 4 if i == 1 else 1 for i in range(20)} | {
        f"q{i}": 4 if i == 1 else 2 for i in range(5)
    }
