"""Follow-up jobs against reference SQL and exact counts."""

import datetime as dt
import itertools
import random

import pytest
from conftest import compare_with_sql, spark_rows
from pyspark.sql import functions as F

from benefitlake.operators.governance import access
from benefitlake.operators.monitoring import readiness
from benefitlake.operators.quality import comparison, repairs
from benefitlake.plans import nightly, refresh
from benefitlake.session import new_warehouse_root
from benefitlake.sources.tables import Warehouse


def test_every_single_typing_error_is_found(spark):
    def errors(text):
        found = {text[:i] + text[i + 1 :] for i in range(len(text))}
        found |= {text[:i] + c + text[i:] for i in range(len(text) + 1) for c in "ab"}
        found |= {text[:i] + c + text[i + 1 :] for i in range(len(text)) for c in "ab"}
        found |= {text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)}
        return found - {text}

    ids = ["".join(x) for n in range(5) for x in itertools.product("ab", repeat=n)]
    pairs = repairs.one_error_apart(*[spark.createDataFrame([(i,) for i in ids], f"{side} string") for side in ("left", "right")])
    assert sorted(tuple(r) for r in pairs.collect()) == sorted((i, j) for i in ids for j in errors(i) if j in set(ids))


def test_shorter_texts_are_not_broadcast(spark):
    # Small tables would be broadcast if the join were left to estimates, which don't count the texts made from each id.
    ids = [spark.createDataFrame([("ab",)], f"{side} string") for side in ("left", "right")]
    plan = repairs.one_error_apart(*ids)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_builds_are_compared_in_one_grouping(spark):
    one = spark.createDataFrame([(1, 5), (1, None), (2, 5), (3, 5)], "id int, value int")
    two = spark.createDataFrame([(1, None), (1, 5), (1, 5), (2, 6), (4, 5)], "id int, value int")
    result = comparison.compare_builds("builds", one, two, "id", ["value"])
    assert spark_rows(result) == [("builds", "value", 1, 1, 1, 1)]
    # A join would sort the rows of both builds in memory once more.
    assert "Join" not in result._jdf.queryExecution().sparkPlan().toString()


def test_stale_lookups_are_replaced_once(spark, sf001):
    root = new_warehouse_root(spark, "test-refresh")
    nightly.nightly_load(spark, sf001, warehouse=root)
    store = Warehouse(spark, root)
    before = {r.contribution_id: r for r in store.read("pension_silver/contributions_enriched").collect()}
    found = refresh.stale_lookup_refresh(spark, sf001, warehouse=root)
    assert compare_with_sql(found, sf001, refresh.STALE_LOOKUP_REFRESH_SQL)
    changed = {(r.row_id, r.column_name): r.new_value for r in found.where("table_name = 'contributions_enriched'").collect()}
    after = store.read("pension_silver/contributions_enriched").collect()
    assert len(after) == len(before)
    for row in after:
        for name, old in before[row.contribution_id].asDict().items():
            new = changed.get((row.contribution_id, name), "same")
            if name != "processed_at":
                assert row[name] == old if new == "same" else str(row[name]) == str(new)
    assert spark_rows(refresh.stale_lookup_refresh(spark, sf001, warehouse=root)) == []


def test_edges_on_cycles(spark):
    rng = random.Random(6)
    for size, count in ((12, 22), (30, 40), (5, 0)):
        edges = {(f"n{rng.randrange(size):02d}", f"n{rng.randrange(size):02d}") for _ in range(count)}
        reach = set(edges)
        while more := {(a, d) for a, b in reach for c, d in edges if b == c} - reach:
            reach |= more
        table = spark.createDataFrame(sorted(edges), "source string, target string")
        assert {tuple(r) for r in readiness.cyclic_edges(table).collect()} == {(a, b) for a, b in edges if (b, a) in reach}


def test_an_entry_exactly_seven_years_old_stays(spark):
    rows = [("2025-02-28 00:00:00",), ("2025-02-27 23:59:59.999999",)]
    log = spark.createDataFrame(rows, "start_time string").select(F.col("start_time").cast("timestamp"))
    report = access.retention_report(log, dt.datetime(2032, 2, 29)).collect()
    assert [(r.removed, r.kept) for r in report] == [(1, 1)]
