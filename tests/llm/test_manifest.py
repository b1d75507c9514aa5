"""Merkle manifests against trees built level by level, on made-up records."""

import hashlib
import random
import uuid

import numpy as np
from pyspark.sql import functions as F

from benefitlake.llm import manifest
from benefitlake.session import new_warehouse_root


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    """All levels of a tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, i):
    return ["".join(level[(i >> up) ^ 1 : ((i >> up) ^ 1) + 1]) for up, level in enumerate(levels[:-1])]


def _proven(spark, rows, block):
    records = spark.createDataFrame(rows, "tree string, key long, size string, leaf string").repartition(3)
    return manifest.prove(records, new_warehouse_root(spark, f"test-{uuid.uuid4().hex}"), block)


def test_proofs_match_plain_trees(spark):
    sizes = {None: 1, "": 2, "a": 3, "ab": 8, "b": 9, "é": 67}
    rows = [(tree, key - 2, "x", _sha(str(tree), str(key))) for tree, size in sizes.items() for key in range(size)]
    random.Random(1).shuffle(rows)
    order = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    trees = {t: _levels([_sha(str(t), str(key)) for key in range(sizes[t])]) for t in order}
    top = _levels([trees[t][-1][0] for t in order])
    for block in (2, 8, 4096):
        found = _proven(spark, rows, block)
        got = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.subroot == trees[r.tree][-1][0] and r.root == top[-1][0] == r.folded and r["size"] == "x"
            assert [s.digest for s in r.path] == _siblings(trees[r.tree], r.key + 2) + _siblings(top, order.index(r.tree))


def test_a_changed_record_is_told(spark):
    got = _proven(spark, [("a", i, None, _sha(str(i))) for i in range(5)], 4)
    changed = got.withColumn("leaf", F.when(F.col("key") == 3, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    held = changed.select("key", (manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("held")).collect()
    assert {r.key for r in held if not r.held} == {3}


def test_repeated_records_nulls_and_no_records(spark):
    rows = [("a", 1, None, _sha("1"))] * 5 + [("a", None, None, _sha("2"))]
    got = _proven(spark, rows, 4).collect()
    assert len(got) == 6 and {r.subroot for r in got} == {_levels([_sha("2")] + [_sha("1")] * 5)[-1][0]}
    assert _proven(spark, [], 4).count() == 0


def test_record_digest_keeps_fields_apart(spark):
    row = spark.createDataFrame([(1, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(manifest.record_digest("a", "b", "c", "d")).first()[0] == _sha("1:1-3:é:0:")


def test_places_in_a_log():
    for leaves in range(1, 40):
        names = [_sha(str(i)) for i in range(leaves)]
        levels = _levels(names)
        log = manifest.postorder_log([n.encode() for n in names], len(levels) - 1)
        assert len(log) == sum(map(len, levels))
        for up, level in enumerate(levels):
            places = manifest.log_place(up, np.arange(len(level)), leaves)
            assert [log[p].decode() for p in places] == level
