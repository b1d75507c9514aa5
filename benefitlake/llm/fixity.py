"""Fixity audit of web archives: Merkle trees over records locate damage between replicas.

Each record of an archive file is hashed. The hashes of all records that start
in one range of offsets make a leaf, and ``fanout`` neighbouring nodes make a
node of the next level, up to one root for each file. Replicas with equal roots
are equal. Otherwise the audit goes down from the roots and reads only the
children of nodes that differ, so its cost follows the damage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlake.llm.texts import written

NODE = ["file", "level", "node"]


def archive_records(pages: DataFrame, per_file: int = 1000) -> DataFrame:
    """Web pages as archive records: ``file``, ``page_id`` and ``record`` (binary).

    ``pages`` has ``page_id``, ``url`` and ``html``; ``per_file`` consecutive ids
    share a file. Null urls and pages read as empty, and rows without an id are left out.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    return pages.where("page_id IS NOT NULL").select(F.floor(F.col("page_id") / per_file).alias("file"), "page_id", record.alias("record"))


def record_digest(record: Column) -> Column:
    """Digest of a record's bytes; a null record hashes as empty."""
    return F.sha2(F.coalesce(record, F.lit(b"")), 256)


def hash_records(records: DataFrame) -> DataFrame:
    """``digest`` and ``length`` of each record in its place, so that no later step moves the bytes."""
    length = F.coalesce(F.length("record"), F.lit(0)).cast("long")
    return records.withColumns({"digest": record_digest(F.col("record")), "length": length}).drop("record")


def place_records(hashes: DataFrame) -> DataFrame:
    """The ``offset`` of each hashed record in its file, where records lie in order of page id and digest."""
    before = Window.partitionBy("file").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashes.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("page_id", "length")


def merkle_tree(hashes: DataFrame, root: str, levels: int, span: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """Nodes of every file's tree: ``file``, ``level`` (0: ranges of ``span`` bytes), ``node`` and ``digest``."""
    below = written(_combined(hashes.withColumn("node", F.floor(F.col("offset") / span)), "offset"), f"{root}/level-0")
    tree = below.withColumn("level", F.lit(0))
    for level in range(1, levels):
        above = below.select("file", F.col("node").alias("offset"), F.floor(F.col("node") / fanout).alias("node"), "digest")
        below = written(_combined(above, "offset"), f"{root}/level-{level}")
        tree = tree.unionByName(below.withColumn("level", F.lit(level)))
    return tree.select(*NODE, "digest")


def _combined(parts: DataFrame, order: str) -> DataFrame:
    """Hash the digests of each node's parts in their order."""
    ordered = F.sort_array(F.collect_list(F.struct(order, "digest")))
    told = F.transform(ordered, lambda x: F.concat_ws(":", x[order], x["digest"]))
    return parts.groupBy("file", "node").agg(F.sha2(F.array_join(told, ","), 256).alias("digest"))


def audit(first: DataFrame, second: DataFrame, root: str, span: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """Records that differ between two replicas: ``file``, ``offset`` and ``fault``.

    Both tables have ``file``, ``offset`` and ``digest``. The fault is ``changed``,
    ``missing`` (only the first replica has a record there) or ``extra`` (only the
    second has). Rows without a file or offset are left out.
    """
    sides = [
        written(t.where("file IS NOT NULL AND offset IS NOT NULL").select("file", "offset", "digest"), f"{root}/hashes-{i}")
        for i, t in enumerate((first, second))
    ]
    last = max(t.agg(F.max("offset")).first()[0] or 0 for t in sides)
    levels = 1
    while last // span >= fanout ** (levels - 1):
        levels += 1
    trees = [merkle_tree(t, f"{root}/tree-{i}", levels, span, fanout) for i, t in enumerate(sides)]
    suspects = None
    for level in reversed(range(levels)):
        nodes = [t.where(F.col("level") == level).select("file", "node", "digest") for t in trees]
        if suspects is not None:
            above = suspects.select("file", F.col("node").alias("_above"))
            nodes = [
                t.withColumn("_above", F.floor(F.col("node") / fanout)).join(above, ["file", "_above"], "left_semi").drop("_above")
                for t in nodes
            ]
        suspects = written(_differing(*nodes, "node"), f"{root}/suspects-{level}")
    ranges = suspects.select("file", F.col("node").alias("_range"))
    damaged = [
        t.withColumn("_range", F.floor(F.col("offset") / span)).join(ranges, ["file", "_range"], "left_semi").drop("_range")
        for t in sides
    ]
    return _differing(*damaged, "offset")


def _differing(first: DataFrame, second: DataFrame, place: str) -> DataFrame:
    """Places whose digest differs or is absent on one side. Records repeated at a place count together."""
    sides = [
        t.groupBy("file", place).agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias(name))
        for t, name in ((first, "one"), (second, "two"))
    ]
    return (
        sides[0].join(sides[1], ["file", place], "full").where("NOT one <=> two")
        .select("file", place, F.expr("CASE WHEN two IS NULL THEN 'missing' WHEN one IS NULL THEN 'extra' ELSE 'changed' END").alias("fault"))
    )
