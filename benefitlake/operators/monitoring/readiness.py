"""When each data product is ready after a full rebuild, along its longest chain of sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.functions.dates import unit_boundaries


def cyclic_edges(edges: DataFrame) -> DataFrame:
    """Edges (``source``, ``target``) that lie on a cycle, self-loops included.

    Ends of chains are cut off until only cycles and what lies between them is
    left. There, each node learns the greatest node that reaches it; those that
    also reach that node form a component with it. Components are taken out,
    and the rest is searched again.
    """
    found = edges.limit(0)
    while True:
        edges = _without_ends(edges)
        if not edges.take(1):
            return found
        reached = _spread(edges, edges.select(F.col("source").alias("node"), F.col("source").alias("by")).distinct())
        inside = (
            edges.join(reached.withColumnsRenamed({"node": "source", "by": "source_by"}), "source")
            .join(reached.withColumnsRenamed({"node": "target", "by": "target_by"}), "target")
            .where("source_by = target_by").select("source", "target").checkpoint()
        )
        roots = reached.where("node = by")
        back = inside.select(F.col("target").alias("source"), F.col("source").alias("target"))
        component = _spread(back, roots).select("node")
        ends = [component.withColumnRenamed("node", end) for end in ("source", "target")]
        found = found.union(inside.join(ends[0], "source", "left_semi").join(ends[1], "target", "left_semi").select("source", "target"))
        edges = edges.join(ends[0], "source", "left_anti").join(ends[1], "target", "left_anti").select("source", "target").checkpoint()


def _without_ends(edges: DataFrame) -> DataFrame:
    """Drop edges from nodes without a source and to nodes without a target, until none is left."""
    left = edges.count()
    while left:
        sources, targets = edges.select(F.col("source").alias("target")), edges.select(F.col("target").alias("source"))
        edges = edges.join(sources, "target", "left_semi").join(targets, "source", "left_semi").select("source", "target").checkpoint()
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _spread(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Pass ``by`` along the edges until each ``node`` has the greatest one that reaches it."""
    while True:
        passed = edges.join(known, F.col("source") == F.col("node")).select(F.col("target").alias("node"), "by")
        wider = known.union(passed).groupBy("node").agg(F.max("by").alias("by")).checkpoint()
        if not wider.join(known, ["node", "by"], "left_anti").take(1):
            return wider
        known = wider


def run_seconds(pipeline_history: DataFrame) -> DataFrame:
    """Duration of each product's latest successful run: ``product_id`` and ``run_seconds``."""
    runs = pipeline_history.where("status = 'SUCCESS' AND startswith(command, 'run --select ') AND end_time >= start_time")
    seconds = unit_boundaries(F.col("start_time"), F.col("end_time"), "second")
    return runs.groupBy(F.expr("substring(command, 14)").alias("product_id")).agg(
        F.max(F.struct("start_time", "execution_id", seconds.alias("seconds"))).getField("seconds").alias("run_seconds")
    )


def data_product_readiness(lineage: DataFrame, pipeline_history: DataFrame) -> DataFrame:
    """Per product: its run time, when it is ready, and the source it waits for longest.

    A product starts when its last source is ready. Edges on a cycle are reported
    (``on_cycle``) and then left out. One round settles one more level of the graph.
    """
    edges = lineage.select(F.col("source_product_id").alias("source"), F.col("target_product_id").alias("target")).dropna().distinct().checkpoint()
    cycles = cyclic_edges(edges).checkpoint()
    on_cycle = cycles.select(F.explode(F.array("source", "target")).alias("product_id")).distinct().withColumn("on_cycle", F.lit(True))
    waits = edges.join(cycles, ["source", "target"], "left_anti").checkpoint()
    products = edges.select(F.explode(F.array("source", "target")).alias("product_id")).distinct()
    ready = products.join(run_seconds(pipeline_history), "product_id", "left").select(
        "product_id", F.coalesce("run_seconds", F.lit(0)).cast("bigint").alias("run_seconds"),
        F.coalesce("run_seconds", F.lit(0)).cast("bigint").alias("ready_seconds"), F.lit(None).cast("string").alias("waits_for"),
    ).checkpoint()
    while True:
        # Of the sources ready last, the smallest id: the first in descending order of time.
        sources = waits.join(ready, F.col("source") == F.col("product_id")).groupBy("target").agg(
            F.min(F.struct((-F.col("ready_seconds")).alias("at"), "source")).alias("last")
        )
        later = ready.join(sources, F.col("product_id") == F.col("target"), "left").select(
            "product_id", "run_seconds", (F.col("run_seconds") - F.coalesce("last.at", F.lit(0))).alias("ready_seconds"),
            F.col("last.source").alias("waits_for"),
        ).checkpoint()
        if not later.join(ready, ["product_id", "ready_seconds"], "left_anti").take(1):
            return later.join(on_cycle, "product_id", "left").fillna(False, ["on_cycle"])
        ready = later


# Reference SQL (DuckDB dialect): follows every chain from every product.
DATA_PRODUCT_READINESS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT source_product_id AS s, target_product_id AS t FROM lineage WHERE source_product_id IS NOT NULL AND target_product_id IS NOT NULL
), reach AS (SELECT s, t FROM edges UNION SELECT r.s, e.t FROM reach r JOIN edges e ON r.t = e.s),
cycles AS (SELECT e.s, e.t FROM edges e JOIN reach r ON r.s = e.t AND r.t = e.s UNION SELECT s, t FROM edges WHERE s = t),
waits AS (SELECT * FROM edges EXCEPT SELECT * FROM cycles),
runs AS (
  SELECT substr(command, 14) AS product_id, CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS BIGINT) AS run_seconds
  FROM pipeline_history WHERE status = 'SUCCESS' AND starts_with(command, 'run --select ') AND end_time >= start_time
  QUALIFY row_number() OVER (PARTITION BY command ORDER BY start_time DESC, execution_id DESC) = 1
), products AS (
  SELECT p AS product_id, coalesce(run_seconds, 0) AS run_seconds FROM (SELECT s AS p FROM edges UNION SELECT t FROM edges) LEFT JOIN runs ON product_id = p
), chains AS (
  SELECT product_id, run_seconds AS done FROM products
  UNION SELECT p.product_id, c.done + p.run_seconds FROM chains c JOIN waits w ON w.s = c.product_id JOIN products p ON p.product_id = w.t
), ready AS (SELECT product_id, max(done) AS ready_seconds FROM chains GROUP BY product_id),
latest AS (
  SELECT w.t, w.s FROM waits w JOIN ready r ON r.product_id = w.s
  QUALIFY row_number() OVER (PARTITION BY w.t ORDER BY ready_seconds DESC, w.s) = 1
)
SELECT p.product_id, run_seconds, ready_seconds, l.s AS waits_for,
       p.product_id IN (SELECT s FROM cycles UNION SELECT t FROM cycles) AS on_cycle
FROM products p JOIN ready USING (product_id) LEFT JOIN latest l ON l.t = p.product_id
"""
