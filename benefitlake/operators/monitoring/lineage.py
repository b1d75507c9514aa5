"""Reachability in the data-product lineage graph.

Breadth-first search as a loop of joins: each round joins the frontier to the
edges and drops nodes already visited with an anti-join, so cycles and
self-loops end the search instead of looping, and each node gets the depth of
its first discovery, the least number of edges from the root.  Every round's
visited set is checkpointed to the session's shared checkpoint folder, which
keeps the plan short however deep the graph is, and lets a lost executor
recompute at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.session import checkpoint_root


def lineage_edges(lineage: DataFrame) -> DataFrame:
    """Distinct (source, target) edges with both ends set."""
    return (
        lineage.select(F.col("source_product_id").alias("src"), F.col("target_product_id").alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def downstream(spark: SparkSession, lineage: DataFrame, root: str, max_depth: int | None = None) -> DataFrame:
    """Every product reachable from ``root`` with its least depth; the root at depth 0.

    No rows when the root appears in no edge.  ``max_depth`` stops the search
    early; by default it runs until no new product is found.
    """
    checkpoint_root(spark)
    edges = lineage_edges(lineage).checkpoint()
    schema = "product_id string, depth int"
    present = edges.filter((F.col("src") == root) | (F.col("dst") == root)).limit(1).count() > 0
    if not present:
        return spark.createDataFrame([], schema)
    visited = spark.createDataFrame([(root, 0)], schema)
    frontier = visited.select("product_id")
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        reached = (
            frontier.join(edges, frontier["product_id"] == edges["src"])
            .select(F.col("dst").alias("product_id"))
            .distinct()
            .join(visited.select("product_id"), "product_id", "left_anti")
            .checkpoint()
        )
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached.select("product_id", F.lit(depth).alias("depth"))).checkpoint()
        frontier = reached
    return visited.orderBy("depth", "product_id")


def _task_dependents_sql() -> str:
    edges = (
        "SELECT DISTINCT source_product_id AS s, target_product_id AS t FROM lineage "
        "WHERE source_product_id IS NOT NULL AND target_product_id IS NOT NULL"
    )
    return f"""
WITH RECURSIVE e AS ({edges}),
nodes AS (SELECT s AS n FROM e UNION SELECT t FROM e),
r(product_id, depth) AS (
  SELECT 'raw.members', 0 WHERE EXISTS (SELECT 1 FROM nodes WHERE n = 'raw.members')
  UNION
  SELECT e.t, r.depth + 1 FROM r JOIN e ON e.s = r.product_id
  WHERE r.depth < (SELECT count(*) FROM nodes)
)
SELECT product_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY product_id ORDER BY depth, product_id
"""


# Reference SQL (DuckDB dialect): bounded recursion, least depth per product.
TASK_DEPENDENTS_SQL = _task_dependents_sql()
