"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.llm.texts import written


def connected_components(links: DataFrame, root: str) -> DataFrame:
    """``links`` (a, b) -> one row ``node``, ``component`` for each linked node.

    The component is its smallest node. Each step hangs neighbours on the
    smallest node near them, so long chains fold in a logarithmic number of
    steps. Minima are pre-aggregated and hubs meet their links in a join that
    adaptive execution can split; no neighbour list is ever gathered. Every step
    is written below ``root``.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{root}/step-0",
    )
    before, step = None, 0
    while (now := _digest(edges)) != before:
        before, step = now, step + 1
        both = edges.union(edges.select("b", "a"))
        large = _hang(both, both.where("b > a")).where("a <> b").distinct()
        small = _hang(large, large)
        edges = written(
            small.union(large.groupBy("a").agg(F.min("b").alias("b"))).where("a <> b").distinct(), f"{root}/step-{step}"
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _hang(near: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the far end of each row of ``moved`` to the smallest node around its near end."""
    low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return moved.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _digest(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
