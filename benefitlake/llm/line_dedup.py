"""Line deduplication over levelled sorted runs of line hashes.

A line repeats when another document holds the same line, blanks at its ends
and ASCII case aside. The copy in the smallest ``doc_id`` stays and the others
go. Only DataFrame functions are used.

The hashes of all lines seen so far live in *runs*: tables bucketed and sorted
by hash, arranged in levels. A new batch of documents merge-anti-joins the runs
to learn which of its lines are new, and adds those as a run of its own. When a
level holds ``fanout`` runs they are merged into one run of the next level, so a
batch meets few runs and each hash is rewritten once per level. Runs are read by
bucket, without a shuffle; only the batch's own hashes move.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.llm.texts import BLANKS, free_name, lower_ascii, written

KEY = ["h1", "h2"]


class LineRuns:
    """The hashes of every line seen, in levels of bucketed, sorted runs.

    ``root`` is a fresh folder on shared storage. ``buckets`` defaults to the
    session's shuffle partitions; all runs of one store share it.
    """

    def __init__(self, spark: SparkSession, root: str, fanout: int = 3, buckets: int | None = None):
        self.spark, self.root, self.fanout = spark, root, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def absorb(self, lines: DataFrame) -> DataFrame:
        """Register a batch of lines; returns those of them to drop, as written rows.

        ``lines`` has ``doc_id``, ``version``, ``pos``, ``h1`` and ``h2``, and no
        document of an earlier batch may have a greater ``doc_id``.
        """
        keys = lines.groupBy(*KEY).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        keys = written(keys, f"{self.root}/keys-{uuid.uuid4().hex}")
        new = keys
        for run in (run for level in self.levels for run in level):
            new = new.join(self.spark.table(run).hint("merge"), KEY, "left_anti")
        new = new.select(*KEY, "owner")
        run = self._write(new)
        self._add(run, 0)
        # A line goes unless this batch brought it first and its document owns it.
        own = self.spark.read.schema(new.schema).parquet(self._path(run)).withColumn("new", F.lit(True))
        shared = (
            keys.select(*KEY, "last").join(own, KEY, "left")
            .where("new IS NULL OR owner < last").select(*KEY, "owner")
        )
        dropped = (
            lines.join(shared, KEY).where("owner IS NULL OR doc_id > owner").select("doc_id", "version", "pos")
        )
        return written(dropped, f"{self.root}/dropped-{uuid.uuid4().hex}")

    def close(self) -> None:
        """Forget the runs' table names; their files stay in the folder."""
        for run in (run for level in self.levels for run in level):
            self.spark.sql(f"DROP TABLE IF EXISTS {run}")
        self.levels = []

    def _path(self, run: str) -> str:
        return f"{self.root}/{run}"

    def _write(self, keys: DataFrame) -> str:
        run = f"line_run_{uuid.uuid4().hex}"
        (
            keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
            .option("path", self._path(run)).saveAsTable(run)
        )
        return run

    def _add(self, run: str, depth: int) -> None:
        if depth == len(self.levels):
            self.levels.append([])
        self.levels[depth].append(run)
        full = self.levels[depth]
        if len(full) >= self.fanout:
            merged = self._write(reduce(DataFrame.unionByName, map(self.spark.table, full)))
            self.levels[depth] = []
            self._add(merged, depth + 1)


def line_hashes(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row for each line whose key has at least ``min_chars`` characters.

    The key is hashed to 128 bits, so that lines of a very large corpus don't
    collide. ``version`` tells apart rows that share a ``doc_id`` but not a text.
    """
    return (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(
            "doc_id", F.xxhash64("text").alias("version"),
            F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("pos", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "version", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def dedup_lines(
    docs: DataFrame, root: str, batches: int = 4, min_chars: int = 10, fanout: int = 3, counted: bool = True
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped`` if ``counted``.

    Documents enter in ``batches`` ascending ranges of ``doc_id`` of about equal
    size. A line repeated inside one document stays. A null text reads as one
    empty line and becomes empty. Rows without a ``doc_id`` stay as they are and
    don't count as holders of a line; rows that share a ``doc_id`` count as one
    document. Counts replace input columns of their names.
    """
    spark = docs.sparkSession
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    cuts = sorted(set(cuts or []))
    batch = reduce(lambda a, cut: a + (F.col("doc_id") > cut).cast("int"), cuts, F.lit(0))
    lines = line_hashes(docs, min_chars).withColumn("batch", batch)
    lines.write.partitionBy("batch").parquet(f"{root}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{root}/lines")
    runs = LineRuns(spark, root, fanout)
    try:
        dropped = reduce(
            DataFrame.unionByName, [runs.absorb(lines.where(F.col("batch") == i).drop("batch")) for i in range(len(cuts) + 1)]
        )
    finally:
        runs.close()
    return without_lines(docs, dropped, counted)


def without_lines(docs: DataFrame, dropped: DataFrame, counted: bool = True) -> DataFrame:
    """Remove the lines at the given positions, in one pass over each text."""
    doc, version, at = (free_name(docs, name) for name in ("cut_doc", "cut_version", "cut"))
    cut = dropped.groupBy(F.col("doc_id").alias(doc), F.col("version").alias(version)).agg(
        F.sort_array(F.collect_set("pos")).alias(at)
    )
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    # The stretches between dropped lines. The struct binds both arrays once for each text.
    kept = F.transform(
        F.array(F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), at, F.array(F.size(lines))).alias("at"))),
        lambda x: F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.size(x["at"]) - 1),
                lambda i: F.slice(x["lines"], x["at"][i - 1] + 2, x["at"][i] - x["at"][i - 1] - 1),
            )
        ),
    )[0]
    joined = docs.join(cut, (F.col("doc_id") == F.col(doc)) & (F.xxhash64("text") == F.col(version)), "left")
    changes = {"text": F.when(F.col(at).isNull(), text).otherwise(F.array_join(kept, "\n"))}
    if counted:
        changes["n_lines"] = F.size(lines).cast("long")
        changes["n_dropped"] = F.when(F.col(at).isNull(), 0).otherwise(F.size(at)).cast("long")
    return joined.withColumns(changes).drop(doc, version, at)
