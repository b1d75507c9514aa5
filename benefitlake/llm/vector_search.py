"""Approximate nearest neighbours over balanced posting lists.

Vectors are compared by inner product. One more component, which levels all
lengths, turns the largest inner product into the smallest distance, so the
lists can be built around centroids.

* The centroids come from halving a bounded sample again and again at the median
  along its main direction, which gives lists of like size.
* A vector joins every list whose centroid is nearly as close as the closest
  one, so a neighbour across a boundary is still found.
* Centroids are searched over an in-memory neighbour graph; a search for many of
  them compares them all.
* A query selects the lists whose distance is within a ratio of its closest one.
  How many it may read grows with the number of lists, so that recall holds.
* Lists that come from the same halvings lie side by side on a shelf. A shelf
  holds a vector once and gives a query one result, however many of its lists
  they share; so a query costs as many partial results as it reads shelves.

Equal vectors are indexed once, with as many of their smallest ids as a result
can show. Shelves and queries are dealt out in bounded parts, so no task holds
a whole popular shelf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlake.llm.texts import written

# Neighbouring lists on a shelf, and the bytes of vectors that one part of a shelf holds.
SHELF = 16
PART = 16 << 20
# A query may read at least this share of all lists.
READ = 1 / 16


@dataclass
class Centroids:
    """Centroids with a neighbour graph; ``reach`` is the greatest squared length of an indexed vector."""

    points: np.ndarray
    near: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, reach: float, degree: int = 16) -> Centroids:
        groups = [level(sample, reach)]
        while 2 * len(groups) <= lists:
            groups = [half for group in groups for half in _halves(group)]
        points = np.stack([g.mean(axis=0) for g in groups])
        links = np.argsort(_distance(points, points), axis=1)[:, 1 : degree + 1]
        # Two far links for each point keep the graph in one piece.
        far = (np.arange(len(points))[:, None] * 7 + np.array([1, len(points) // 2 + 1])) % len(points)
        return cls(points, np.concatenate([links, far], axis=1), reach)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Centroid numbers and distances near each vector, nearest first: all compared, or by beam search over the graph."""
        rows, count = np.arange(len(vectors))[:, None], len(self.points)
        width = min(width, count)
        if 8 * width >= count:
            cost = _distance(vectors, self.points)
            order = np.argsort(cost, axis=1, kind="stable")[:, :width]
            return order, cost[rows, order]
        start = np.linspace(0, count - 1, width).astype(int)
        beam = np.broadcast_to(start, (len(vectors), width)).copy()
        cost = _distance(vectors, self.points[start])
        seen = np.zeros((len(vectors), count), bool)
        seen[:, start] = True
        opened = np.zeros_like(seen)
        while True:
            order = np.argsort(cost, axis=1, kind="stable")[:, :width]
            beam, cost = beam[rows, order], cost[rows, order]
            fresh = ~opened[rows, beam]
            if not fresh.any():
                return beam, cost
            next_ = beam[rows[:, 0], fresh.argmax(axis=1)]
            opened[rows[:, 0], next_] = True
            more = self.near[next_]
            far = np.sqrt(np.maximum(((vectors[:, None] - self.points[more]) ** 2).sum(axis=2), 0))
            beam = np.concatenate([beam, more], axis=1)
            cost = np.concatenate([cost, np.where(seen[rows, more], np.inf, far)], axis=1)
            # A centroid listed twice among the links counts once.
            order = np.sort(more, axis=1)
            seen[rows, order] = True

    def lists(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists: for each vector those within ``ratio`` of its smallest distance, ``most`` at most."""
        beam, cost = self.search(vectors, 2 * most)
        keep = (cost[:, :most] <= ratio * cost[:, :1]) & np.isfinite(cost[:, :most])
        return np.nonzero(keep)[0], beam[:, :most][keep]


def level(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with a component that gives each the squared length ``reach``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(reach - (vectors**2).sum(axis=1), 0))])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _halves(group: np.ndarray) -> list[np.ndarray]:
    if len(group) < 2:
        return [group, group]
    centred = group - group.mean(axis=0)
    way = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = np.argsort(centred @ way, kind="stable")
    return [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that are finite, complete and not zero."""
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, root: str, k: int = 20, sample: int = 20_000,
    list_size: int = 400, ratios: tuple[float, float] = (1.1, 1.35), most: tuple[int, int] = (4, 48),
) -> DataFrame:
    """Per query its ``k`` nearest other vectors found: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``, of one length. Null, zero,
    incomplete and non-finite vectors take no part. Ties go to the smaller
    ``vec_id``. The centroids are fitted on about ``sample`` vectors; every
    vector is indexed. ``ratios`` and ``most`` bound the lists that a vector
    joins and that a query reads; where there are many lists, a query reads up to
    the share ``READ`` of them.
    """
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    held = usable(vectors).withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    held = written(held.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), f"{root}/vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    count, reach = held.agg(F.count("*"), F.max(square)).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = held.where((F.xxhash64("ids") / 2.0**64 + 0.5) <= sample / max(sample, count)).select("embedding").toPandas()
    points = np.stack(chosen["embedding"]) if len(chosen) else np.stack([held.first()["embedding"]])
    centroids = Centroids.fit(points, max(1, min(count // list_size, len(points) // 8)), reach)

    listed = written(_shelved(held, centroids, ratios[0], most[0], reach), f"{root}/shelves")
    asked = usable(queries).select(F.array("vec_id").alias("ids"), "embedding")
    read = max(most[1], int(READ * len(centroids.points)))
    asked = written(_shelved(asked, centroids, ratios[1], read, 0.0), f"{root}/queries")
    # Shelves and their queries meet in parts of about PART bytes each.
    part = max(1, PART // (8 * points.shape[1]))
    sizes = [
        t.groupBy("shelf").agg(F.ceil(F.count("*") / part).cast("int").alias(name)) for t, name in ((listed, "across"), (asked, "down"))
    ]
    grid = sizes[0].join(sizes[1], "shelf")
    own = lambda parts: F.pmod(F.xxhash64("ids"), F.col(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = listed.join(grid, "shelf").select("shelf", own("across").alias("x"), each("down").alias("y"), "ids", "embedding")
    right = asked.join(grid, "shelf").select("shelf", own("down").alias("y"), each("across").alias("x"), "ids", "embedding")
    key = ["shelf", "x", "y"]

    def compare(shelf: pa.Table, queries: pa.Table) -> pa.Table:
        return _best(shelf, queries, k)

    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _shelved(vectors: DataFrame, centroids: Centroids, ratio: float, most: int, reach: float) -> DataFrame:
    """One row for each vector and shelf that holds a list it belongs to."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                plain = _matrix(part.column("embedding"))
                row, number = shared.value.lists(level(plain, reach), ratio, most)
                row, shelf = np.unique([row, number // SHELF], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shelf, pa.int32()), part.column("ids").take(pa.array(row)), part.column("embedding").take(pa.array(row))],
                    ["shelf", "ids", "embedding"],
                )

    return vectors.select("ids", "embedding").mapInArrow(run, "shelf int, ids array<long>, embedding array<double>")


def _best(shelf: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one part of a shelf for each query."""
    out: list[tuple[int, int, float]] = []
    if shelf.num_rows and queries.num_rows:
        points, ids = _matrix(shelf.column("embedding")), shelf.column("ids").to_pylist()
        first, longest = np.array([i[0] for i in ids]), np.linalg.norm(points, axis=1).max()
        asked, names = _matrix(queries.column("embedding")), queries.column("ids").to_pylist()
        for at in range(0, len(asked), 64):
            scores = asked[at : at + 64] @ points.T
            # The query itself may be one of the best. Products differ from exact scores by rounding only.
            kept = min(k + 1, len(points))
            least = -np.partition(-scores, kept - 1, axis=1)[:, kept - 1]
            for (name,), query, products, limit in zip(names[at:], asked[at:], scores, least):
                row = np.flatnonzero(products >= limit - 1e-14 * len(query) * longest * np.linalg.norm(query))
                # Summed row by row, so that equal vectors score alike wherever they lie.
                exact = (points[row] * query).sum(axis=1)
                order = np.lexsort([first[row], -exact])[:kept]
                near = sorted((-s, i) for s, r in zip(exact[order].tolist(), row[order].tolist()) for i in ids[r] if i != name)
                out += [(name, i, -s) for s, i in near[:k]]
    columns = list(zip(*out)) or [[], [], []]
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({n: pa.array(c, kind) for (n, kind), c in zip(kinds.items(), columns)})
