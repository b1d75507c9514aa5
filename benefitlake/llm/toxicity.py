"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

A text's features are the n-grams of its bytes, in ASCII lower case with blanks
squeezed, each hashed to one of ``2 ** BITS`` columns and counted once. A column
is worth the log ratio of its share among toxic and among other training texts,
and a logistic regression over these values learns the weights. Columns whose
ratio could be chance get no weight, so a long harmless text doesn't add up to a
toxic one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.llm.texts import encoded, slices, written

BITS = 20
LENGTHS = (3, 4, 5, 6)
# Characters whose n-grams are hashed at once, which bounds memory for any text.
BLOCK = 1 << 19


@dataclass
class Model:
    """Weight of each feature column, log-count ratio included, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability, from 0 to 1, that each text is toxic."""
        text, column = features(texts, self.weights != 0)
        margin = np.bincount(text, weights=self.weights[column], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def features(texts: list[bytes], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and columns of the distinct features of each text; only ``used`` columns if given."""
    plain = [b" %b " % b" ".join(t.lower().split()) for t in texts]
    flat = np.frombuffer(b"".join(plain), "u1")
    owner = np.repeat(np.arange(len(texts), dtype="i4"), [len(p) for p in plain])
    found = [np.zeros(0, "i8")]
    for start in range(0, len(flat), BLOCK):
        # Every n-gram that begins in this block.
        part, home = flat[start : start + BLOCK + max(LENGTHS) - 1], owner[start : start + BLOCK + max(LENGTHS) - 1]
        hashed, block = np.zeros(len(part), "u8"), []
        for n in range(1, min(max(LENGTHS), len(part)) + 1):
            hashed = hashed[: len(part) - n + 1] * np.uint64(0x100000001B3) + part[n - 1 :] + np.uint64(1)
            if n in LENGTHS:
                mixed = (hashed[:BLOCK] ^ hashed[:BLOCK] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
                column = (mixed >> np.uint64(64 - BITS)).astype("i8")
                keep = home[: len(column)] == home[n - 1 : n - 1 + len(column)]
                if used is not None:
                    keep &= used[column]
                block.append(home[: len(column)][keep].astype("i8") << BITS | column[keep])
        found.append(np.unique(np.concatenate(block)) if block else found[0])
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & (1 << BITS) - 1


def train(labelled: DataFrame, root: str, most: int = 6_000, chance: float = 3.0) -> Model:
    """Fit on about ``most`` of the ``labelled`` rows (``doc_id``, ``text``, ``toxic`` 0 or 1).

    A larger table is sampled by a hash of ``doc_id``; copies of a text count
    once. Rows with another or no label are left out. A column takes part if its
    log-count ratio lies ``chance`` standard errors from zero. Without a text of
    either class the model returns the share of toxic rows, or 0.
    """
    rows = labelled.where("toxic IN (0, 1)")
    share = most / max(most, rows.count())
    sample = written(
        rows.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) <= share)
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long").alias("toxic"))
        .groupBy("text").agg(F.min("toxic").alias("toxic")),
        f"{root}/sample",
    )
    sizes = dict(sample.groupBy("toxic").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    weights = np.zeros(1 << BITS)
    if not bad or not good:
        return Model(weights, 30.0 if bad else -30.0)
    counts = sample.mapInArrow(_count, "column long, bad long, good long").groupBy("column").agg(F.sum("bad"), F.sum("good"))
    # Smoothed shares of either class, and their log ratio in standard errors.
    p, q = (F.col(f"sum({c})") + 0.5 for c in ("bad", "good"))
    ratio = F.log(p / (bad + 1)) - F.log(q / (good + 1))
    kept = counts.select("column", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / p + 1 / q)).alias("errors"))
    kept = kept.where(F.col("errors") >= chance).select("column", "ratio").toPandas()
    weights[kept["column"].to_numpy("i8")] = kept["ratio"]
    shared = sample.sparkSession.sparkContext.broadcast(weights != 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            text, column = features(encoded(batch.column("text")), shared.value)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(column, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "columns"])

    fitted = sample.mapInArrow(run, "toxic long, columns array<int>").toArrow()
    columns = fitted.column("columns").combine_chunks()
    sizes = columns.value_lengths().to_numpy(zero_copy_only=False)
    slopes, intercept = _fit(
        np.repeat(np.arange(len(sizes)), sizes), columns.flatten().to_numpy(), weights, fitted.column("toxic").to_numpy()
    )
    return Model(weights * slopes, intercept)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a task hold each column."""
    total = np.zeros((2, 1 << BITS), "i8")
    for batch in slices(batches, "text", BLOCK):
        text, column = features(encoded(batch.column("text")))
        toxic = batch.column("toxic").to_numpy()[text]
        for label in (0, 1):
            total[label] += np.bincount(column[toxic == label], minlength=1 << BITS)
    found = np.flatnonzero(total.any(axis=0))
    for at in range(0, len(found), 100_000):
        part = found[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, total[1, part], total[0, part])], ["column", "bad", "good"])


def _fit(row: np.ndarray, column: np.ndarray, ratio: np.ndarray, toxic: np.ndarray, cost: float = 0.1) -> tuple[np.ndarray, float]:
    """L2-regularised logistic regression on values ``ratio[column]``, by Newton steps with conjugate gradients."""
    used, column = np.unique(column, return_inverse=True)
    value, size = ratio[used][column], len(used)

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=value * w[:-1][column], minlength=len(toxic)) + w[-1]

    def back(e: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, weights=value * e[row], minlength=size), e.sum())

    def loss(w: np.ndarray) -> float:
        m = margins(w)
        return cost * float((np.logaddexp(0, m) - toxic * m).sum()) + float(w[:-1] @ w[:-1]) / 2

    plain = np.append(np.ones(size), 1e-6)
    w = np.zeros(size + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-margins(w)))
        slope = cost * back(p - toxic) + plain * w
        if np.abs(slope).max() < 1e-4:
            break
        # Solve the Newton system for the step.
        step, left = np.zeros_like(w), -slope
        way, norm = left.copy(), float(left @ left)
        for _ in range(50):
            bent = cost * back(p * (1 - p) * margins(way)) + plain * way
            length = norm / float(way @ bent)
            step += length * way
            left -= length * bent
            norm, old = float(left @ left), norm
            if norm < 1e-4 * float(slope @ slope):
                break
            way = left + norm / old * way
        now, size_ = loss(w), 1.0
        while loss(w + size_ * step) > now and size_ > 1e-6:
            size_ /= 2
        w += size_ * step
    full = np.zeros(len(ratio))
    full[used] = w[:-1]
    return full, float(w[-1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of each row's whole text; null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            scores = shared.value.score(encoded(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows whose whole text scores below ``limit``, with all their columns, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            yield batch.filter(pa.array(shared.value.score(encoded(batch.column("text"))) < limit))

    return docs.mapInArrow(run, docs.schema)
