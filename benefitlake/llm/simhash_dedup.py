"""Near-duplicate detection: SimHash fingerprints joined by pigeonring filtering.

Two documents link when their 64-bit fingerprints differ in at most three bits.
The bits form a ring of four 16-bit segments. If two fingerprints differ in at
most 3 bits, some segment starts a chain around the ring in which the first
``n`` segments differ in at most ``3 * n / 4`` bits together: none in the first,
at most one in the first two, two in the first three. Such chains are far
rarer than single equal segments, so few pairs reach the full comparison.

The chain budgets also give the join keys. With at most one difference in the
second segment and two in the second and third, at least two of those segments'
four bytes are equal, and not only the third's two. The five remaining byte
pairs, behind the equal first segment, make 32-bit keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.llm.components import connected_components
from benefitlake.llm.texts import encoded, free_name, slices, written

MAX_BITS = 3
SEGMENTS = 4
# Byte pairs of the second and third segment (bytes 2 to 5 from the left), one of which is equal.
BYTE_PAIRS = [(2, 3), (2, 4), (2, 5), (3, 4), (3, 5)]


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of each row's whole text.

    Shingles are ``shingle`` blank-separated words in ASCII lower case, repeats
    included; a shorter text is one shingle. A text without words, or null, has
    fingerprint 0.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            prints = [_fingerprint(text, shingle, seed) for text in encoded(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.array(prints, "u8").view("i8"))], ["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _fingerprint(text: bytes, shingle: int, seed: int, block: int = 1 << 16) -> int:
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    ones, total = np.zeros(64, "i8"), len(words) - shingle + 1
    for start in range(0, total, block):
        part = words[start : start + block + shingle - 1]
        near = zip(*(part[i:] for i in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(x, seed) for x in map(b" ".join, near)], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def similar_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values at most three bits apart.

    A fingerprint has at most 43,744 such neighbours, whatever the number of its
    copies, and every one of them is returned.
    """
    keys = []
    for start in range(SEGMENTS):
        ring = f"ring[{start}]"
        keys += [
            f"{n + len(BYTE_PAIRS) * start}L << 32 | shiftrightunsigned({ring}, 48) << 16"
            f" | (shiftrightunsigned({ring}, {56 - 8 * i}) & 255) << 8 | (shiftrightunsigned({ring}, {56 - 8 * j}) & 255)"
            for n, (i, j) in enumerate(BYTE_PAIRS)
        ]
    turns = ", ".join(
        f"shiftleft(fingerprint, {16 * i}) | shiftrightunsigned(fingerprint, {64 - 16 * i})" if i else "fingerprint"
        for i in range(SEGMENTS)
    )
    keyed = prints.selectExpr("fingerprint", f"array({turns}) AS ring").selectExpr(
        "fingerprint", f"explode(array({', '.join(keys)})) AS key"
    )
    differ = "shiftleft(a ^ b, {0}) | shiftrightunsigned(a ^ b, 64 - {0})".format(
        f"cast(16 * (shiftrightunsigned(key, 32) div {len(BYTE_PAIRS)}) as int)"
    )
    chain = " AND ".join(
        f"bit_count(shiftrightunsigned({differ}, {64 - 16 * n})) <= {MAX_BITS * n // SEGMENTS}" for n in (2, 3)
    )
    left = keyed.withColumnRenamed("fingerprint", "a")
    right = keyed.withColumnRenamed("fingerprint", "b")
    return (
        left.join(right, "key").where("a < b").where(chain).where(f"bit_count(a ^ b) <= {MAX_BITS}").select("a", "b").distinct()
    )


def duplicate_groups(docs: DataFrame, root: str, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Copies collapse into their fingerprint first, so a group of any size adds one
    row to the join. A fingerprint held only by rows without a ``doc_id`` has a
    null component.
    """
    prints = written(fingerprints(docs, shingle), f"{root}/prints")
    held = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{root}/held")
    linked = connected_components(similar_pairs(held), f"{root}/components")
    members = linked.join(held, F.col("node") == F.col("fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = members.join(smallest, "component").select(F.col("fingerprint").alias("_print"), "component_id")
    group = held.join(groups, F.col("fingerprint") == F.col("_print"), "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(group, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, root: str, shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay. Rows that share one are one document, which
    goes only if all of them are near an earlier document.
    """
    groups = duplicate_groups(docs.where("doc_id IS NOT NULL"), root, shingle)
    extra = free_name(docs, "extra")
    copies = groups.groupBy(F.col("doc_id").alias(extra)).agg(F.min(F.col("doc_id") > F.col("component_id")).alias("copy"))
    copies = written(copies.where("copy").select(extra), f"{root}/extra")
    return docs.join(copies, F.col("doc_id") == F.col(extra), "left_anti")
