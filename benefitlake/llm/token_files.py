"""Token-id files: frequency-ranked ids in byte-aligned codes with separate control bytes.

A dataset is a folder of Parquet files in ascending ``doc_id`` order. Each row is
a block of documents: their ids and token counts, and two byte strings for their
tokens. Ids are replaced by their rank in the corpus, most frequent first, and
written in one to four bytes; the control bytes hold the byte counts, four codes
to a byte. Frequent tokens thus take one byte. A reader finds the layout of four
codes at once in a table with one row for each control byte.

The rank table is written beside the blocks; its size is that of the vocabulary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, compress
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from benefitlake.llm.pieces import PieceIds, byte_symbols
from benefitlake.llm.texts import slices, written

BLOCK = (
    "part int, block int, before long, doc_id array<long>, n_tokens array<int>, control binary, data binary"
)
# Bytes of each of the four codes that a control byte describes, lowest bits first.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype("u1")

# Longer words go through the tokenizers library. No pair has the rank of NEVER.
LONGEST = 40
NEVER = (2**31 - 1) << 32


def _places(counts: np.ndarray) -> np.ndarray:
    """Where the codes of consecutive lists stand if each list begins with a control byte of its own."""
    padded = -(-counts // 4) * 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(padded - counts) - padded + counts, counts)


def pack_each(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of consecutive lists of unsigned values below 2**32."""
    values, counts = np.asarray(values, "<u4"), np.asarray(counts, "i8")
    sizes = (1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)).astype("u1")
    ends = np.cumsum(-(-counts // 4))
    codes = np.zeros(4 * int(ends[-1]), "u1")
    codes[_places(counts)] = sizes - 1
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = values.view("u1").reshape(-1, 4)[np.arange(4, dtype="u1") < sizes[:, None]]
    return _cut(control, ends), _cut(data, np.concatenate([[0], np.cumsum(sizes, dtype="i8")])[np.cumsum(counts)])


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned values below 2**32."""
    control, data = pack_each(values, [len(values)])
    return control[0].as_py(), data[0].as_py()


def unpack(control: bytes, data: bytes, counts: int | list[int]) -> np.ndarray:
    """The values behind the control and data bytes of one list, or of several laid end to end."""
    counts = np.atleast_1d(np.asarray(counts, "i8"))
    sizes = SIZES[np.frombuffer(control, "u1")].reshape(-1)[_places(counts)]
    values = np.zeros((len(sizes), 4), "u1")
    values[np.arange(4, dtype="u1") < sizes[:, None]] = np.frombuffer(data, "u1")
    return values.view("<u4").reshape(-1)


class Merges:
    """The merges of a byte-level BPE model, applied to many short words at once.

    In each round every word merges its pair of lowest rank, the leftmost of equal ones.
    """

    def __init__(self, model: dict):
        # Models that choose tokens in other ways as well are left to the library.
        others = ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")
        self.plain = not any(model.get(k) for k in others)
        vocab = model["vocab"]
        self.byte_ids = np.array([vocab.get(c, -1) for c in byte_symbols()], "i8")
        self.plain &= bool((self.byte_ids >= 0).all())
        # Line breaks stand between the words and merge with nothing.
        self.byte_ids[10] = -1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs] + [NEVER], "i8")
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs], "i8")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER >> 32)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words laid end to end, and the number of ids of each."""
        if not words:
            return np.zeros(0, "i4"), np.zeros(0, "i8")
        text = np.frombuffer("\n".join(["", *words, ""]).encode(), "u1")
        ids, places = self.byte_ids[text], np.arange(len(text))
        before, after = places - 1, places + 1
        starts = np.flatnonzero(text == 10)[:-1]
        # Rank and place of the pair that begins at each place.
        pairs = np.full(len(text), NEVER)
        pairs[:-1] = self._ranks(ids[:-1], ids[1:]) << 32 | places[:-1]
        while True:
            best = np.minimum.reduceat(pairs, starts)
            best = best[best >> 32 < NEVER >> 32]
            if not len(best):
                break
            at = best & 0xFFFFFFFF
            gone = after[at]
            ids[at], ids[gone], pairs[gone] = self.merged[best >> 32], -1, NEVER
            after[at] = after[gone]
            before[after[at]] = at
            for left in (before[at], at):
                pairs[left] = self._ranks(ids[left], ids[after[left]]) << 32 | left
        left = ids >= 0
        return ids[left].astype("i4"), np.add.reduceat(left, starts, dtype="i8")


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    Byte-level patterns never match from another character on into white space, nor
    from a letter or digit into a dot or comma, so the pieces cut there are independent.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = Merges(json.loads(tokenizer)["model"])
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self.cut = re.compile(r"(?<=\S)(?= \S)")
        # A dot or comma before a cut that follows neither a letter nor a digit.
        self.odd_stop = re.compile(r"[.,](?<=[\W_].)\0")
        # Blanks and line breaks are cut at once; texts with these go the slower way.
        self.rare = ["\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"), *self.special]
        self.ids = PieceIds(self._encode, 600_000)
        self.rest = PieceIds(partial(_laid, self.tokenizer), 50_000)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._pieces(t) for t in texts]
        return self.ids(list(chain.from_iterable(pieces)), np.array([len(p) for p in pieces], "i8"))

    def _pieces(self, text: str) -> list[str]:
        if not any(c in text for c in self.rare):
            marked = text.replace(" ", "\0 ").replace("\n", "\0\n\0") + "\0"
            # White space beside other white space, or at the end, belongs together.
            if " \0" not in marked and "\0\0" not in marked:
                if not self.odd_stop.search(marked):
                    marked = marked.replace(".\0", "\0.\0").replace(",\0", "\0,\0")
                return marked.split("\0")
        return [text] if any(s in text for s in self.special) else self.cut.split(text)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters, with a blank before them or not, are one word, and marks after them stand alone.
        most = LONGEST if self.merges.plain else 0
        stems = [p.rstrip(punctuation) for p in pieces]
        word = np.array([len(s) <= most and (s.isalpha() or s[:1] == " " and s[1:].isalpha()) for s in stems])
        words, lengths = self.merges([*compress(stems, word)])
        # All else goes through the whole tokenizer.
        rest, others = self.rest([p[len(s) :] if w else p for p, s, w in zip(pieces, stems, word.tolist())], np.ones(len(pieces), "i8"))
        sizes = np.zeros((len(pieces), 2), "i8")
        sizes[word, 0], sizes[:, 1] = lengths, others
        flat = np.empty(sizes.sum(), "i4")
        merged = np.repeat(np.tile([True, False], len(pieces)), sizes.reshape(-1))
        flat[merged], flat[~merged] = words, rest
        return flat, sizes.sum(axis=1)


def _laid(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts laid end to end, and the number of ids of each."""
    parts = (texts[i : i + 5000] for i in range(0, len(texts), 5000))
    ids = [e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
    sizes = np.array([len(x) for x in ids], "i8")
    return np.fromiter(chain.from_iterable(ids), "i4", sizes.sum()), sizes


@lru_cache(1)
def encoder(tokenizer: str) -> Encoder:
    """One encoder for each worker process, so that later tasks find the pieces of earlier ones."""
    return Encoder(tokenizer)


def encode(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``doc_id`` and the packed token ids of each whole text, with ``end`` after the last; null reads as empty.

    ``n`` counts the ids behind the ``control`` and ``data`` bytes.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(shared.value)
        for batch in slices(batches, "text", 2 << 20):
            flat, sizes = ids([t or "" for t in batch.column("text").to_pylist()])
            control, data = pack_each(np.insert(flat, np.cumsum(sizes), end), sizes + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes + 1, pa.int32()), control, data],
                ["doc_id", "n", "control", "data"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n int, control binary, data binary")


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array whose items are the bytes of consecutive stretches of ``values``."""
    offsets = np.concatenate([[0], ends]).astype("i4") * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype("i4").tobytes()), pa.py_buffer(values.tobytes())]
    )


def write_tokens(tokens: DataFrame, path: str, root: str, block: int = 1 << 18) -> None:
    """Write the packed documents of ``encode`` as a token dataset in ascending ``doc_id`` order.

    Rows without an id come first; rows that share one are ordered by content.
    ``root`` holds the packed ids until every token is counted. A block has about
    ``block`` tokens, or one longer document.
    """
    spark = tokens.sparkSession
    packed = written(tokens, f"{root}/packed", compression="zstd")
    counts = packed.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [r.id for r in counts.orderBy(F.desc("n"), "id").select("id").toLocalIterator()]
    spark.createDataFrame([(ranked,)], "ids array<long>").write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ranked, default=0) + 1, "u4")
    rank[ranked] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[tuple[int, int, bytes, bytes]] = []

        def full() -> pa.RecordBatch:
            docs, counts, controls, datas = zip(*held)
            control, data = pack(shared.value[unpack(b"".join(controls), b"".join(datas), counts)])
            row = dict(part=part, block=number, before=before, doc_id=docs, n_tokens=counts, control=control, data=data)
            return pa.RecordBatch.from_pylist([row], schema=_arrow_block())

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += row[1]
                if size >= block:
                    yield full()
                    held, number, before, size = [], number + 1, before + size, 0
        if held:
            yield full()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        packed.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "n", "control", "data")
        .mapInArrow(run, BLOCK).write.option("compression", "zstd").parquet(f"{path}/blocks")
    )


def _arrow_block() -> pa.Schema:
    return pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_id", pa.list_(pa.int64())),
         ("n_tokens", pa.list_(pa.int32())), ("control", pa.binary()), ("data", pa.binary())]
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of a task by id; a task returns at most one row for each id of the vocabulary."""
    total = np.zeros(1, "i8")
    for batch in slices(batches, "data", 1 << 20):
        n, control, data = (batch.column(c).to_pylist() for c in ("n", "control", "data"))
        more = np.bincount(unpack(b"".join(control), b"".join(data), n), minlength=len(total))
        more[: len(total)] += total
        total = more
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token dataset: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    ``start`` counts the tokens of all documents before it.
    """
    ranked = np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # One row for each file written, so this list stays short.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    start, starts = 0, {}
    for row in sizes.orderBy("part").collect():
        starts[row.part], start = start, start + row.n
    shared = spark.sparkContext.broadcast((ranked, starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, starts = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["n_tokens"])
                ids = ranked[unpack(row["control"], row["data"], int(ends[-1]))]
                before = starts[row["part"]] + row["before"] + ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], pa.int64()), pa.array(before, pa.int64()), pa.array(row["n_tokens"], pa.int64()), _cut(ids, ends)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
