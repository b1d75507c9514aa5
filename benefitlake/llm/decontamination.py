"""Benchmark decontamination: an FM-index over each shard of training text.

A test item's phrases are its windows of ``width`` words; an item with fewer
words is one phrase. Every document word inside an occurrence of a phrase is
marked, and marked words merge into spans to remove.

Each task takes its documents in shards, reduces the words to the phrases'
vocabulary and builds an FM-index: the Burrows-Wheeler transform of the shard in
a wavelet matrix, with sampled suffix positions. All phrases are searched
backwards at once. Words that stand in no word pair of any phrase can't be part
of an occurrence, so they only separate the indexed stretches.

Phrases are the stated query set. They reach the tasks in blocks of bounded
size, so a benchmark of any length works; each block costs one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from benefitlake.llm.texts import encoded, free_name, slices, written

# Upper case to lower; every other ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SAMPLE = 8
FOUND = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in ASCII lower case."""
    return text.translate(WORD_BYTES).split()


@dataclass
class Phrases:
    """A block of phrases over word numbers from 1; ``items[owner[i]:owner[i + 1]]`` holds phrase i's items."""

    words: dict[bytes, int]
    rows: list[np.ndarray]
    owner: np.ndarray
    items: np.ndarray
    names: list[str]

    @classmethod
    def build(cls, items: list[tuple[str, bytes]], width: int) -> Phrases:
        words: dict[bytes, int] = {}
        held: dict[tuple[int, ...], set[int]] = {}
        names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(names)}
        for name, text in items:
            ids = [words.setdefault(w, len(words) + 1) for w in split_words(text)]
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                held.setdefault(tuple(ids[at : at + width]), set()).add(number[name])
        phrases = sorted(held, key=len)
        rows = [
            np.array([p for p in phrases if len(p) == n], "i4").reshape(-1, n) for n in sorted({len(p) for p in phrases})
        ]
        owner = np.cumsum([0, *(len(held[p]) for p in phrases)])
        return cls(words, rows, owner, np.array([i for p in phrases for i in sorted(held[p])], "i4"), names)


class FmIndex:
    """Full-text index of a sequence of word numbers in which 0 separates stretches."""

    def __init__(self, text: np.ndarray, size: int):
        order = suffix_order(text)
        last = text[order - 1]
        self.before = np.searchsorted(text[order], np.arange(size + 1))
        self.levels, self.zeros = [], []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            on = (last >> bit & 1).astype(bool)
            self.levels.append(np.concatenate([[0], np.cumsum(on, dtype="i4")]))
            self.zeros.append(int(len(on) - on.sum()))
            last = np.concatenate([last[~on], last[on]])
        self.before = self.before[:size] - self._narrow(np.arange(size), np.zeros(size, "i8"))
        # Every SAMPLE-th position and the start of each stretch, where a walk must end.
        kept = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.kept, self.sampled = np.concatenate([[0], np.cumsum(kept, dtype="i4")]), order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of each symbol plus its occurrences in the transform before each row."""
        return self._narrow(symbol, row) + self.before[symbol]

    def _narrow(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for depth, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            on = (symbol >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            row = np.where(on, zeros + ones[row], row - ones[row])
        return row

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol at each row."""
        found = np.zeros_like(row)
        for ones, zeros in zip(self.levels, self.zeros):
            on = ones[row + 1] - ones[row]
            found = found << 1 | on
            row = np.where(on == 1, zeros + ones[row], row - ones[row])
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase, by backward search."""
        low = np.zeros(len(phrases), "i8")
        high = np.full(len(phrases), len(self.kept) - 1, "i8")
        for column in phrases.T[::-1]:
            low, high = self.rank(column, low), self.rank(column, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the given suffix rows: walk back to a sampled one and add the steps."""
        found, at, steps = np.empty(len(rows), "i8"), np.arange(len(rows)), 0
        while len(at):
            done = self.kept[rows + 1] > self.kept[rows]
            found[at[done]] = self.sampled[self.kept[rows[done]]] + steps
            at, rows, steps = at[~done], rows[~done], steps + 1
            rows = self.rank(self.symbol(rows), rows)
        return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Each separator counts as a value of its own, so ties end with a stretch."""
    ends = np.cumsum(text == 0)
    rank = np.where(text == 0, ends, text.astype("i8") + ends[-1])
    order = np.argsort(rank, kind="stable")
    length = 1
    while True:
        now = rank[order]
        new = np.concatenate([[True], now[1:] != now[:-1]])
        if length > 1:
            later = follow[order]
            new[1:] |= later[1:] != later[:-1]
        group = np.cumsum(new)
        if group[-1] == len(text):
            return order
        rank = np.empty(len(text), "i8")
        rank[order] = group
        # Only rows of a shared rank need sorting again.
        shared = ~new | np.append(~new[1:], False)
        follow = np.zeros(len(text), "i8")
        follow[:-length] = rank[length:]
        part = order[shared]
        order = order.copy()
        order[shared] = part[np.argsort(rank[part] * (len(text) + 1) + follow[part])]
        length *= 2


def find_phrases(docs: list[np.ndarray], phrases: Phrases) -> tuple[np.ndarray, list[set[int]]]:
    """A flag for each word of the documents laid end to end, and the items found in each document."""
    sizes = np.array([len(d) for d in docs])
    starts = np.cumsum(sizes) - sizes
    words = np.concatenate([*docs, np.zeros(1, "i4")])
    hit, items = np.zeros(len(words) - 1, bool), [set() for _ in docs]
    near = np.zeros(len(words), bool)
    size = len(phrases.words) + 1
    pairs = [r[:, i].astype("i8") * size + r[:, i + 1] for r in phrases.rows for i in range(r.shape[1] - 1)]
    first = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    first = first[~np.isin(first + 1, starts)]
    if pairs:
        first = first[np.isin(words[first].astype("i8") * size + words[first + 1], np.unique(np.concatenate(pairs)))]
        near[first] = near[first + 1] = True
    for single in (r[:, 0] for r in phrases.rows if r.shape[1] == 1):
        near |= np.isin(words, single)
    near[-1] = False
    at = np.flatnonzero(near)
    if not len(at):
        return hit, items
    # Lay the stretches out with a separator before each; a stretch ends with its document.
    cut = np.concatenate([[True], (np.diff(at) > 1) | np.isin(at[1:], starts)])
    place = np.arange(len(at)) + np.cumsum(cut)
    text, home = np.zeros(place[-1] + 2, "i4"), np.zeros(place[-1] + 2, "i8")
    text[place], home[place] = words[at], at
    index, done = FmIndex(text, size), 0
    for rows in phrases.rows:
        low, high = index.search(rows)
        count = high - low
        which = np.repeat(np.arange(len(rows)), count)
        found = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        begin = home[index.locate(found)]
        marks = np.zeros(len(words) + 1, "i8")
        np.add.at(marks, begin, 1)
        np.add.at(marks, begin + rows.shape[1], -1)
        hit |= np.cumsum(marks)[: len(hit)] > 0
        doc = np.searchsorted(starts, begin, side="right") - 1
        for d, p in np.unique(np.stack([doc, which + done], axis=1), axis=0).tolist():
            items[d].update(phrases.items[phrases.owner[p] : phrases.owner[p + 1]].tolist())
        done += len(rows)
    return hit, items


def word_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Merged character spans, end exclusive, of the runs of marked words."""
    plain = np.frombuffer(b" " + text.translate(WORD_BYTES) + b" ", "u1") != 32
    edges = np.flatnonzero(plain[1:] != plain[:-1]).reshape(-1, 2)
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype("i1"), [0]]))).reshape(-1, 2)
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, "u1") & 0xC0) != 0x80)])
    return [(int(chars[edges[a, 0]]), int(chars[edges[b - 1, 1]])) for a, b in runs]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, root: str, width: int = 10, block: int = 1_000_000
) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``n_hit``, ``items`` found (sorted) and character ``spans``.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and
    ``text``. Null and empty texts have no words. An item without an id goes by
    the empty string. ``block`` bounds the characters of test items searched in
    one pass; a longer item is a block of its own. Passes before the last write
    the marks found so far below ``root``.
    """
    return _searched(docs.select("doc_id", "text"), benchmark, root, width, block, _report, FOUND)


def decontaminate(docs: DataFrame, benchmark: DataFrame, root: str, width: int = 10, block: int = 1_000_000) -> DataFrame:
    """``docs`` with every span that ``find_contamination`` finds cut out of ``text``.

    Each row is searched and cut by itself, whatever its ``doc_id``, and keeps all its columns.
    """
    return _searched(docs, benchmark, root, width, block, _cut, docs.schema)


def _searched(
    docs: DataFrame, benchmark: DataFrame, root: str, width: int, block: int, finish: Callable, schema: StructType | str
) -> DataFrame:
    """What ``finish`` makes of each batch, its texts, and the marked words and items of each text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text <> ''")
    blocks = -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    # The last two columns carry what earlier passes found.
    marks, names = F.lit(None).cast("binary"), F.array().cast("array<string>")
    docs = docs.select("*", marks.alias(free_name(docs, "marks")), names.alias(free_name(docs, "items")))
    for i in range(blocks):
        held = items.where(part == i).toLocalIterator()
        phrases = Phrases.build([(name, text.encode()) for name, text in held], width)
        if i == blocks - 1:
            return docs.mapInArrow(_searcher(docs, phrases, finish), schema)
        docs = written(docs.mapInArrow(_searcher(docs, phrases, _noted), docs.schema), f"{root}/marks-{i}")


def _searcher(docs: DataFrame, phrases: Phrases, finish: Callable):
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        number = phrases.words.get
        for batch in slices(batches, "text", 16 << 20):
            texts = encoded(batch.column("text"))
            docs = [np.array([number(w, 0) for w in split_words(t)], "i4") for t in texts]
            hit, found = find_phrases(docs, phrases)
            hits = np.split(hit, np.cumsum([len(d) for d in docs])[:-1])
            for h, old in zip(hits, batch.columns[-2].to_pylist()):
                if old:
                    h |= np.unpackbits(np.frombuffer(old, "u1"), count=len(h)).astype(bool)
            items = [
                sorted({*old, *(phrases.names[i] for i in new)}) for old, new in zip(batch.columns[-1].to_pylist(), found)
            ]
            yield finish(batch, texts, hits, items)

    return run


def _noted(batch: pa.RecordBatch, texts: list[bytes], hits: list[np.ndarray], items: list[list[str]]) -> pa.RecordBatch:
    """The batch with the marks and items found so far."""
    marks = pa.array([np.packbits(h).tobytes() for h in hits], pa.binary())
    return pa.RecordBatch.from_arrays([*batch.columns[:-2], marks, pa.array(items, pa.list_(pa.string()))], batch.schema.names)


def _report(batch: pa.RecordBatch, texts: list[bytes], hits: list[np.ndarray], items: list[list[str]]) -> pa.RecordBatch:
    """A row of ``FOUND`` for each document."""
    spans = [[{"start": a, "end": b} for a, b in word_spans(t, h)] if h.any() else [] for t, h in zip(texts, hits)]
    rows = {
        "doc_id": batch.column("doc_id").cast(pa.int64()),
        "n_words": pa.array([len(h) for h in hits], pa.int64()),
        "n_hit": pa.array([int(h.sum()) for h in hits], pa.int64()),
        "items": pa.array(items, pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    }
    return pa.RecordBatch.from_arrays(list(rows.values()), list(rows))


def _cut(batch: pa.RecordBatch, texts: list[bytes], hits: list[np.ndarray], items: list[list[str]]) -> pa.RecordBatch:
    """The batch with only what stands outside the marked spans of each text."""
    kept = batch.column("text").to_pylist()
    for i, hit in enumerate(hits):
        if hit.any():
            starts, ends = zip(*word_spans(texts[i], hit))
            kept[i] = "".join(kept[i][a:b] for a, b in zip((0, *ends), (*starts, len(kept[i]))))
    names = batch.schema.names[:-2]
    columns = [pa.array(kept, c.type) if name == "text" else c for name, c in zip(names, batch.columns)]
    return pa.RecordBatch.from_arrays(columns, names)
