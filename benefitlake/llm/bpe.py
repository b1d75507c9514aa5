"""Byte-pair encoding and decoding with numpy merge rounds.

The symbols of many distinct words lie in one flat array. Each round looks up
the merge rank of every neighbouring pair by binary search over the sorted pair
keys, finds the lowest rank within each word, and merges all its pairs at once.
Words without a known pair leave the array.

The vocabulary is a public tokenizer file whose words end in a suffix, with
text in NFC and lower case and white space dropped. It is read once where the
job starts and travels to the tasks, as its size is fixed.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from benefitlake.llm.pieces import WHITE, PieceIds, byte_symbols
from benefitlake.llm.texts import slices

NONE = np.iinfo("i4").max


@dataclass
class Vocabulary:
    """Merge table and token strings of a word-level BPE file."""

    tokens: list[str]
    special: dict[str, int]
    words: str  # pattern of the words within white-space-free text
    inner: np.ndarray  # symbol of each byte
    final: np.ndarray  # symbol of each byte at the end of a word
    keys: np.ndarray  # left symbol * number of tokens + right symbol, sorted
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def parse(cls, file: str) -> Vocabulary:
        told = json.loads(file)
        ids, end = told["model"]["vocab"], told["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in [*ids.items(), *special.items()]:
            tokens[i] = token
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        keys = np.array([ids[a] * len(tokens) + ids[b] for a, b in pairs], "i8")
        order = np.argsort(keys)
        split = told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return cls(
            tokens, special, split,
            np.array([ids[c] for c in byte_symbols()], "i4"), np.array([ids[c + end] for c in byte_symbols()], "i4"),
            keys[order], order.astype("i4"), np.array([ids[a + b] for a, b in pairs], "i4")[order],
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the sorted keys' rank order; NONE for unknown pairs."""
        keys = left.astype("i8") * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty words laid end to end, and the number of ids of each word."""
    sizes = np.array([len(w) for w in words], "i8")
    flat = np.frombuffer(b"".join(words), "u1")
    symbols = vocabulary.inner[flat]
    ends = np.cumsum(sizes) - 1
    symbols[ends] = vocabulary.final[flat[ends]]
    word = np.repeat(np.arange(len(words)), sizes)
    merged = np.empty(len(vocabulary.merged), "i4")
    merged[vocabulary.ranks] = vocabulary.merged
    # The rank of the pair that begins at each symbol.
    ranks = np.full(len(symbols), NONE, "i4")
    inside = np.flatnonzero(word[1:] == word[:-1])
    ranks[inside] = vocabulary.rank(symbols[inside], symbols[inside + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
        over = lowest == NONE
        if over.any():
            done.append((word[over], symbols[over]))
            word, symbols, ranks, lowest = word[~over], symbols[~over], ranks[~over], lowest[~over]
            continue
        at = np.flatnonzero(ranks == lowest)
        # In a run such as "aaa" the pairs overlap; every second one counts, from the left.
        run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        symbols[at] = merged[ranks[at]]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        at = at - np.arange(len(at))
        symbols, word = symbols[stay], word[stay]
        ranks = ranks[stay]
        near = np.concatenate([at, at[at > 0] - 1])
        ranks[near] = NONE
        near = near[near + 1 < len(word)]
        near = near[word[near] == word[near + 1]]
        ranks[near] = vocabulary.rank(symbols[near], symbols[near + 1])
    if not done:
        return np.zeros(0, "i4"), sizes
    word, symbols = (np.concatenate(x) for x in zip(*done))
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes texts of a task; the stretches between white space are its pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.words)
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.ids = PieceIds(self._encode)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._pieces(t) for t in texts]
        return self.ids(list(chain.from_iterable(pieces)), np.array([len(p) for p in pieces], "i8"))

    def _pieces(self, text: str) -> list:
        if self.special and any(s in text for s in self.vocabulary.special):
            parts = self.special.split(text)
            # Special tokens become bytes, to tell them from the same letters cut out of a text.
            return [p for i, x in enumerate(parts) for p in ([x.encode()] if i % 2 else self._pieces(x))]
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [p for p in re.split(f"[{WHITE}]+", text) if p]
        return text.split()

    def _encode(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        # Lower case goes by character, so a final sigma is not special.
        plain = (unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() if isinstance(p, str) else "" for p in pieces)
        words = [self.words.findall(p) for p in plain]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for found in words for w in found))}
        flat, sizes = merge_words([w.encode() for w in distinct], self.vocabulary)
        ids = np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []
        out = [
            [np.array([self.vocabulary.special[p.decode()]], "i4")] if isinstance(p, bytes) else [ids[distinct[w]] for w in found]
            for p, found in zip(pieces, words)
        ]
        return (
            np.concatenate([np.zeros(0, "i4"), *(x for parts in out for x in parts)]),
            np.array([sum(map(len, parts)) for parts in out], "i8"),
        )


@lru_cache(1)
def encoder(file: str) -> Encoder:
    """One encoder for each worker process, so that later tasks find the pieces of earlier ones."""
    return Encoder(Vocabulary.parse(file))


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _strings(flat: np.ndarray, ends: np.ndarray, names: pa.Array) -> pa.Array:
    """The token strings of each text, joined by blanks."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(pa.array(flat))), " ")


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ids (``ids``) of each row's whole text; null reads as empty.

    ``tokenizer`` is the path of the vocabulary file, read where the job starts.
    With ``decoded``, ``text`` holds what ``decode`` makes of the ids, from the
    same pass over the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        names = pa.array(tokens.vocabulary.tokens)
        for batch in slices(batches, "text", 4 << 20):
            flat, sizes = tokens([t or "" for t in batch.column("text").to_pylist()])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())),
            }
            if decoded:
                columns["text"] = _strings(flat, ends, names)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for: the token strings, special ones included, joined by blanks.

    Null ids read as none.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(Vocabulary.parse(_read(tokenizer)).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column("ids")
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                text = _strings(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), names)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, text], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
