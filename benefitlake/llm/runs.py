"""Periodic runs: stretches of words that repeat themselves at least three times.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that is at least ``max(24, 3 q)`` words long and that no
neighbouring word extends. Every run is found, and reported exactly.

Periods below ``SMALL`` are found by comparing each word with the one a period
on. Longer ones come from *string synchronising sets*, one for each scale ``t``
(8, 16, 32, ...). A position belongs to the set if the smallest hash of the
``t``-word windows that start in the next ``t + 1`` places is the first or the
last of them. The choice depends on the next ``2 t`` words alone, so equal
stretches choose equal positions. A run of period ``q`` between ``1.5 t`` and
``3 t`` therefore holds two chosen positions ``q`` apart that are followed by the
same ``2 t`` words: such pairs propose the periods, which are then checked and
extended word by word. Windows with a period up to ``t / 3`` would fill the sets
with positions, so they are left out; the runs found at smaller scales tell where
they are.

Many texts are laid end to end in one numpy array, with a word of its own
between them, so that short texts cost no calls of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from benefitlake.llm.texts import BLANKS, slices

SHORTEST, REPEATS = 24, 3
SMALL, FIRST_SCALE = 12, 8
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (by start, then period) and ``collapsed`` added.

    Words are what stands between blanks (0x20 and 0x09 to 0x0D), numbered from
    0. ``collapsed`` is the text without its repetitions: each run keeps its first
    period, and the words left are joined by one space. A null or blank text has
    no words. Input columns named ``runs`` or ``collapsed`` are replaced.
    """
    kept = docs.drop("runs", "collapsed")
    schema = StructType.fromDDL(f"runs {RUNS}, collapsed string")
    full = StructType(kept.schema.fields + schema.fields)
    place = kept.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place, 4 << 20):
            yield _scanned(batch, place)

    return kept.mapInArrow(scan, full)


def _scanned(batch: pa.RecordBatch, place: int) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column(place), "").cast(pa.string())
    words = pc.ascii_split_whitespace(pc.ascii_trim(texts, characters=BLANKS))
    flat = words.flatten()
    counts = np.diff(words.offsets.to_numpy())
    # A blank text yields one empty word.
    blank = np.flatnonzero(counts == 1)
    starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
    blank = blank[pc.binary_length(flat.take(pa.array(starts[blank]))).to_numpy(zero_copy_only=False) == 0]
    ids = flat.dictionary_encode().indices.to_numpy()
    number, runs = text_runs(ids, starts)

    keep = np.ones(len(flat), bool)
    for i, (start, length, period) in zip(number.tolist(), runs.tolist()):
        keep[starts[i] + start + period : starts[i] + start + length] = False
    keep[starts[blank]] = False
    left = flat.filter(pa.array(keep))
    ends = np.concatenate([[0], np.cumsum(keep)])[np.append(starts, len(flat))]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), left), " ")
    where = np.searchsorted(number, np.arange(batch.num_rows + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(column) for column in runs.T.copy()], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.ListArray.from_arrays(pa.array(where), found), collapsed],
        [*batch.schema.names, "runs", "collapsed"],
    )


def text_runs(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs in texts laid end to end; text ``i`` begins at ``starts[i]``, and equal words have equal ``ids``.

    Returns the text's number and ``start, length, period`` of each run, by text, start and period.
    """
    sizes = np.diff(np.append(starts, len(ids)))
    # Each text gets a word of its own in front, so no stretch of equal words reaches across texts.
    words = np.insert(ids.astype(np.int64), starts, -1 - np.arange(len(starts)))
    at = np.insert(np.arange(len(ids)), starts, -1)
    room = np.repeat(sizes, sizes + 1)
    words, at, room = (x[room >= SHORTEST] for x in (words, at, room))
    regions = np.concatenate([_stretches(words, period) for period in range(1, SMALL)])
    found = [_runs_of(regions, at)]

    hashes, width, scale = _mixed(words.astype(np.uint64), words.astype(np.uint64)), 1, FIRST_SCALE
    # Periods of a scale start at 1.5 t, so texts shorter than three of them are done.
    while (left := 2 * room >= 3 * REPEATS * scale).any():
        if not left.all():
            words, at, room, hashes = (x[left] for x in (words, at, room, hashes))
            regions = regions[left[regions[:, 0]]]
            moved = np.cumsum(left)[regions[:, 0]] - 1 - regions[:, 0]
            regions[:, :2] += moved[:, None]
        while width < scale:
            hashes, width = _mixed(hashes, _ahead(hashes, width)), 2 * width
        context = _mixed(hashes, _ahead(hashes, width))
        chosen = _synchronising(hashes, _periodic(regions, len(words), scale), scale)
        new = _extended(words, *_equal_pairs(chosen, context[chosen], scale))
        regions = np.concatenate([regions, new])
        found.append(_runs_of(new, at))
        hashes, width, scale = context, 2 * width, 2 * scale

    runs = np.concatenate(found)
    # A stretch counts with its smallest period only.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    number = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[number]
    return number, runs


def _stretches(words: np.ndarray, period: int) -> np.ndarray:
    """``start, end, period`` of each longest stretch that repeats with ``period`` at least three times, and 8 words long."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    start, stop = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    end = stop + period
    long = end - start >= max(FIRST_SCALE, REPEATS * period)
    return np.stack([start[long], end[long], np.full(long.sum(), period)], 1)


def _runs_of(regions: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The stretches long enough to be runs, as ``start, length, period`` with the start in the input."""
    start, end, period = regions[_long_enough(regions)].T
    return np.stack([at[start], end - start, period], 1)


def _long_enough(regions: np.ndarray) -> np.ndarray:
    return regions[:, 1] - regions[:, 0] >= np.maximum(SHORTEST, REPEATS * regions[:, 2])


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places on, for every place; the end continues at the start, where a text's own word stands."""
    return np.roll(values, -by)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring windows from the hashes of each."""
    out = (first ^ (first >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ (out >> np.uint64(29))


def _periodic(regions: np.ndarray, size: int, scale: int) -> np.ndarray:
    """Whether the ``scale`` words from each place on have a period of at most a third of it."""
    start, end, period = regions[(3 * regions[:, 2] <= scale) & (regions[:, 1] - regions[:, 0] >= scale)].T
    edges = np.bincount(start, minlength=size + 1) - np.bincount(end - scale + 1, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def _synchronising(hashes: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Places where the smallest of ``scale + 1`` window hashes is the first or the last."""
    none = np.uint64(2**64 - 1)
    own = np.where(periodic, none, hashes)
    least, width = own, 1
    while width < scale:
        least, width = np.minimum(least, _ahead(least, width)), 2 * width
    last = _ahead(own, scale)
    least = np.minimum(least, last)
    return np.flatnonzero(((least == own) | (least == last)) & (least != none))


def _equal_pairs(places: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places followed by equal contexts, 1.5 to 3 times the scale apart: the first of the two and their distance.

    Places of equal context are more than a third of the scale apart, so that at most eight lie within reach.
    """
    order = np.argsort(context, kind="stable")
    places, context = places[order], context[order]
    first, apart = [], []
    for step in range(1, 3 * REPEATS):
        distance = places[step:] - places[:-step]
        pair = (context[step:] == context[:-step]) & (2 * distance >= 3 * scale) & (distance < 3 * scale)
        first.append(places[:-step][pair])
        apart.append(distance[pair])
    return np.concatenate(first), np.concatenate(apart)


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The longest stretch around each proposed place and period, once each, if it repeats three times."""
    found = []
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    done = (0, 0)
    for place, period in zip(places.tolist(), periods.tolist()):
        if (period, place) < done:
            continue
        ahead = _equal_words(words[place:], words[place + period :])
        back = _equal_words(words[:place][::-1], words[: place + period][::-1][: place])
        done = (period, place + ahead)
        if ahead + back + period >= REPEATS * period:
            found.append((place - back, place + ahead + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def _equal_words(one: np.ndarray, two: np.ndarray) -> int:
    """How many words at the start of both are equal."""
    size, start, step = min(len(one), len(two)), 0, 64
    while start < size:
        stop = min(size, start + step)
        differ = one[start:stop] != two[start:stop]
        if differ.any():
            return start + int(differ.argmax())
        start, step = stop, 2 * step
    return size
