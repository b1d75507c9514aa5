"""Personal data in texts: fixed patterns, and a conditional random field for other spellings.

Patterns find well-formed e-mail addresses, IP addresses, card numbers with a
valid check digit and international phone numbers. A linear-chain conditional
random field adds spellings that the patterns miss, such as local phone numbers
or ``name [at] host``. It reads the shape of each word and its neighbours, learns
from a small labelled table, and labels many word sequences at once by Viterbi
search in numpy.

Every sought spelling holds a digit, an at sign or a bracket. The sequences are
therefore the stretches of a line within ``NEAR`` words of such a word; all other
words are outside any span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from benefitlake.llm.texts import slices

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["", *KINDS]
NEAR = 3
SPANS = "array<struct<kind: string, start: int, end: int>>"

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@\[(]")

# Made-up lines to learn from. {kind:...} marks personal data; the rest shows what is none.
LABELLED = """
call me at {phone:555-010-4477} after lunch
phone {phone:(555) 010-4477} or write
her number is {phone:555.010.9921} at home
tel {phone:0049 30 5550100} for the office
mobile {phone:0171 5550123} evenings only
reach us on {phone:(020) 7946 0100} today
ring {phone:555 010 8842} and ask for her
fax {phone:(555) 010-7788}
{phone:555-010-1234} is my new number
write to {email:anna [at] example [dot] org} soon
mail {email:jo.berg(at)example.org} for details
contact {email:m.lee [at] mail.example.com} please
send it to {email:kim @ example.net} now
ask {email:support(at)example.com} first
host {ip:2001:db8:0:0:0:0:2:1} went down
from {ip:2001:db8:85a3:0:0:8a2e:370:7334} last night
login by {ip:fe80:0:0:0:200:f8ff:fe21:67cf} refused
card {card:4111.1111.1111.1111} was charged
paid with {card:4111/1111/1111/1111} in may
the number {card:5500.0000.0000.0004} expired
number 1234567812345678 is no card
order 9876543210987654 has shipped
item 7000000000000001 and more
code 300.400.500.600 means nothing
host 999.1.2.3 is not real
version 3. of the text
licensed under version 4.0. of it
release 2.14.7 came out in 2024
on 2024-05-17 at 12:30 we met
the years 1998-2004 were good
pages 120-135 of volume 12
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" was here
key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
see (12) and [3] for more
as shown (see below) in figure 7
they paid 1,250.00 for 3 of them
about 5000 people (or more) came
room 101 on floor 4
isbn 978-3-16-148410-0 in print
follow @example for news
the (old) house [sic] was sold
10 20 30 40 50 and so on
555 people and 010 others
a score of 21-14 in set 2
chapter 4 [at the end] of book 2
meet (at noon) near gate 7
"""


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every well-formed item, leftmost first and without overlap within a kind."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        # The name is all that can stand before the sign, down to the previous address.
        back = at
        while back > after:
            low = max(after, back - 256)
            name = LOCAL.match(text[low:back][::-1]).end()
            back -= name
            if back > low:
                break
        if back < at and (host := DOMAIN.match(text, at + 1)):
            after = host.end()
            found.append((back, after, "email"))
        at = text.find("@", max(at + 1, after))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> str:
    """Digits as their count, letters as one a, hexadecimal stretches as x; other characters stay."""
    if len(word) > 24:
        return "long"
    core = word.strip(".,;:!?\"'")
    if core.count(":") > 3:
        return "colons"
    return re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[^\W\d_]+", "a", core))


def word_features(words: list[str]) -> list[list[str]]:
    """Features of each word: its shape, its neighbours' shapes and a few facts on its digits."""
    shapes = ["<", *map(shape, words), ">"]
    told = []
    for i, word in enumerate(words):
        digits = "".join(c for c in word if c in "0123456789")
        here, before, after = shapes[i + 1], shapes[i], shapes[i + 2]
        told.append([
            "always", f"is {here}", f"{before} then {here}", f"{here} then {after}", f"between {before} {after}",
            f"digits {min(len(digits), 20)}", f"card {14 <= len(digits) <= 19 and luhn(digits)}",
        ])
    return told


@dataclass
class Field:
    """Weights of a linear-chain conditional random field over ``LABELS``."""

    numbers: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores of each word in equal-length rows, and the sequences' lengths."""
        sizes = np.array([len(s) for s in sequences])
        scores = np.zeros((len(sequences), sizes.max(), len(LABELS)))
        for row, words in zip(scores, sequences):
            for at, names in enumerate(word_features(words)):
                row[at] = self.weights[[self.numbers[n] for n in names if n in self.numbers]].sum(axis=0)
        return scores, sizes

    def label(self, sequences: list[list[str]], block: int = 512) -> list[np.ndarray]:
        """The likeliest labels of each sequence, by Viterbi search over blocks of like length."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        for start in range(0, len(order), block):
            part = order[start : start + block]
            scores, sizes = self.emissions([sequences[i] for i in part])
            best, back = scores[:, 0], []
            for at in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                last = ways.argmax(axis=1)
                going = (at < sizes)[:, None]
                back.append(np.where(going, last, np.arange(len(LABELS))))
                best = np.where(going, ways.max(axis=1) + scores[:, at], best)
            path = [best.argmax(axis=1)]
            for last in reversed(back):
                path.append(last[np.arange(len(part)), path[-1]])
            for i, size, labels in zip(part, sizes, np.stack(path[::-1], axis=1)):
                out[i] = labels[:size]
        return out


def labelled_words(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``line``, ``words`` and their ``labels`` (empty outside personal data)."""
    rows = []
    for number, line in enumerate(LABELLED.strip().splitlines()):
        words, labels = [], []
        for part in re.finditer(r"\{(\w+):([^}]*)\}|([^{]+)", line):
            new = (part[2] or part[3]).split()
            words += new
            labels += [part[1] or ""] * len(new)
        rows.append((number, words, labels))
    return spark.createDataFrame(rows, "line int, words array<string>, labels array<string>")


def train(labelled: DataFrame, most: int = 10_000, steps: int = 400, decay: float = 0.02) -> Field:
    """Maximise the likelihood of a small table of ``words`` and ``labels``, ``most`` rows at most."""
    rows = labelled.where("size(words) > 0").limit(most).collect()
    told = [word_features(r.words) for r in rows]
    numbers = {n: i for i, n in enumerate(sorted({n for words in told for names in words for n in names}))}
    field = Field(numbers, np.zeros((len(numbers), len(LABELS))), np.zeros((len(LABELS),) * 2))
    sizes = np.array([len(r.words) for r in rows])
    row, at, feature = np.array([(i, j, numbers[n]) for i, w in enumerate(told) for j, ns in enumerate(w) for n in ns]).T
    goal = np.zeros((len(rows), sizes.max(), len(LABELS)))
    for i, r in enumerate(rows):
        goal[i, np.arange(len(r.labels)), [LABELS.index(x) for x in r.labels]] = 1
    inside = np.arange(sizes.max()) < sizes[:, None]
    moved = np.einsum("rta,rtb->ab", goal[:, :-1], goal[:, 1:])
    speed = [np.zeros_like(field.weights), np.zeros_like(field.moves)]
    for _ in range(steps):
        scores = np.zeros_like(goal)
        np.add.at(scores, (row, at), field.weights[feature])
        chance, pairs = _marginals(scores, field.moves, inside)
        slope = np.zeros_like(field.weights)
        np.add.at(slope, feature, (goal - chance)[row, at])
        for i, (value, more) in enumerate(((field.weights, slope), (field.moves, moved - pairs))):
            more = more - decay * value
            speed[i] += more**2
            value += 0.3 * more / np.sqrt(speed[i] + 1e-8)
    return field


def _marginals(scores: np.ndarray, moves: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and expected moves between labels, by forward and backward sums."""
    length = scores.shape[1]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
    for t in range(length - 2, -1, -1):
        more = np.logaddexp.reduce(moves + (scores + behind)[:, t + 1, None], axis=2)
        behind[:, t] = np.where(inside[:, t + 1, None], more, 0)
    total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
    chance = np.exp(ahead + behind - total[:, None, None]) * inside[:, :, None]
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[:, None, None, None])
    return chance, (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))


def marked_stretches(text: str) -> list[list[re.Match]]:
    """Word matches of each stretch of a line near a digit, an at sign or a bracket."""
    found, at = [], 0
    while mark := MARK.search(text, at):
        start = text.rfind("\n", 0, mark.start()) + 1
        at = text.find("\n", mark.start())
        at = len(text) if at < 0 else at
        words = list(re.compile(r"\S+").finditer(text, start, at))
        near = np.convolve([bool(MARK.search(w[0])) for w in words], np.ones(2 * NEAR + 1), "same")[: len(words)] > 0.5
        if len(words) < 2 * NEAR + 1:
            near = np.ones(len(words), bool)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], near.astype(int), [0]])))
        found += [words[a:b] for a, b in edges.reshape(-1, 2)]
    return found


def add_spans(texts: list[str], base: list[list[tuple[int, int, str]]], field: Field) -> list[list[tuple[int, int, str]]]:
    """The pattern spans (``base``) of each text, and the field's where no pattern matched."""
    found = [list(spans) for spans in base]
    # For each text, the starts of its pattern spans and the farthest end up to each of them.
    starts = [sorted(s for s, *_ in spans) for spans in base]
    ends = [list(accumulate((e for _, e, _ in sorted(spans)), max)) for spans in base]
    home = [(i, words) for i, t in enumerate(texts) for words in marked_stretches(t)]
    labelled = field.label([[w[0] for w in words] for _, words in home]) if home else []
    for (i, words), labels in zip(home, labelled):
        cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
        for a, b in zip(cuts, cuts[1:]):
            if labels[a]:
                start, end = words[a].start(), words[b - 1].end()
                end -= len(texts[i][start:end]) - len(texts[i][start:end].rstrip(".,;:!?\"'"))
                before = bisect_left(starts[i], end)
                if not before or ends[i][before - 1] <= start:
                    found[i].append((start, end, LABELS[labels[a]]))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``base`` (pattern spans) and ``spans`` (all spans) of each whole text; null reads as empty.

    Spans count characters, end exclusive, in order of start and kind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def column(found: list[list[tuple[int, int, str]]]) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_spans(t) if MARK.search(t) else [] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), column(base), column(add_spans(texts, base, shared.value))],
                ["doc_id", "base", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {SPANS}, spans {SPANS}")
