"""Periodic runs against a brute-force search, on made-up texts."""

import random
import re

import numpy as np

from benefitlake.llm import runs


def _brute_force(words):
    """Every run by its definition, trying all periods."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapsed(words, found):
    dropped = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts():
    rng = random.Random(8)
    texts = [None, "", " \n ", "a", "a " * 23, "a " * 24, "\ta\x1cb c" * 9, "é " * 5000]
    for _ in range(250):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            q = rng.choice([1, 2, 3, 7, 11, 12, 13, 17, 23, 24, 25, 36, 48, 60, 95, 150])
            unit = [rng.choice("abc" if rng.random() < 0.5 else "abcdefghijkl") for _ in range(q)]
            if rng.random() < 0.3:
                unit = (unit[: max(1, q // 4)] * 5)[:q]
            parts += (unit * 6)[: rng.randrange(q, 5 * q + 5)]
            parts += [rng.choice("abcdefgh") for _ in range(rng.choice([0, 1, 30]))]
        texts.append(" ".join(parts))
    fib = ["a", "ab"]
    while len(fib[-1]) < 2500:
        fib.append(fib[-1] + fib[-2])
    return texts + [" ".join(fib[-1]), " ".join(bin(i).count("1") % 2 * "x" or "y" for i in range(1500))]


def test_all_runs_are_found(spark):
    texts = _texts()
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    got = {r.doc_id: r for r in runs.find_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = _words(text)
        expected = _brute_force(words)
        assert [tuple(r) for r in got[i].runs] == expected, i
        assert got[i].collapsed == _collapsed(words, expected)
        assert got[i].text == text
    assert sum(len(r.runs) for r in got.values()) > 300


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert runs.find_runs(docs).collect() == []
    number, found = runs.text_runs(np.array([], np.int32), np.array([], np.int64))
    assert len(number) == len(found) == 0
