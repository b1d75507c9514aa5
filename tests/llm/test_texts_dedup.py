"""Line dedup and near-duplicate groups against brute-force versions, on made-up rows."""

import random
import uuid

import xxhash
from pyspark.sql import functions as F

from benefitlake.llm import line_dedup, simhash_dedup
from benefitlake.llm.components import connected_components
from benefitlake.session import new_warehouse_root

SCHEMA = "doc_id long, text string, pos string, key int"
BLANKS = " \t\n\x0b\f\r"


def _docs(spark, texts, start=0):
    rows = [(i, t, "x", None) for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA)


def _root(spark):
    return new_warehouse_root(spark, f"test-{uuid.uuid4().hex}")


def _without_repeats(texts):
    """Every line key with its first document, found by looking at all documents."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    return [
        "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, text in enumerate(texts)
    ]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    lines = ["A shared line of text", " a SHARED line of text\t", "short", "", "Another common passage é", "ÉCOLE primaire", "école primaire"]
    lines += [f"line number {i} of the corpus" for i in range(12)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(60)]
    texts += [None, "", "\n\n", "A shared line of text\n" * 3000, texts[0]]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs, _root(spark), batches=5, fanout=2).collect()}
    assert [got[i].text for i in range(len(texts))] == _without_repeats(texts)
    assert [got[i].n_lines for i in range(len(texts))] == [len((t or "").split("\n")) for t in texts]
    assert got[0].pos == "x"


def test_line_dedup_without_ids_and_with_repeated_rows(spark):
    rows = [(None, "a line that repeats"), (1, "a line that repeats"), (1, "a line that repeats"), (2, "a line that repeats\nx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in line_dedup.dedup_lines(docs, _root(spark)).collect())
    assert got == [("1", rows[1][1]), ("1", rows[1][1]), ("2", "x"), ("None", rows[0][1])]
    assert line_dedup.dedup_lines(docs.limit(0), _root(spark)).count() == 0


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    for size in (0, 1, 2, 3, 4, 200):
        words = [rng.choice(["Ab", "c", "é", "dd"]) for _ in range(size)]
        plain = [w.replace("A", "a") for w in words]
        near = [" ".join(plain[i : i + 3]) for i in range(max(1, size - 2))] if size else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in near]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup._fingerprint(" \t".join(words).encode(), 3, 42, block=7) == expected


def test_every_pair_within_three_bits_is_found(spark):
    rng = random.Random(2)
    values = {0, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {value, *(value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4, 5))}
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    found = simhash_dedup.similar_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == expected


def test_near_duplicate_groups(spark):
    rng = random.Random(3)
    base = " ".join(rng.choice("abcdefghij") * 3 for _ in range(3000))
    texts = [base, "something else entirely here", base + " end", base.upper(), None, "", "one"]
    docs = _docs(spark, texts, start=10)
    groups = {r.doc_id: r.component_id for r in simhash_dedup.duplicate_groups(docs, _root(spark)).collect()}
    assert groups == {10: 10, 11: 11, 12: 10, 13: 10, 14: 14, 15: 14, 16: 16}
    kept = simhash_dedup.without_near_duplicates(docs, _root(spark))
    assert {r.doc_id for r in kept.collect()} == {10, 11, 14, 16} and kept.columns == docs.columns


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7000, 7001), (7001, 7000), (9, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), _root(spark))
    expected = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 7000: 7000, 7001: 7000}
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long"), _root(spark)).where(F.lit(True)).count() == 0
