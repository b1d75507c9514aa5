"""Scans of texts, vectors and archives on made-up rows, against brute-force versions."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from benefitlake.llm import decontamination, fixity, licenses, personal_data, toxicity, vector_search
from benefitlake.session import new_warehouse_root


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _marked(text, items, width):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
    hit, found = set(), set()
    for name, item in items:
        other = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (item or "").lower())
        for at in range(max(1, len(other) - width + 1) if other else 0):
            phrase = other[at : at + width]
            for i in range(len(words) - len(phrase) + 1):
                if words[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_contamination_matches_brute_force_in_one_and_many_passes(spark):
    rng = random.Random(6)
    def text(size):
        return " ".join(rng.choice("abcdé") for _ in range(size))

    items = [(i, text(rng.randrange(7))) for i in range(8)] + [(99, None), (98, "--")]
    texts = [text(rng.randrange(40)) + rng.choice(["", ". ZZ!"]) for _ in range(50)] + ["", "a" * 5000]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: _marked(t, items, 4) for i, t in enumerate(texts)}
    for block in (10**6, 20):
        root = new_warehouse_root(spark, "test-leaks")
        found = decontamination.find_contamination(_docs(spark, texts), benchmark, root, 4, block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected


def test_contaminated_passages_are_cut(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = _docs(spark, [f"Été before. {passage.title()}, after", "clean text", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    root = new_warehouse_root(spark, "test-leaks")
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(docs, benchmark, root).collect()}
    assert kept == {0: "Été before. , after", 1: "clean text", 2: None}


def test_passages_are_cut_from_rows_that_share_or_lack_an_id(spark):
    one, two = "one two three four five", "six seven eight nine ten"
    rows = [(1, f"a {one} b", "x"), (1, f"longer {two} c", "y"), (None, f"d {one}", "z"), (None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    benchmark = spark.createDataFrame([(1, one), (2, two)], "item_id long, text string")
    for block in (10**6, 10):
        kept = decontamination.decontaminate(docs, benchmark, new_warehouse_root(spark, "test-leaks"), 5, block).collect()
        assert sorted(map(tuple, kept), key=lambda r: r[2]) == [(None, None, "n"), (1, "a  b", "x"), (1, "longer  c", "y"), (None, "d ", "z")]


def test_patterns_find_the_same_as_plain_regular_expressions():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 10 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(7)
    for letters in ("a@.b1 ", "01.2", "0123456789 -", "+01234 ().-", "a@.-b@"):
        for _ in range(1500):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
            expected = {(*m.span(), k) for k, p in patterns.items() for m in re.finditer(p, text) if right(k, m[0])}
            assert set(personal_data.pattern_spans(text)) == expected


def test_field_adds_other_spellings_and_leaves_plain_numbers(spark):
    field = personal_data.train(personal_data.labelled_words(spark))
    # Made-up contact data.
    texts = ["Call 555-010-2299 now.", "write to bo [at] example [dot] com today", "order 1234567812345678, 12 items", None, "", "a@b.co"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts), field).collect()}
    assert [[(s.kind, texts[i][s.start : s.end]) for s in rows[i].spans] for i in range(6)] == [
        [("phone", "555-010-2299")], [("email", "bo [at] example [dot] com")], [], [], [], [("email", "a@b.co")],
    ]
    assert [len(rows[i].base) for i in range(6)] == [0, 0, 0, 0, 0, 1]


def test_license_notices_survive_small_changes(spark):
    other = "the quick brown fox of the software " * 200
    texts = [f"{other}\nReleased under the MIT license!\n{other}", licenses.TEMPLATES[5][1].replace("free of charge", "gratis"), other, None, ""]
    rows = licenses.scan_licenses(_docs(spark, texts)).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "MIT"), (1, "MIT")]
    assert rows[0].start == 7 * 200 and rows[0].coverage == 1 and 0.9 < rows[1].coverage < 1


def test_every_common_license_is_told_from_its_relatives(spark):
    named = {name for name, _ in licenses.TEMPLATES}
    assert named >= {
        "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "GPL-2.0-only", "MPL-2.0",
        "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "CC-BY-SA-4.0",
    }
    texts = ["# A small tool.\n# " + text.replace(". ", ".\n# ") + "\nimport os" for _, text in licenses.TEMPLATES]
    found = sorted((r.doc_id, r.license, r.coverage) for r in licenses.scan_licenses(_docs(spark, texts)).collect())
    assert found == [(i, name, 1.0) for i, (name, _) in enumerate(licenses.TEMPLATES)]


def test_other_versions_and_mere_mentions_are_no_notice(spark):
    header = dict(licenses.TEMPLATES)["GPL-2.0-or-later"]
    texts = [
        header.replace("version 2", "version 1"),
        header.replace("version 2", "version 7") + " 2 files follow.",
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989\n\nCopyright (C) 1989 Free Software Foundation, Inc.\nPreamble",
        "Secondary licenses are the GNU Lesser General Public License, Version 2.1, and later versions of it.",
        header.replace("version 2", "version 3") + "\n" + header,
    ]
    rows = sorted(licenses.scan_licenses(_docs(spark, texts)).collect(), key=lambda r: (r.doc_id, r.start))
    expected = [(0, "GPL-1.0-or-later"), (2, "GPL-1.0"), (4, "GPL-3.0-or-later"), (4, "GPL-2.0-or-later")]
    assert [(r.doc_id, r.license) for r in rows] == expected


def test_license_notices_that_follow_each_other_are_all_found():
    for size in (5, 40):
        notice = np.arange(1, size + 1)
        for before in range(2 * size):
            words = np.concatenate([np.zeros(before, int), *[notice] * 5, [0]])
            places = [(1.0, before + i * size, before + (i + 1) * size) for i in range(5)]
            assert licenses.find_notices(words, notice, 0.8) == places


def test_audit_names_every_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", "x" * (i % 90)) for i in range(400)] + [(None, None, None)], "page_id long, url string, html string")
    archive = fixity.archive_records(pages, per_file=150)
    records = fixity.place_records(fixity.hash_records(archive)).select("file", "offset", "digest")
    place = records.where("file = 1").orderBy("offset").collect()
    content = [bytes(r.record) for r in archive.where("file = 1").orderBy("page_id").collect()]
    ends = np.cumsum([0, *map(len, content)]).tolist()
    assert [(r.offset, r.digest) for r in place] == [(at, hashlib.sha256(c).hexdigest()) for at, c in zip(ends, content)]
    # A deliberately corrupted copy: one record changed, one gone, one more.
    changed = (F.col("file") == 1) & (F.col("offset") == place[3].offset)
    bad = F.when(changed, fixity.record_digest(F.lit(b"?"))).otherwise(F.col("digest"))
    copy = records.where((F.col("file") != 1) | (F.col("offset") != place[9].offset)).withColumn("digest", bad)
    copy = copy.union(spark.createDataFrame([(2, 10**7, hashlib.sha256(b"new").hexdigest())], "file long, offset long, digest string"))
    found = fixity.audit(records, copy, new_warehouse_root(spark, "test-fixity"), span=1000, fanout=4)
    assert {tuple(r) for r in found.collect()} == {(1, place[3].offset, "changed"), (1, place[9].offset, "missing"), (2, 10**7, "extra")}
    assert fixity.audit(records, records, new_warehouse_root(spark, "test-fixity"), span=1000).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0), new_warehouse_root(spark, "test-fixity")).count() == 0


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(4000, 16)) * rng.uniform(0.5, 2, (4000, 1))
    points[100:160] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] * 16), (4004, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    # Lists of 400 fit on one shelf; lists of 20 take several.
    for size in (400, 20):
        root = new_warehouse_root(spark, "test-vectors")
        found = vector_search.nearest(vectors, vectors.where("vec_id % 40 = 0"), root, k=10, list_size=size).collect()
        got = {}
        for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
            got.setdefault(r.query_id, []).append(r.vec_id)
        hits = 0
        for query in range(0, 4000, 40):
            score = (points * points[query]).sum(axis=1)
            best = [i for i in np.lexsort((np.arange(4000), -score)) if i != query][:10]
            hits += len({*best} & {*got[query]})
            assert len(got[query]) == 10
        assert hits >= 0.9 * 1000
    assert vector_search.nearest(vectors.limit(0), vectors, new_warehouse_root(spark, "test-vectors")).count() == 0


def test_vector_search_keeps_its_recall_over_many_lists(spark):
    points = np.random.default_rng(8).normal(size=(20_000, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    root = new_warehouse_root(spark, "test-vectors")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), root, k=10, list_size=9).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    best = {(q, i) for q in range(0, 20_000, 100) for i in np.argsort(-(points @ points[q]))[:11].tolist() if i != q}
    assert len(got & best) >= 0.9 * len(best)


def test_equal_scores_go_to_the_smaller_ids(spark):
    # Every vector scores 1 against the query, and no two are alike.
    rows = [(i, [1.0, *(float(i >> b & 1) for b in range(9))]) for i in range(1, 400)] + [(0, [1.0] + [0.0] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id = 0"), new_warehouse_root(spark, "test-vectors"), k=5).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(i, i, 1.0) for i in range(1, 6)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    def text(toxic):
        words = [rng.choice("river stone cloud green walks under seven maple".split()) for _ in range(60)]
        return " ".join([*words, rng.choice(["idiot", "scum"]), *words[:20]] if toxic else words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "x", None)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(train, new_warehouse_root(spark, "test-toxicity"))
    docs = _docs(spark, [text(i % 2 == 0) for i in range(100)] + [None, ""])
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 97 and scores[100] == scores[101] < 0.5
    assert toxicity.without_toxic(docs, model).count() == sum(s < 0.5 for s in scores.values())
    assert toxicity.score(docs, toxicity.train(train.limit(0), new_warehouse_root(spark, "test-toxicity"))).where("score < 0.5").count() == 102
