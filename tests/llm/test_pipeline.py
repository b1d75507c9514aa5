"""The stages together, and tables that are odd in ways any stage may meet. All texts are made up."""

import os
import random
import time
import uuid

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from benefitlake.llm import decontamination, line_dedup, simhash_dedup, token_files
from benefitlake.llm import personal_data as personal
from benefitlake.session import new_warehouse_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_lines string, Cut string, marks int, items int, extra int"


def _root(spark):
    return new_warehouse_root(spark, f"test-{uuid.uuid4().hex}")


def _text(rng, words=60):
    return " ".join("".join(rng.choices("abdefghjknpqwxyz", k=6)) for _ in range(words))


def _rows(texts):
    return [(i, t, "en", None, len(t or ""), "own", "own", 1, 2, 3) for i, t in texts]


def _tables(spark, tmp_path, rows, labelled, phrase):
    for name, table in {
        "documents": spark.createDataFrame(rows, SCHEMA),
        "labels": spark.createDataFrame(labelled, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b1", phrase)], "item_id string, text string"),
    }.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(9)
    plain = [(i, _text(rng)) for i in range(40)]
    toxic = [(i, " ".join(["vile scum rot"] * 15 + [_text(rng, 5)])) for i in range(100, 130)]
    phrase, line = _text(rng, 12), "a line that several documents share"
    leaked = (50, f"{_text(rng)} {phrase} {_text(rng)}")
    odd = [(60, None), (61, ""), (62, plain[3][1]), (63, f"{line}\n{_text(rng)}"), (64, f"{_text(rng)}\n{line}")]
    rows = _rows(plain + toxic + [leaked] + odd)
    labelled = [(i, 1, int(i >= 100)) for i, _ in plain[:30] + toxic[:20]] + [(60, 1, None), (999, 1, 1)]
    folder = _tables(spark, tmp_path, rows + rows[5:6], labelled, phrase)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), again in zip(corpus_pipeline.STAGES[:-1], range(4)):
        docs = stage(spark, docs, folder)
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")], name
    kept = {r.doc_id: r for r in docs.collect()}
    # Toxic documents, copies and the second empty text went.
    assert set(kept) == {i for i, _ in plain} | {50, 60, 63, 64}
    assert all(r.n_lines == r.Cut == "own" and r.extra == 3 and r.n_chars == len(r.text) for r in kept.values())
    assert phrase not in kept[50].text and line in kept[63].text and line not in kept[64].text
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id: r.ids for r in result} == {i: tokenizer.encode(r.text, add_special_tokens=False).ids for i, r in kept.items()}


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], "a phrase")).count() == 0


def test_stages_keep_columns_with_their_own_names(spark):
    columns = "doc_id long, text string, cut string, CUT_DOC int, cut_version int, marks string, items string, extra int"
    docs = spark.createDataFrame([(i, "one line that is long\nanother one here", "a", 1, 2, "m", "i", 3) for i in range(3)], columns)
    benchmark = spark.createDataFrame([("x", "another one here"), ("y", "a second item of words")], "item_id string, text string")
    assert line_dedup.dedup_lines(docs, _root(spark), counted=False).schema == docs.schema
    cut = decontamination.decontaminate(docs, benchmark, _root(spark), block=10)
    assert cut.schema == docs.schema and {r.marks + r.items for r in cut.collect()} == {"mi"}
    assert [r.doc_id for r in simhash_dedup.without_near_duplicates(docs, _root(spark)).collect()] == [0]


def test_a_unique_text_stays_though_its_id_has_a_copy_too(spark):
    rng = random.Random(2)
    shared, own = _text(rng), _text(rng)
    docs = spark.createDataFrame([(1, shared), (5, shared), (5, own), (7, shared)], "doc_id long, text string")
    kept = simhash_dedup.without_near_duplicates(docs, _root(spark)).collect()
    assert (5, own) in {tuple(r) for r in kept} and 7 not in {r.doc_id for r in kept}


def test_added_spans_never_touch_pattern_spans():
    class Everything:
        """Stands in for the trained field and labels every other word."""

        def label(self, lines):
            return [[i % 2 for i in range(len(words))] for words in lines]

    rng = random.Random(3)
    texts = ["\n".join(f"a{rng.randrange(99)} b@ c1 (d) e2 f3" for _ in range(lines)) for lines in (1, 40, 4000)]
    base = []
    for text in texts:
        starts = sorted(rng.sample(range(len(text) - 9), len(text) // 12))
        base.append([(s, s + rng.randrange(1, 9), "ip") for s in starts])
    start = time.perf_counter()
    found = personal.add_spans(texts, base, Everything())
    assert time.perf_counter() - start < 5
    alone = personal.add_spans(texts, [[] for _ in texts], Everything())
    for spans, fixed, every in zip(found[:2], base, alone):
        free = [x for x in every if all(x[1] <= s or x[0] >= e for s, e, _ in fixed)]
        assert sorted(spans) == sorted(fixed + free) and (free or len(fixed) < 50)


@pytest.mark.parametrize("count", [20_000])
def test_many_empty_documents_share_a_block(spark, count):
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.lit("").alias("text")).coalesce(1)
    root = _root(spark)
    tokens = token_files.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    token_files.write_tokens(tokens, f"{root}/dataset", root)
    assert token_files.read_tokens(spark, f"{root}/dataset").where("n_tokens = 1 AND start = doc_id").count() == count
