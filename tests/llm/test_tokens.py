"""Encoders against the tokenizers library, and token files by exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from benefitlake.llm import bpe, token_files
from benefitlake.session import new_warehouse_root

ODD = [
    "", "   ", "a ", " a", "a  b\n\n c \n", "I'M it's 'RE", "ΣΑΣ Σας", "é é İ", "<|endoftext|>a<|startoftext|> b",
    "a\x1cb \x1f \x85 c\xa0d", "123 4½ ²", "日本語 テスト 🎉🎉", "z" * 3000, "!!!??? ... a.b,c", "aaaa aaaaaaa",
]


def _texts():
    rng = random.Random(4)
    return ODD + ["".join(rng.choice("abcΣéI'1 \n\t.,日sStT\x1c") for _ in range(rng.randrange(40))) for _ in range(1500)]


def _reference(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return path, tokenizer


def test_bpe_matches_the_library(spark):
    path, reference = _reference("word_bpe_49k.json")
    texts = [*_texts(), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = {i: reference.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    both = bpe.encode(docs, path, decoded=True)
    for result in (both, bpe.decode(bpe.encode(docs, path), path)):
        rows = {r.doc_id: r for r in result.collect()}
        assert {i: r.ids for i, r in rows.items()} == expected
        assert all(r.text == reference.decode(r.ids, skip_special_tokens=False) for r in rows.values())
    assert bpe.encode(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("bits", [1, 8, 9, 17, 32])
def test_pack_and_unpack(bits):
    for size in (0, 1, 4, 1001):
        values = np.random.default_rng(size).integers(0, 2**bits, size, "u4")
        control, data = token_files.pack(values)
        assert len(control) == -(-size // 4)
        assert (token_files.unpack(control, data, size) == values).all()


def test_token_dataset_round_trip(spark):
    path, reference = _reference("byte_bpe_50k.json")
    texts = [*_texts(), None]
    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string").repartition(4)
    root = new_warehouse_root(spark, "test-tokens")
    token_files.write_tokens(token_files.encode(docs, path, end=2), f"{root}/data", root, block=1000)
    rows = sorted(token_files.read_tokens(spark, f"{root}/data").collect())
    assert [r.doc_id for r in rows] == list(range(5, len(texts) + 5))
    start = 0
    for row, text in zip(rows, texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_empty_token_dataset(spark):
    path, _ = _reference("byte_bpe_50k.json")
    root = new_warehouse_root(spark, "test-tokens")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(token_files.encode(docs, path, end=2), f"{root}/data", root)
    assert token_files.read_tokens(spark, f"{root}/data").count() == 0


def test_many_new_words_are_merged_as_the_library_does():
    path, reference = _reference("byte_bpe_50k.json")
    rng = random.Random(7)
    # Words made up of syllables, so that nearly each is new, with marks and line breaks after some.
    syllables = ["the", "in", "tion", "an", "er", "ß", "É", "ung", "aa", "a", "sh", "日本"]
    ends = [" ", " ", " ", ". ", ", ", "\n", ".\n", "$$$ ", "! ", " .", "  ", "'s "]
    texts = ["".join("".join(rng.choices(syllables, k=rng.randrange(1, 9))) + rng.choice(ends[:kinds]) for _ in range(60)).strip(" ")
             for kinds in (3, 7, 9, 12) for _ in range(300)]
    encoder = token_files.Encoder(open(path, encoding="utf-8").read())
    flat, sizes = encoder(texts)
    found = [ids.tolist() for ids in np.split(flat, np.cumsum(sizes)[:-1])]
    assert found == [reference.encode(t, add_special_tokens=False).ids for t in texts]
    # Words leave little to the library.
    assert len(encoder.rest.number) < len(encoder.ids.number) / 4
