"""Prepares a document table for training a language model, in five stages.

Each stage takes the documents that its predecessor kept, and its result is
written and read back before the next one starts, so a lost executor costs at
most one stage. ``sf_dir`` is the folder of Parquet tables that holds the
documents, the toxicity labels and the benchmark to keep out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.llm import bpe, decontamination, line_dedup, simhash_dedup, toxicity
from benefitlake.llm.texts import written
from benefitlake.session import new_warehouse_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    return toxicity.without_toxic(docs, toxicity.train(labelled, new_warehouse_root(spark, "toxicity")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds too; every document stays."""
    return _recounted(line_dedup.dedup_lines(docs, new_warehouse_root(spark, "line-dedup"), counted=False), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash_dedup.without_near_duplicates(docs, new_warehouse_root(spark, "simhash-dedup"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in the benchmark; every document stays."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _recounted(decontamination.decontaminate(docs, benchmark, new_warehouse_root(spark, "decontamination")), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path, decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    root = new_warehouse_root(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{root}/stage-{number}")
    return docs


def _recounted(docs: DataFrame, before: DataFrame) -> DataFrame:
    """The columns of ``before``, with the character count of the shortened text."""
    if "n_chars" in before.columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(before.schema["n_chars"].dataType))
    return docs.select(before.columns)
