"""The operators applied to whole tables, with results reduced to counts and digests.

Each function takes a session and a folder of Parquet tables and returns one
result table. The operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.llm import (
    bpe, chat, decontamination, licenses, line_dedup, manifest, runs, simhash_dedup, token_files, toxicity, vector_search,
)
from benefitlake.llm import personal_data as personal
from benefitlake.session import new_warehouse_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier document's, and a digest of the rest."""
    root = new_warehouse_root(spark, "line-dedup")
    kept = line_dedup.dedup_lines(_table(spark, sf_dir, "documents"), root)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document of its near-duplicate group."""
    root = new_warehouse_root(spark, "simhash-dedup")
    groups = simhash_dedup.duplicate_groups(_table(spark, sf_dir, "documents"), root)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_dataset(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Per document, read back from a token dataset: its first position, length and a checksum of its ids."""
    root = new_warehouse_root(spark, "token-files")
    tokens = token_files.encode(_table(spark, sf_dir, "documents"), tokenizer or _tokenizer("byte_bpe_50k.json"), end)
    token_files.write_tokens(tokens, f"{root}/dataset", root)
    return token_files.read_tokens(spark, f"{root}/dataset").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its toxicity score. A fifth of the documents, by a hash of their id, is held out of training."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id").where(~held_out)
    model = toxicity.train(labelled, new_warehouse_root(spark, "toxicity"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def encoded_words(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its number of word-level BPE tokens, and digests of their ids and of the decoded text."""
    path = tokenizer or _tokenizer("word_bpe_49k.json")
    tokens = bpe.encode(_table(spark, sf_dir, "documents"), path, decoded=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words stand in a benchmark item's phrase, and a digest of the items."""
    found = decontamination.find_contamination(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), new_warehouse_root(spark, "decontamination")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: well-formed personal data by kind, a digest of it, and all spans found."""
    field = personal.train(personal.labelled_words(spark))
    found = personal.find_personal_data(_table(spark, sf_dir, "documents"), field)

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal.KINDS)
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), new_warehouse_root(spark, "vector-search"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: its turns and the text that carries loss, as counts and digests."""
    chats = chat.whole_chats(chat.format_chats(turns)).select(
        "conv_id", chat.formatted_text(F.col("segments")).alias("text"), chat.trained_text(F.col("segments")).alias("trained")
    )
    read = chats.select("conv_id", "text", "trained", chat.read_turns(F.col("text")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one that repeats most often, and digests of all runs and of the text without them."""
    def oftener(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    told = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = runs.find_runs(docs.select("doc_id", "text")).withColumn("best", F.aggregate("runs", none, oftener))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(told, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def proven_records(records: DataFrame, root: str) -> DataFrame:
    """Per record: whether its claimed digest ``claim`` leads to the dataset's root, along the proof of the original ``leaf``."""
    proven = manifest.prove(records.withColumnRenamed("doc_id", "key"), root)
    known = proven.withColumn("folded_root", manifest.folded(F.col("claim"), F.col("path")))
    return known.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.col("path.digest"), ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
