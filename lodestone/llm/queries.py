"""Text preparation jobs over the tables of a base folder.

Each function takes (spark, base folder) and returns one row per document,
page or piece, with sizes, digests and decisions of the operator it applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.io import materialize, read_table, run_dir
from lodestone.llm import (
    host_rules,
    mixing,
    near_duplicates,
    packing,
    quality,
    resampling,
    sharding,
    simhash,
    token_counts,
    winnowing,
)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    stored = materialize(rows, f"{run_dir(spark, 'document_shards')}/rows")
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    placed = sharding.shuffle_into_shards(stored, order, n_shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the sources of all documents to target weights and report the words taken from each document."""
    sizes = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), mixing.word_count(F.col("text")).alias("size")
    )
    folder = run_dir(spark, "mixed_documents")
    sizes = materialize(sizes, f"{folder}/sizes")
    plan = materialize(mixing.repetition_plan(sizes), f"{folder}/plan")
    return mixing.mix_sources(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of every document, with its own verdict and that of its host."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    counted = host_rules.with_rule_counts(docs).drop("text")
    counted = materialize(counted, f"{run_dir(spark, 'document_rules')}/counted")
    return host_rules.judged(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rules_failed", "source", "host_rate"
    )


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece, with a checksum of its ids."""
    docs = read_table(spark, base_dir, "documents")
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds 1024 tokens."""
    docs = read_table(spark, base_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), _tokenizer("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, with their likeness."""
    compared = winnowing.compare_with_next(read_table(spark, base_dir, "documents"))
    return compared.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and the number of links of its text."""
    docs = read_table(spark, base_dir, "documents")
    found = near_duplicates.near_duplicates(docs, run_dir(spark, "near_duplicate_documents"))
    return found.select("doc_id", "class_id", "n_links")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the rank of the 5% drawn by it."""
    docs, target = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return resampling.importance_resample(docs, target, run_dir(spark, "resampled_documents"))


def near_copy_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the least doc_id it is linked with over near copies."""
    found = simhash.near_copies(read_table(spark, base_dir, "documents"), run_dir(spark, "near_copy_documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
