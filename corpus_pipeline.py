"""Prepare a corpus for training: filter, de-duplicate, mix and pack documents.

``run(spark, base_dir)`` applies the stages to ``<base_dir>/documents.parquet``.
Every stage is a function of (spark, docs, base_dir); what it returns is
written as Parquet under the session's shared checkpoint folder and read again
as the next one's ``docs``. All but the last return the columns of ``docs``.

Null texts count as empty ones, and rows may lack an id or a source. Repeated
rows are near-duplicates of each other, so one stays. An empty table gives an
empty result if the quality classifier has labels of both kinds to learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.io import materialize, read_table, run_dir
from lodestone.llm import host_rules, mixing, near_duplicates, packing, quality


def _carried(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns a stage works on, and all of ``docs`` as one column ``_doc``, so that no names clash."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` table, scores below one half."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def keep_by_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules themselves or with their source."""
    counted = host_rules.with_rule_counts(_carried(docs, "text", "source"))
    counted = materialize(counted.select("source", "rules_failed", "_doc"), f"{run_dir(spark, 'keep_by_rules')}/counted")
    return host_rules.judged(counted).where("kept").select("_doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    found = near_duplicates.near_duplicates(docs, run_dir(spark, "keep_one_of_near_duplicates"))
    return near_duplicates.one_of_each(docs, found)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    folder = run_dir(spark, "mix_sources")
    text_hash = F.xxhash64("text").alias("text_hash")
    sizes = docs.select("doc_id", "source", text_hash, mixing.word_count(F.col("text")).alias("size"))
    plan = materialize(mixing.repetition_plan(materialize(sizes, f"{folder}/sizes")), f"{folder}/plan")
    mixed = mixing.mix_sources(_carried(docs, "doc_id", "source", text_hash), plan)
    return mixing.repeated(mixed).select("_doc.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; one row per piece, with its ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed pieces of the corpus under ``base_dir``."""
    docs, folder = read_table(spark, base_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
