"""Inverted-index stores: a Hadoop sequence file and a term-sharded Parquet layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.io import ship_package
from lodestone.operators.text import term_shard


def export_sequence_file(maps: DataFrame, path: str) -> None:
    """Write (term, postings map) pairs as a sequence file of Text to MapWritable.

    Hadoop jobs read it with SequenceFileInputFormat. The conversion goes
    through Python rows, as sequence files are an RDD format.
    """
    ship_package(maps.sparkSession)
    maps.rdd.map(lambda r: (r["term"], dict(r["postings"]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a term to postings-map sequence file back as a DataFrame."""
    pairs = spark.sparkContext.sequenceFile(path).map(
        lambda kv: (kv[0], {str(k): int(v) for k, v in kv[1].items()})
    )
    return spark.createDataFrame(pairs, "term string, postings map<string,bigint>")


def write_sharded_index(postings: DataFrame, path: str, n: int) -> None:
    """Write postings under ``path/shard=<s>`` with rows sorted by term.

    Rows are range-partitioned on (shard, term), so a large shard is written
    by many tasks; each file is sorted, and the files of a shard in name order
    cover ascending term ranges.
    """
    spark = postings.sparkSession
    parts = max(n, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with_shard = postings.withColumn("shard", term_shard(F.col("term"), n))
    (
        with_shard.repartitionByRange(parts, "shard", "term", "doc_id")
        .sortWithinPartitions("shard", "term", "doc_id")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .parquet(path)
    )
