"""Continuous web-log jobs: ingestion with a quarantine, and the hourly histogram.

Both read log-line files as a stream with a declared schema and keep their
progress in a checkpoint folder. Ingestion writes each micro-batch into a
folder named after its batch id, replacing that folder if the batch is run
again after a failure, so every line lands exactly once in the typed table
or in the quarantine. The histogram keeps running counts in state and
publishes the complete table after every batch as a new version, so readers
always find a whole one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.weblogs import hits_by_hour
from lodestone.sinks.snapshots import read_current, write_next_version
from lodestone.sources.weblog import ACCESS_LOG_SCHEMA, is_access_log_line, parse_http_requests, split_access_log


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_accepted", is_access_log_line(F.col("line"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted, rejected = split_access_log(flagged)
            accepted.write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            flagged.unpersist()

    return write


def run_ingest_stream(lines: DataFrame, out: str, checkpoint: str):
    """Parse streamed lines into ``out``/records and ``out``/quarantine until the input is drained."""
    query = (
        lines.writeStream.foreachBatch(_write_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) written by :func:`run_ingest_stream`."""
    records = spark.read.parquet(f"{out}/records").select(*ACCESS_LOG_SCHEMA.fieldNames())
    quarantine = spark.read.parquet(f"{out}/quarantine").select("file_name", "byte_offset", "line")
    return records, quarantine


def run_hourly_hits_stream(lines: DataFrame, out: str, checkpoint: str, tz: str = "UTC"):
    """Keep the hour-of-day histogram of grammar-B lines in state; publish it to ``out`` after each batch."""
    counts = hits_by_hour(parse_http_requests(lines), tz)
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: write_next_version(batch, out) and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_hourly_hits(spark: SparkSession, out: str) -> DataFrame:
    """The histogram last published by :func:`run_hourly_hits_stream`; empty before the first."""
    schema = "hour int, hits bigint"
    found = read_current(spark, out)
    return spark.createDataFrame([], schema) if found is None else found.select(F.col("hour").cast("int"), F.col("hits").cast("bigint"))
