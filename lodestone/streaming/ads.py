"""Ad allocation over a stream of searches, with budgets that outlive a restart.

Searches are de-duplicated by search_id across the whole stream. Each batch is
served by :func:`lodestone.operators.ads.allocate` with what earlier batches
left of the budgets, so a keyword's searches are spread over tasks here too.

A batch writes its served searches to a folder of its own, then the budgets
left after it to a table numbered like the batch. A batch that is run again
after a failure starts from the budgets of the batch before it and replaces its
own folders: no search is served twice and no bid charged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.io import materialize, run_dir
from lodestone.operators.ads import ALLOCATION_SCHEMA, allocate
from lodestone.sinks.snapshots import complete_versions, path_exists

BID = ["keyword", "client_id", "bid_pos"]
BUDGETS_SCHEMA = "keyword string, client_id string, bid_pos int, remaining double"


def _serve_batch(bids: DataFrame, output: str, budgets: str):
    spark = bids.sparkSession

    def serve(batch: DataFrame, batch_id: int) -> None:
        # Stored once: reading the batch again would go through the stream's state each time.
        stored = f"{run_dir(spark, 'ad_searches')}/batch"
        materialize(batch, stored)
        searches = spark.read.schema(batch.schema).parquet(stored)

        earlier = [version for version in complete_versions(spark, budgets) if version < batch_id]
        left = spark.read.schema(BUDGETS_SCHEMA).parquet(f"{budgets}/version={earlier[-1]}") if earlier else None
        served = allocate(searches, bids if left is None else bids.join(left, BID, "left"))
        served.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

        # Budgets only shrink, so the least amount seen is what is left.
        won = spark.read.schema(ALLOCATION_SCHEMA).parquet(f"{output}/batch={batch_id}").where("client_id is not null")
        seen = won.select(*BID, "remaining")
        seen = seen if left is None else seen.unionByName(left)
        seen.groupBy(*BID).agg(F.min("remaining").alias("remaining")).write.mode("overwrite").parquet(
            f"{budgets}/version={batch_id}"
        )

    return serve


def run_allocation_stream(searches: DataFrame, bids: DataFrame, output: str, checkpoint: str):
    """Serve streamed searches into ``output`` until the available input is processed; returns the finished query.

    ``checkpoint`` keeps the stream's progress and the budgets. Read the
    result with :func:`read_served`.
    """
    query = (
        searches.dropDuplicates(["search_id"])
        .writeStream.foreachBatch(_serve_batch(bids, output, f"{checkpoint}/budgets"))
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_served(spark: SparkSession, output: str) -> DataFrame:
    """One row per search served so far by :func:`run_allocation_stream`."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], ALLOCATION_SCHEMA)
    return spark.read.schema(ALLOCATION_SCHEMA).parquet(output).select(*ALLOCATION_SCHEMA.fieldNames())
