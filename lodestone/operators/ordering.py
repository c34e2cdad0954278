"""Total orders and positions without funnelling rows through one task.

A window ``row_number()`` over the whole table sends every row to a single
task. :func:`number_in_order` instead range-partitions and sorts the rows in
parallel, checkpoints the sorted partitions so their contents are fixed,
counts each partition, and adds the running count of earlier partitions to
each row's index within its partition. The only data that meets in one place
is one count per partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.io import work_root


def number_in_order(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` plus ``pos_col`` numbering rows from 1 in ``order``.

    ``order`` must be a total order (unique on the rows), otherwise ties get
    arbitrary but distinct positions. The result's partitions are in order,
    so writing it yields files whose name order is the position order.
    """
    spark = df.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is configured
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # Reliable checkpoint: fixes partition contents so counting and numbering
    # see the same rows, and survives executor loss. Persisting first lets the
    # checkpoint write read the sorted rows back instead of sorting again.
    cached = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = cached.checkpoint(eager=True)
    cached.unpersist()

    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: tiny, so a single-partition window is fine here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + within + 1)
        .drop("_part", "_row", "_offset")
    )
