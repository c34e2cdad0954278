"""File writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_delimited(df: DataFrame, path: str, sep: str = "\t", files: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as ``sep``-separated text without header.

    ``mode`` is a Spark save mode; the default refuses to replace an existing
    folder. ``files`` sets the number of output files by hash repartitioning; leave it
    None to keep the current partitioning (for example after a sort, whose
    order a repartition would destroy).
    """
    out = df if files is None else df.repartition(files)
    out.write.mode(mode).option("sep", sep).option("header", "false").option("quote", "").option(
        "escape", ""
    ).csv(path)


def write_partitioned(df: DataFrame, path: str, by: str, sort_by: list[str], mode: str = "errorifexists") -> None:
    """Write Parquet with one folder per value of ``by``, rows sorted by ``sort_by`` within each file.

    Rows are range-partitioned on both, so a large folder is written by many tasks.
    """
    out = df.repartitionByRange(by, *sort_by).sortWithinPartitions(by, *sort_by)
    out.write.mode(mode).partitionBy(by).parquet(path)
