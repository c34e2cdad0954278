"""Versioned table folders: readers keep seeing the last complete version.

A table lives at ``<root>/version=<n>``. A writer writes version n + 1
completely (Spark marks it with ``_SUCCESS``) before it counts as current, so
the previous version stays readable while a new one is being written, and an
interrupted write is ignored. Listing goes through Hadoop's FileSystem API,
so the root may be on any shared file system Spark can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None."""
    versions = complete_versions(spark, root)
    return f"{root}/version={versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version of the table at ``root``, or None."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_next_version(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder."""
    spark = df.sparkSession
    versions = complete_versions(spark, root)
    target = f"{root}/version={(versions[-1] + 1) if versions else 0}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return target
