"""Where jobs read their inputs and write their outputs.

Inputs are Parquet tables named ``<base_dir>/<name>.parquet``.

Outputs (side tables, quarantines, snapshots, checkpoints) live under the
session's shared checkpoint folder, ``spark.checkpoint.dir``, so that every
executor of a cluster can reach them. Only a local-mode session without that
setting gets a fresh temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and streaming checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their tables and checkpoints there"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="lodestone-")
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one execution of ``job``."""
    return f"{work_root(spark)}/lodestone/{job}/{uuid.uuid4().hex}"


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Input table ``name`` of ``base_dir`` as a stream of its files, with a declared schema.

    New files named ``<name>.parquet`` or ``<name>.parquet/part-*`` appear as
    new batches; the checkpoint of the consuming query records which files
    were read.
    """
    ship_package(spark)
    root = base_dir.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table_path = f"{root}/{name}.parquet"
    if _is_directory(spark, table_path):
        return reader.parquet(table_path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


#: Settings while a step is written.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, cutting the lineage in one job.

    Nothing reads the job's shuffle files again once the table is written, so
    they are removed at its end; otherwise a chain of such steps fills the disks.
    Python functions get a few MB of rows at a time. By their number alone, long
    texts make batches that fill the memory of an executor and of its workers.
    """
    spark = df.sparkSession
    before = {key: spark.conf.get(key) for key in _WHILE_WRITING}
    try:
        for key, value in _WHILE_WRITING.items():
            spark.conf.set(key, value)
        df.write.mode("errorifexists").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Pandas functions and RDD lambdas of the package are pickled by module
    name, so executors must be able to import it. The package is zipped on
    the driver and distributed with ``SparkContext.addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lodestone-pkg-"), "lodestone.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
