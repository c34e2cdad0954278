"""Web-log jobs over the ``weblog_lines`` table (and ``ip_blocks``).

``weblog_lines`` holds one row per access-log line: file_name, byte_offset
(the line's byte offset in its file) and line. Each job reads it from a base
folder, parses it by grammar A or B and runs one analysis. Side outputs go
to a fresh folder under the session's checkpoint folder.

The ``*_SQL`` constants state the same results in DuckDB SQL over the input
tables registered as views; the tests compare both.
"""

from __future__ import annotations

import os
import shlex
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.io import materialize, read_table, run_dir, ship_package
from lodestone.operators import weblogs as W
from lodestone.operators.ordering import number_in_order
from lodestone.sinks.files import write_delimited, write_partitioned
from lodestone.sinks.snapshots import path_exists
from lodestone.sources.files import read_numbered_lines
from lodestone.sources.weblog import (
    ACCESS_LOG_SCHEMA,
    is_access_log_line,
    parse_access_log,
    parse_http_requests,
    split_access_log,
)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weblog_lines")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_access_log(_lines(spark, base_dir))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_http_requests(_lines(spark, base_dir))


def weblog_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse by grammar A; write accepted records and the quarantine; return the records.

    A one-row ``counts``
    table records how many lines were accepted and rejected.
    """
    out = run_dir(spark, "weblog_ingest")
    return ingest_lines(spark, _lines(spark, base_dir), out)


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write ``out``/records, ``out``/quarantine and ``out``/counts from ``lines``."""
    accepted, rejected = split_access_log(lines)
    accepted.write.mode("errorifexists").parquet(f"{out}/records")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    records = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(f"{out}/records")
    quarantine = spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")
    # The stored tables know their row counts.
    counts = spark.createDataFrame([(records.count(), quarantine.count())], "accepted long, rejected long")
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    return records


def weblog_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`weblog_ingest` for a folder of raw log files instead of a line table."""
    out = run_dir(spark, "weblog_folder_ingest")
    return ingest_lines(spark, read_numbered_lines(spark, folder, f"{out}/staging"), out)


def http_request_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grammar-B requests: host, method, url, status text, size and time."""
    return _requests(spark, base_dir).select(
        "file_name", "byte_offset", "host", "method", "url", "status", "bytes", "ts"
    )


def url_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per exact URL text over grammar-B lines."""
    return W.hits_per_url(_requests(spark, base_dir))


def url_frequency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every URL by ascending hits (ties by URL), written in order, with positions."""
    ordered = W.url_frequency_distribution(W.hits_per_url(_requests(spark, base_dir)))
    out = run_dir(spark, "url_frequency_distribution")
    # Partitions are already in position order: files written in name order
    # hold ascending positions.
    ordered.sortWithinPartitions("pos").write.mode("errorifexists").parquet(out)
    return ordered


def hits_by_hour(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Requests per hour of day in ``tz``."""
    return W.hits_by_hour(_requests(spark, base_dir), tz)


def hits_by_size(spark: SparkSession, base_dir: str, width: int = 1024) -> DataFrame:
    """Requests per response-size bucket of ``width`` bytes."""
    return W.hits_by_size(_requests(spark, base_dir), width)


def response_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated mean, maximum and minimum response size."""
    return W.response_size_stats(_requests(spark, base_dir))


def weblog_bytes_per_host(spark: SparkSession, base_dir: str, files: int = 4) -> DataFrame:
    """Bytes per host over grammar-A lines, also written as tab-separated text."""
    totals = W.bytes_per_host(_log(spark, base_dir))
    out = run_dir(spark, "weblog_bytes_per_host")
    write_delimited(totals, out, sep="\t", files=files)
    return spark.read.schema("host string, bytes bigint").option("sep", "\t").option("quote", "").csv(out)


def weblog_host_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and request text: count, with the host's byte total."""
    active = W.host_activity(_log(spark, base_dir), run_dir(spark, "weblog_host_activity"))
    return active.select("host", "request", "n", "host_bytes")


def weblog_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed, malformed and good line counts."""
    return W.record_counts(_lines(spark, base_dir), ~is_access_log_line(F.col("line")))


def weblog_grep_then_total(spark: SparkSession, base_dir: str, pattern: str = "") -> DataFrame:
    """Lines containing ``pattern`` (a regular expression), parsed and totalled per host.

    The default empty pattern matches every line.
    """
    lines = _lines(spark, base_dir)
    kept = lines.filter(F.col("line").rlike(pattern)) if pattern else lines
    return W.bytes_per_host(parse_access_log(kept))


def weblog_named_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """From one parse, write ``timestamps`` (host, ts_raw) and ``responsesizes`` (host, bytes)."""
    log = _log(spark, base_dir).select("host", "ts_raw", "bytes").persist(StorageLevel.MEMORY_AND_DISK)
    out = run_dir(spark, "weblog_named_outputs")
    try:
        log.select("host", "ts_raw").write.mode("errorifexists").parquet(f"{out}/timestamps")
        W.bytes_per_host(log).write.mode("errorifexists").parquet(f"{out}/responsesizes")
    finally:
        log.unpersist()
    return spark.read.parquet(f"{out}/responsesizes")


def weblog_host_prefix_shards(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Per-host totals with a shard chosen by host prefix, written one folder per shard."""
    sharded = W.host_prefix_shards(W.bytes_per_host(_log(spark, base_dir)), n)
    out = run_dir(spark, "weblog_host_prefix_shards")
    write_partitioned(sharded, out, by="shard", sort_by=["host"])
    return spark.read.parquet(out).select("host", "bytes", "prefix", F.col("shard").cast("int"))


def weblog_sizes_sorted_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line's size, numbered per host in ascending size."""
    return W.sizes_sorted_per_host(_log(spark, base_dir))


def weblog_ip_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grammar-A lines with country and city from the IP ranges."""
    located = W.locate_hosts(_log(spark, base_dir), read_table(spark, base_dir, "ip_blocks"))
    return located.select("file_name", "byte_offset", "host", "country_code", "city")


def bytes_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per country code."""
    located = W.locate_hosts(_log(spark, base_dir), read_table(spark, base_dir, "ip_blocks"))
    return W.bytes_per_location(located)


def approx_distinct_hosts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hosts per UTC day."""
    return W.approx_distinct_hosts_by_day(_log(spark, base_dir))


def approx_response_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate response-size percentiles 50, 90, 99 and 99.9."""
    return W.approx_size_quantiles(_requests(spark, base_dir))


def hits_per_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits and distinct URLs per requested file name."""
    return W.hits_per_file_name(_requests(spark, base_dir))


def weblog_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's visits, separated by more than 30 minutes of silence, with their length and traffic."""
    return W.sessions(_log(spark, base_dir))


def weblog_click_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every URL, what visitors request next and how often they leave there."""
    return W.click_steps(_requests(spark, base_dir), run_dir(spark, "weblog_click_paths"))


def weblog_sizes_sorted_file_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text files of all hosts and sizes in one total order; returns their lines, numbered as they are read."""
    out = run_dir(spark, "weblog_sizes_sorted_file_order")
    W.write_sizes_in_order(_log(spark, base_dir), f"{out}/sizes")
    lines = read_numbered_lines(spark, f"{out}/sizes", f"{out}/staging")
    numbered = number_in_order(lines, [F.col("file_name"), F.col("byte_offset")])
    parts = F.split("line", "\t")
    return numbered.select("pos", parts[0].alias("host"), parts[1].try_cast("bigint").alias("bytes"))


LINE_BYTES_SCRIPT = os.path.join(os.path.dirname(os.path.dirname(__file__)), "scripts", "log_line_bytes.py")


def script_totals(lines: DataFrame, command: list[str]) -> DataFrame:
    """Run ``command`` over each partition's lines and sum its ``key<TAB>value`` output per key.

    The command reads lines on standard input; a non-zero exit fails the job.
    """
    spark = lines.sparkSession
    ship_package(spark)
    emitted = lines.select("line").rdd.map(lambda r: r[0]).pipe(shlex.join(command), checkCode=True)
    pairs = emitted.map(lambda s: tuple(s.split("\t", 1)))
    df = spark.createDataFrame(pairs, "key string, value string")
    return df.groupBy(F.col("key").alias("host")).agg(
        F.sum(F.col("value").try_cast("bigint")).cast("bigint").alias("bytes")
    )


def weblog_script_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes per host as emitted by the line script run over every partition.

    The command carries the script's text, so executors need no copy of the file.
    """
    with open(LINE_BYTES_SCRIPT, encoding="utf-8") as script:
        return script_totals(_lines(spark, base_dir), [spark.sparkContext.pythonExec, "-c", script.read()])


# --- DuckDB statements of the same results ------------------------------------------------

_NS = "[^ \\t\\n\\x0B\\f\\r]"

GRAMMAR_A_SQL_PATTERN = (
    "(?s)^(" + _NS + "+) (" + _NS + "+) (" + _NS + "+) "
    "\\[([A-Za-z0-9_:/]+[ \\t\\n\\x0B\\f\\r][+-][0-9]{4})\\] "
    '"(.+)" ([0-9]{3}) ([0-9]+)$'
)
GRAMMAR_B_SQL_PATTERN = (
    "(?s)^(" + _NS + "+) - - \\[(.*)\\] "
    '"(' + _NS + "+) (/" + _NS + "*) HTTP/" + _NS + '+" '
    "(" + _NS + "+) ([0-9]+)$"
)

ACCESS_LOG_SQL = f"""
SELECT file_name, byte_offset,
       regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 1) AS host,
       regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 2) AS ident,
       regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 3) AS "user",
       regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 4) AS ts_raw,
       try_strptime(regexp_replace(regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 4), '[\\t\\n\\x0B\\f\\r]', ' '),
                    '%d/%b/%Y:%H:%M:%S %z') AS ts,
       regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 5) AS request,
       TRY_CAST(regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 6) AS INTEGER) AS status,
       TRY_CAST(regexp_extract(line, '{GRAMMAR_A_SQL_PATTERN}', 7) AS BIGINT) AS bytes
FROM weblog_lines
WHERE regexp_full_match(line, '{GRAMMAR_A_SQL_PATTERN}')
"""

HTTP_REQUESTS_SQL = f"""
SELECT file_name, byte_offset,
       regexp_extract(line, '{GRAMMAR_B_SQL_PATTERN}', 1) AS host,
       regexp_extract(line, '{GRAMMAR_B_SQL_PATTERN}', 3) AS method,
       regexp_extract(line, '{GRAMMAR_B_SQL_PATTERN}', 4) AS url,
       regexp_extract(line, '{GRAMMAR_B_SQL_PATTERN}', 5) AS status,
       TRY_CAST(regexp_extract(line, '{GRAMMAR_B_SQL_PATTERN}', 6) AS BIGINT) AS bytes,
       try_strptime(regexp_replace(regexp_extract(line, '{GRAMMAR_B_SQL_PATTERN}', 2), '^[ \\t]+|[ \\t]+$', '', 'g'),
                    '%d/%b/%Y:%H:%M:%S %z') AS ts
FROM weblog_lines
WHERE regexp_full_match(line, '{GRAMMAR_B_SQL_PATTERN}')
"""

WEBLOG_INGEST_SQL = ACCESS_LOG_SQL

URL_HIT_COUNTS_SQL = f"SELECT url, count(*) AS hits FROM ({HTTP_REQUESTS_SQL}) GROUP BY url"

URL_FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT url, hits, row_number() OVER (ORDER BY hits, url COLLATE "C") AS pos
FROM ({URL_HIT_COUNTS_SQL})
"""

HITS_BY_HOUR_SQL = f"""
SELECT CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, count(*) AS hits
FROM ({HTTP_REQUESTS_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""

HITS_BY_SIZE_SQL = f"""
SELECT CAST(floor(bytes / 1024) AS BIGINT) AS bucket, count(*) AS hits
FROM ({HTTP_REQUESTS_SQL}) GROUP BY 1
"""

RESPONSE_SIZE_STATS_SQL = f"""
SELECT CAST(floor(sum(bytes) / count(*)) AS BIGINT) AS mean_bytes,
       CAST(max(bytes) AS BIGINT) AS max_bytes, CAST(min(bytes) AS BIGINT) AS min_bytes
FROM ({HTTP_REQUESTS_SQL}) HAVING count(*) > 0
"""

BYTES_PER_HOST_SQL = f"SELECT host, CAST(sum(bytes) AS BIGINT) AS bytes FROM ({ACCESS_LOG_SQL}) GROUP BY host"

HOST_ACTIVITY_SQL = f"""
WITH log AS ({ACCESS_LOG_SQL})
SELECT host, request, count(*) AS n,
       CAST(sum(sum(bytes)) OVER (PARTITION BY host) AS BIGINT) AS host_bytes
FROM log GROUP BY host, request
"""

RECORD_COUNTS_SQL = f"""
SELECT count(*) AS processed,
       count(*) FILTER (WHERE NOT regexp_full_match(line, '{GRAMMAR_A_SQL_PATTERN}')) AS bad,
       count(*) FILTER (WHERE regexp_full_match(line, '{GRAMMAR_A_SQL_PATTERN}')) AS good
FROM weblog_lines
"""

SIZES_SORTED_PER_HOST_SQL = f"""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY bytes) AS pos, bytes
FROM ({ACCESS_LOG_SQL})
"""

_IP_NUMBER_SQL = """
CASE WHEN regexp_full_match(host, '([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})')
      AND CAST(split_part(host, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(host, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(host, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(host, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part(host, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(host, '.', 2) AS BIGINT) * 65536
        + CAST(split_part(host, '.', 3) AS BIGINT) * 256 + CAST(split_part(host, '.', 4) AS BIGINT)
END
"""

WEBLOG_IP_LOCATION_SQL = f"""
WITH log AS (SELECT *, {_IP_NUMBER_SQL} AS ip FROM ({ACCESS_LOG_SQL}))
SELECT log.file_name, log.byte_offset, log.host, b.country_code, b.city
FROM log LEFT JOIN ip_blocks b ON log.ip BETWEEN b.start_ip AND b.end_ip
"""

BYTES_PER_LOCATION_SQL = f"""
WITH log AS (SELECT *, {_IP_NUMBER_SQL} AS ip FROM ({ACCESS_LOG_SQL}))
SELECT b.country_code, count(*) AS requests, CAST(sum(log.bytes) AS BIGINT) AS bytes,
       count(DISTINCT log.host) AS hosts
FROM log LEFT JOIN ip_blocks b ON log.ip BETWEEN b.start_ip AND b.end_ip
GROUP BY b.country_code
"""

HITS_PER_FILE_NAME_SQL = f"""
WITH r AS (SELECT regexp_extract(regexp_extract(url, '[^/]*$', 0), '^[^?#]*', 0) AS file_name, url
           FROM ({HTTP_REQUESTS_SQL}))
SELECT file_name, count(*) AS hits, count(DISTINCT url) AS n_urls FROM r GROUP BY file_name
"""

SESSIONS_SQL = f"""
WITH log AS (SELECT * FROM ({ACCESS_LOG_SQL}) WHERE ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTE, true) AS is_new FROM log),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY host ORDER BY ts) AS session_no FROM marked)
SELECT host, CAST(session_no AS BIGINT) AS session_no, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY host, session_no
"""

CLICK_PATHS_SQL = f"""
WITH r AS (SELECT * FROM ({HTTP_REQUESTS_SQL}) WHERE ts IS NOT NULL),
n AS (SELECT url, ts, lead(ts) OVER w AS next_ts, lead(url) OVER w AS following FROM r
      WINDOW w AS (PARTITION BY host ORDER BY ts, file_name, byte_offset)),
s AS (SELECT url, CASE WHEN next_ts - ts <= INTERVAL 30 MINUTE THEN following ELSE '' END AS next_url FROM n)
SELECT url, next_url, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM s GROUP BY url, next_url
"""

SIZES_SORTED_FILE_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY host, bytes NULLS LAST) AS pos, host, bytes FROM ({ACCESS_LOG_SQL})
"""

_GRAMMAR_A_PREFIX_SQL_PATTERN = (
    "(?s)^(" + _NS + "+) (" + _NS + "+) (" + _NS + "+) "
    "\\[([A-Za-z0-9_:/]+[ \\t\\n\\x0B\\f\\r][+-][0-9]{4})\\] "
    '"(.+?)" ([0-9]{3}) ([0-9]+)'
)

SCRIPT_TOTALS_SQL = f"""
SELECT regexp_extract(line, '{_GRAMMAR_A_PREFIX_SQL_PATTERN}', 1) AS host,
       CAST(sum(CAST(regexp_extract(line, '{_GRAMMAR_A_PREFIX_SQL_PATTERN}', 7) AS BIGINT)) AS BIGINT) AS bytes
FROM weblog_lines WHERE regexp_matches(line, '{_GRAMMAR_A_PREFIX_SQL_PATTERN}')
GROUP BY 1
"""


LINE_SCHEMA = "file_name string, byte_offset bigint, line string"


def weblog_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """weblog_ingest run as a stream over the line files, drained once; returns the typed table."""
    from lodestone.io import read_table_stream
    from lodestone.streaming.weblogs import read_ingested, run_ingest_stream

    out = run_dir(spark, "weblog_ingest_stream")
    lines = read_table_stream(spark, base_dir, "weblog_lines", LINE_SCHEMA)
    run_ingest_stream(lines, f"{out}/tables", f"{out}/checkpoint")
    return read_ingested(spark, f"{out}/tables")[0]


def hourly_hits_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour-of-day histogram maintained by a stream over the line files."""
    from lodestone.io import read_table_stream
    from lodestone.streaming.weblogs import read_hourly_hits, run_hourly_hits_stream

    out = run_dir(spark, "hourly_hits_stream")
    lines = read_table_stream(spark, base_dir, "weblog_lines", LINE_SCHEMA)
    run_hourly_hits_stream(lines, f"{out}/histogram", f"{out}/checkpoint")
    return read_hourly_hits(spark, f"{out}/histogram")


def incremental_load(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Add the lines that ``root``/records and ``root``/quarantine do not hold yet.

    A line is known by its file and byte offset. ``root``/files records, for every
    file of a run, how many lines it had, the highest offset and a checksum of all
    offsets. Files that are as recorded are skipped; only of new ones and of those
    that have grown are lines compared with the stored ones. The record is written
    last, so a run after an interruption adds what is missing.
    """
    key = ["file_name", "byte_offset"]
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("byte_offset").alias("last_offset"),
        F.bit_xor(F.xxhash64("byte_offset")).alias("offsets"),
    )
    if path_exists(spark, f"{root}/files"):
        files = files.join(spark.read.parquet(f"{root}/files"), files.columns, "left_anti")
        files = materialize(files, f"{root}/changed/{uuid.uuid4().hex}")
        lines = lines.join(files.select("file_name"), "file_name", "left_semi")
    for rows, name in zip(split_access_log(lines), ("records", "quarantine")):
        if path_exists(spark, f"{root}/{name}"):
            stored = spark.read.schema(rows.schema).parquet(f"{root}/{name}").select(*key)
            rows = rows.join(stored, key, "left_anti")
        rows.write.mode("append").parquet(f"{root}/{name}")
    files.write.mode("append").parquet(f"{root}/files")
    return read_loaded(spark, root)


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The typed table of an incremental load folder."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(f"{root}/records")


def weblog_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all log files into a fresh incremental table and return it."""
    return incremental_load(spark, _lines(spark, base_dir), run_dir(spark, "weblog_incremental_load"))


HOURLY_HITS_STREAM_SQL = HITS_BY_HOUR_SQL
WEBLOG_INGEST_STREAM_SQL = ACCESS_LOG_SQL
WEBLOG_INCREMENTAL_LOAD_SQL = ACCESS_LOG_SQL
