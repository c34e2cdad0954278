"""Access-log parsing.

Two grammars are in use:

- **Grammar A** (request records): ``host ident user [time] "request" status
  size`` over the whole line, single spaces between fields, a time of
  letters, digits, ``_``, ``:`` or ``/`` followed by one white-space character
  and a signed four-digit offset, a three-digit status and an all-digit size.
- **Grammar B** (HTTP requests): identity and user both ``-``; the request
  is a method, a path starting with ``/`` and ``HTTP/`` with a version; the
  time and status are free text.

Both work on any DataFrame with a ``line`` column and keep every other
column, so they apply equally to text files read by :func:`read_lines` and to
line tables. Everything is regular-expression matching inside Spark; the
patterns are compiled once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java's white-space class, spelled out so the same pattern means the same
# thing in other regular-expression engines.
_NS = "[^ \\t\\n\\x0B\\f\\r]"

GRAMMAR_A = (
    "(?s)^(" + _NS + "+) (" + _NS + "+) (" + _NS + "+) "
    "\\[([A-Za-z0-9_:/]+[ \\t\\n\\x0B\\f\\r][+-][0-9]{4})\\] "
    '"(.+)" ([0-9]{3}) ([0-9]+)\\z'
)

GRAMMAR_B = (
    "(?s)^(" + _NS + "+) - - \\[(.*)\\] "
    '"(' + _NS + "+) (/" + _NS + "*) HTTP/" + _NS + '+" '
    "(" + _NS + "+) ([0-9]+)\\z"
)

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("ident", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts_raw", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
    ]
)

HTTP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def parse_log_time(text: Column) -> Column:
    """Instant of ``dd/Mon/yyyy:HH:mm:ss +zzzz`` (24-hour), null if invalid."""
    normalised = F.regexp_replace(text, "[\\t\\n\\x0B\\f\\r]", " ")
    return F.try_to_timestamp(normalised, F.lit(LOG_TIME_FORMAT))


def is_access_log_line(line: Column) -> Column:
    """True when ``line`` matches grammar A."""
    return F.coalesce(line.rlike(GRAMMAR_A), F.lit(False))


def access_log_fields(line: Column) -> list[Column]:
    """The typed grammar-A fields of ``line`` (meaningful only for matches)."""

    # One rewrite instead of a match per field: only the last part, time and
    # request around the first quote, may hold white space.
    parts = F.split(F.regexp_replace(line, GRAMMAR_A, '$1 $2 $3 $6 $7 $4"$5'), " ", 6)
    ts_raw = F.substring_index(F.get(parts, F.lit(5)), '"', 1)
    request = F.substr(F.get(parts, F.lit(5)), F.length(ts_raw) + 2)
    return [
        F.get(parts, F.lit(0)).alias("host"),
        F.get(parts, F.lit(1)).alias("ident"),
        F.get(parts, F.lit(2)).alias("user"),
        ts_raw.alias("ts_raw"),
        parse_log_time(ts_raw).alias("ts"),
        request.alias("request"),
        F.get(parts, F.lit(3)).try_cast("int").alias("status"),
        F.get(parts, F.lit(4)).try_cast("bigint").alias("bytes"),
    ]


def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "byte_offset")) -> DataFrame:
    """Accepted grammar-A lines as typed request records.

    ``keep`` names input columns carried through in front of the parsed ones.
    Rejected lines are dropped; see :func:`split_access_log` for both sides.
    """
    accepted = lines.filter(is_access_log_line(F.col("line")))
    return accepted.select(*[F.col(c) for c in keep], *access_log_fields(F.col("line")))


def split_access_log(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "byte_offset")):
    """(accepted records, rejected lines) of grammar A.

    Rejected rows keep ``keep`` and the unchanged ``line``. Accepted plus
    rejected equals the input. A ``_accepted`` column already present (for
    example on persisted input) is used instead of matching again.
    """
    flagged = lines if "_accepted" in lines.columns else lines.withColumn("_accepted", is_access_log_line(F.col("line")))
    accepted = flagged.filter("_accepted").select(*[F.col(c) for c in keep], *access_log_fields(F.col("line")))
    rejected = flagged.filter(~F.col("_accepted")).select(*[F.col(c) for c in keep], "line")
    return accepted, rejected


def parse_http_requests(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "byte_offset")) -> DataFrame:
    """Accepted grammar-B lines as HTTP requests; other lines are dropped."""
    line = F.col("line")

    def g(i: int) -> Column:
        return F.regexp_extract(line, GRAMMAR_B, i)

    accepted = lines.filter(F.coalesce(line.rlike(GRAMMAR_B), F.lit(False)))
    return accepted.select(
        *[F.col(c) for c in keep],
        g(1).alias("host"),
        g(3).alias("method"),
        g(4).alias("url"),
        g(5).alias("status"),
        g(6).try_cast("bigint").alias("bytes"),
        F.try_to_timestamp(F.regexp_replace(g(2), "^[ \\t]+|[ \\t]+$", ""), F.lit(LOG_TIME_FORMAT)).alias("ts"),
    )
