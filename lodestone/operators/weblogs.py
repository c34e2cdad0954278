"""Web-traffic analyses over parsed access logs.

Inputs are the outputs of :mod:`lodestone.sources.weblog`: request records
(grammar A: ``host, request, ts, bytes, ...``) or HTTP requests (grammar B:
``host, method, url, ts, bytes, ...``). Aggregates rely on Spark's partial
aggregation, so a host or URL holding a large share of the traffic is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.net import ipv4_number
from lodestone.functions.text import url_file_name_any
from lodestone.functions.time import wall_clock
from lodestone.io import materialize
from lodestone.operators.ordering import number_in_order


def bytes_per_host(log: DataFrame) -> DataFrame:
    """(host, bytes): 64-bit sum of response sizes per exact host text."""
    return log.groupBy("host").agg(F.sum("bytes").cast("bigint").alias("bytes"))


def host_activity(log: DataFrame, folder: str) -> DataFrame:
    """(host, request, n, host_bytes): each host's requests with counts.

    Flat rather than one list per host, because a busy host's request list
    has no size bound. ``host_bytes`` repeats the host's byte total. ``folder``
    is a new folder for the counts and totals: joined as stored tables, adaptive
    execution can split a busy host, which it can't below an aggregate.
    """
    per_request = log.groupBy("host", "request").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("_b"))
    per_request = materialize(per_request, f"{folder}/requests")
    totals = per_request.groupBy("host").agg(F.sum("_b").cast("bigint").alias("host_bytes"))
    totals = materialize(totals, f"{folder}/totals")
    return per_request.drop("_b").join(totals, "host")


def response_size_stats(requests: DataFrame) -> DataFrame:
    """One row (mean_bytes, max_bytes, min_bytes); no row on empty input.

    The mean is the 64-bit total divided by the count, rounded down.
    """
    agg = requests.agg(
        F.sum("bytes").alias("_total"),
        F.count(F.lit(1)).alias("_n"),
        F.max("bytes").alias("max_bytes"),
        F.min("bytes").alias("min_bytes"),
    )
    return agg.filter(F.col("_n") > 0).select(
        F.expr("_total div _n").alias("mean_bytes"),
        F.col("max_bytes").cast("bigint"),
        F.col("min_bytes").cast("bigint"),
    )


def hits_per_url(requests: DataFrame) -> DataFrame:
    """(url, hits) over every method and status."""
    return requests.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def url_frequency_distribution(hits: DataFrame) -> DataFrame:
    """(url, hits, pos): every URL by ascending hits, ties by URL; pos from 1."""
    return number_in_order(hits, [F.col("hits"), F.col("url")]).select("url", "hits", "pos")


def hits_by_hour(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """(hour, hits): hour of day in ``tz``; unparsed times and empty hours absent."""
    hour = F.hour(wall_clock(F.col("ts"), tz))
    return (
        requests.filter(F.col("ts").isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def hits_by_size(requests: DataFrame, width: int = 1024) -> DataFrame:
    """(bucket, hits): response size divided by ``width``, rounded down."""
    bucket = F.expr(f"bytes div {int(width)}")
    return requests.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("hits"))


def hits_per_file_name(requests: DataFrame) -> DataFrame:
    """(file_name, hits, n_urls): hits per last path segment of the URL."""
    per_url = requests.groupBy("url").agg(F.count(F.lit(1)).alias("_hits"))
    return per_url.groupBy(url_file_name_any(F.col("url")).alias("file_name")).agg(
        F.sum("_hits").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("n_urls")
    )


def sizes_sorted_per_host(log: DataFrame, salts: int = 1024) -> DataFrame:
    """(host, pos, bytes): every line of a host numbered in ascending size.

    Lines of equal size are interchangeable, so positions are computed from
    counts: first per (host, size, salt), where the salt spreads a hot host's
    lines over many tasks, then running totals over the distinct sizes of each
    host and over the salts of each size. Rows are regenerated from the counts
    in parallel. No task ever holds all the lines of one host, and each
    regenerated chunk holds about 1/``salts`` of one (host, size) group.
    """
    salt = F.pmod(F.xxhash64("file_name", "byte_offset"), F.lit(salts)).alias("_salt")
    chunks = log.groupBy("host", "bytes", salt).agg(F.count(F.lit(1)).alias("_n"))
    sizes = chunks.groupBy("host", "bytes").agg(F.sum("_n").alias("_size_n"))
    by_size = Window.partitionBy("host").orderBy("bytes").rowsBetween(Window.unboundedPreceding, -1)
    size_start = sizes.select(
        F.col("host").alias("_host"),
        F.col("bytes").alias("_bytes"),
        F.coalesce(F.sum("_size_n").over(by_size), F.lit(0)).alias("_size_start"),
    )
    by_salt = Window.partitionBy("host", "bytes").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    chunk_start = chunks.withColumn("_chunk_start", F.coalesce(F.sum("_n").over(by_salt), F.lit(0)))
    # A size too large for a long is null; its lines count as well.
    same_size = (F.col("host") == F.col("_host")) & F.col("bytes").eqNullSafe(F.col("_bytes"))
    starts = chunk_start.join(size_start, same_size).withColumn(
        "_start", F.col("_size_start") + F.col("_chunk_start")
    )
    return (
        starts.repartition("host", "bytes", "_salt")
        .select(
            "host",
            F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_n"))).alias("pos"),
            "bytes",
        )
        .select("host", F.col("pos").cast("bigint"), "bytes")
    )


def locate_hosts(log: DataFrame, blocks: DataFrame) -> DataFrame:
    """``log`` plus country_code and city from non-overlapping IPv4 ranges.

    ``blocks`` has start_ip, end_ip (inclusive), country_code, city. Ranges
    are keyed by each /16 block they cover, so the lookup is an equi-join on
    the address's first two octets plus a range test. Host names and unmatched
    addresses get nulls.
    """
    keyed = log.withColumn("_ip", ipv4_number(F.col("host")))
    ranges = blocks.select(
        F.explode(F.sequence(F.shiftright("start_ip", 16), F.shiftright("end_ip", 16))).alias("_block"),
        F.col("start_ip").alias("_start"),
        F.col("end_ip").alias("_end"),
        "country_code",
        "city",
    )
    keyed = keyed.withColumn("_block", F.shiftright("_ip", 16))
    cond = (
        (keyed["_block"] == ranges["_block"])
        & (keyed["_ip"] >= ranges["_start"])
        & (keyed["_ip"] <= ranges["_end"])
    )
    return keyed.join(ranges, cond, "left").drop("_ip", "_block", "_start", "_end")


def bytes_per_location(located: DataFrame) -> DataFrame:
    """(country_code, requests, bytes, hosts); null country for unlocated lines."""
    per_host = located.groupBy("country_code", "host").agg(
        F.count(F.lit(1)).alias("_r"), F.sum("bytes").alias("_b")
    )
    return per_host.groupBy("country_code").agg(
        F.sum("_r").cast("bigint").alias("requests"),
        F.sum("_b").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("hosts"),
    )


def approx_distinct_hosts_by_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, hosts): HyperLogLog++ estimate of distinct hosts per UTC day."""
    day = F.to_date(wall_clock(F.col("ts"), "UTC"))
    return (
        log.filter(F.col("ts").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts"))
    )


def approx_size_quantiles(
    requests: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """(q, bytes): approximate percentiles of response size, rank error <= 1/accuracy."""
    values = requests.agg(
        F.percentile_approx("bytes", list(quantiles), accuracy).alias("_v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("bytes")))).select(
        F.col("q").cast("double"), F.col("bytes").cast("bigint")
    ).filter(F.col("bytes").isNotNull())


def record_counts(lines: DataFrame, is_bad) -> DataFrame:
    """One row (processed, bad, good) counted by aggregation, exact under retries."""
    agg = lines.agg(F.count(F.lit(1)).alias("processed"), F.count_if(is_bad).alias("bad"))
    return agg.select(
        F.col("processed").cast("bigint"),
        F.col("bad").cast("bigint"),
        (F.col("processed") - F.col("bad")).cast("bigint").alias("good"),
    )


def host_prefix_shards(totals: DataFrame, n: int) -> DataFrame:
    """``totals`` plus prefix (host text before its first '.') and shard in [0, n).

    The shard is a fixed hash of the prefix, so it is the same in every run.
    """
    prefix = F.substring_index(F.col("host"), ".", 1)
    return totals.withColumn("prefix", prefix).withColumn(
        "shard", F.pmod(F.xxhash64(F.col("prefix")), F.lit(n)).cast("int")
    )


def sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(host, session_no, started, ended, requests, bytes): visits separated by more than ``gap_seconds`` of silence.

    ``session_no`` counts a host's visits from 1 by time. Lines without a time
    are left out. Lines of one host and moment are first added up, and visits are
    found within each day before those that go on over midnight are joined, so
    no task sorts all lines of a busy host.
    """
    gap = F.expr(f"interval {int(gap_seconds)} seconds")
    totals = lambda *columns: [F.sum(c).cast("bigint").alias(c) for c in columns]

    def numbered(rows: DataFrame, by: list[str], started: str, ended: str) -> DataFrame:
        before = F.max(ended).over(Window.partitionBy(*by).orderBy(started).rowsBetween(Window.unboundedPreceding, -1))
        is_new = F.when(before.isNull() | (F.col(started) > before + gap), 1).otherwise(0)
        marked = rows.withColumn("_new", is_new)
        return marked.withColumn("session_no", F.sum("_new").over(Window.partitionBy(*by).orderBy(started))).drop("_new")

    moments = log.where("ts is not null").groupBy("host", "ts").agg(F.count(F.lit(1)).alias("requests"), *totals("bytes"))
    moments = moments.withColumn("_day", F.floor(F.unix_seconds("ts") / 86400))
    in_day = numbered(moments, ["host", "_day"], "ts", "ts").groupBy("host", "_day", "session_no")
    visits = in_day.agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), *totals("requests", "bytes"))
    joined = numbered(visits.drop("session_no"), ["host"], "started", "ended").groupBy("host", "session_no")
    return joined.agg(F.min("started").alias("started"), F.max("ended").alias("ended"), *totals("requests", "bytes"))


def click_steps(requests: DataFrame, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """(url, next_url, steps, share): what is requested next within a visit; '' where the visit ends.

    A host's requests are in order of time, file and offset; a visit ends before
    more than ``gap_seconds`` of silence. Requests without a time are left out.
    ``share`` is the part of all steps from ``url``. Next requests are found within
    each hour of a host; only one row for each such hour is compared with the
    host's next hour, so a busy host is spread over tasks. ``folder`` is a new
    folder for the counted steps.
    """
    dated = requests.where("ts is not null").select("host", "ts", "file_name", "byte_offset", "url")
    in_hour = Window.partitionBy("host", "_hour").orderBy("ts", "file_name", "byte_offset")
    request = F.struct("ts", "url")
    placed = dated.withColumn("_hour", F.floor(F.unix_seconds("ts") / 3600)).select(
        "host", "_hour", "ts", "url", F.lead(request).over(in_hour).alias("_next"), F.first(request).over(in_hour).alias("_first")
    )
    # The last request of an hour goes on to the first one of the host's next hour.
    following = F.lead("_first").over(Window.partitionBy("host").orderBy("_hour"))
    inside = placed.where("_next is not null").select("ts", "url", "_next")
    last = placed.where("_next is null").select("ts", "url", following.alias("_next"))
    goes_on = F.col("_next.ts") <= F.col("ts") + F.expr(f"interval {int(gap_seconds)} seconds")
    next_url = F.when(goes_on, F.col("_next.url")).otherwise("").alias("next_url")
    steps = inside.unionByName(last).groupBy("url", next_url).agg(F.count(F.lit(1)).alias("steps"))
    steps = materialize(steps, f"{folder}/steps")
    totals = steps.groupBy("url").agg(F.sum("steps").alias("_all"))
    return steps.join(totals, "url").select("url", "next_url", "steps", (F.col("steps") / F.col("_all")).alias("share"))


def write_sizes_in_order(log: DataFrame, folder: str) -> None:
    """Write ``host<TAB>bytes`` text files that are in order of host, then size, when read by name.

    A size that is null is empty text, last within its host. Rows are cut into
    ranges by their place in the log too, so equal lines of a busy host are shared
    out among files.
    """
    order = [F.col("host"), F.col("bytes").asc_nulls_last(), F.col("file_name"), F.col("byte_offset")]
    line = F.concat("host", F.lit("\t"), F.coalesce(F.col("bytes").cast("string"), F.lit("")))
    ordered = log.select("host", "bytes", "file_name", "byte_offset").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select(line.alias("value")).write.mode("errorifexists").text(folder)
