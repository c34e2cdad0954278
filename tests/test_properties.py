"""Laws that row comparisons cannot see: layout, order, approximations and reruns."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestone.io import materialize, read_table
from lodestone.operators import retail as R
from lodestone.operators import weblogs as W
from lodestone.operators.similarity import similar_sets
from lodestone.plans import  weblogs
from lodestone.sources.weblog import parse_access_log, parse_http_requests


def _parquet_files(path):
    found = []
    for root, _, files in os.walk(path):
        found += [os.path.join(root, f) for f in files if f.endswith(".parquet")]
    return sorted(found)


def test_frequency_distribution_files_in_order(spark, base_dir, tmp_path):
    ordered = W.url_frequency_distribution(W.hits_per_url(parse_http_requests(read_table(spark, base_dir, "weblog_lines"))))
    out = str(tmp_path / "freq")
    ordered.write.parquet(out)
    import pyarrow.parquet as pq

    pos = []
    for f in _parquet_files(out):
        pos += pq.read_table(f).column("pos").to_pylist()
    assert pos == list(range(1, len(pos) + 1))
    rows = sorted(ordered.collect(), key=lambda r: r["pos"])
    assert all((a["hits"], a["url"]) < (b["hits"], b["url"]) for a, b in zip(rows, rows[1:]))


def test_host_prefix_shards(spark, base_dir):
    rows = weblogs.weblog_host_prefix_shards(spark, base_dir, 8).collect()
    by_prefix = {}
    for r in rows:
        assert 0 <= r["shard"] < 8
        by_prefix.setdefault(r["prefix"], set()).add(r["shard"])
        assert r["prefix"] == r["host"].split(".", 1)[0]
    assert all(len(s) == 1 for s in by_prefix.values())


def test_sizes_sorted_law(spark, base_dir):
    rows = weblogs.weblog_sizes_sorted_per_host(spark, base_dir).collect()
    by_host = {}
    for r in rows:
        by_host.setdefault(r["host"], []).append((r["pos"], r["bytes"]))
    log = parse_access_log(read_table(spark, base_dir, "weblog_lines"))
    n = {r["host"]: r["count"] for r in log.groupBy("host").count().collect()}
    for host, items in by_host.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, n[host] + 1))
        assert all(a[1] <= b[1] for a, b in zip(items, items[1:]))


def test_approx_distinct_hosts(spark, base_dir):
    est = {r["day"]: r["hosts"] for r in weblogs.approx_distinct_hosts_by_day(spark, base_dir).collect()}
    log = parse_access_log(read_table(spark, base_dir, "weblog_lines")).filter(F.col("ts").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in log.groupBy(F.to_date(F.col("ts")).alias("day")).agg(F.countDistinct("host").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles(spark, base_dir):
    got = {r["q"]: r["bytes"] for r in weblogs.approx_response_size_quantiles(spark, base_dir).collect()}
    sizes = sorted(r["bytes"] for r in parse_http_requests(read_table(spark, base_dir, "weblog_lines")).collect())
    n = len(sizes)
    prev = -1
    for q in (0.5, 0.9, 0.99, 0.999):
        v = got[q]
        assert v >= prev
        prev = v
        lo, hi = np.searchsorted(sizes, v, "left") + 1, np.searchsorted(sizes, v, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_similar_sets_recall(spark):
    rng = random.Random(7)
    base_sets = [set(rng.sample(range(1000), 30)) for _ in range(40)]
    sets = {}
    for i, s in enumerate(base_sets):
        sets[f"a{i:03d}"] = s
        twin = set(s)
        for x in rng.sample(sorted(twin), 4):
            twin.discard(x)
        twin |= set(rng.sample(range(1000, 2000), 3))
        sets[f"b{i:03d}"] = twin
    rows = [(k, str(m)) for k, v in sets.items() for m in v]
    pairs = spark.createDataFrame(rows, "key string, member string")
    got = {(r["a"], r["b"]): r["jaccard"] for r in similar_sets(pairs).collect()}
    keys = sorted(sets)
    truth = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            truth[(a, b)] = j
    high = [p for p, j in truth.items() if j >= 0.6]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
    assert all(truth[p] >= 0.3 and abs(truth[p] - j) < 1e-12 for p, j in got.items())


def test_medoid_of_fixture_cluster(spark):
    purchases = spark.createDataFrame(
        [("a", "i1", 5, 2), ("a", "i2", 5, 2), ("b", "i1", 5, 2), ("c", "i9", 1, 1)],
        "customer_id string, item_id string, rating int, n_items bigint",
    )
    members = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0)], "customer_id string, cluster_id int")
    med = R.cluster_medoids(R.customer_distances(purchases), members).first()
    # a-b share i1 with equal ratings: distance 4.0; a-c and b-c share nothing: 5.
    assert (med["medoid_id"], med["total_distance"], med["members"]) == ("a", 9.0, 3)


def test_incremental_load_reruns(spark, base_dir, tmp_path):
    lines = read_table(spark, base_dir, "weblog_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = lines.filter(F.col("file_name").isin(files[: len(files) // 2]))
    root = str(tmp_path / "inc")
    weblogs.incremental_load(spark, first, root)
    weblogs.incremental_load(spark, lines, root)
    table = weblogs.incremental_load(spark, lines, root)
    expected = parse_access_log(lines)
    assert table.count() == expected.count()
    assert table.select("file_name", "byte_offset").distinct().count() == table.count()


def _arriving_lines(spark, base_dir, tmp_path):
    """A base folder whose lines arrive in two parts; the last time, nothing is new."""
    lines = read_table(spark, base_dir, "weblog_lines")
    is_late = F.pmod(F.xxhash64("file_name", "byte_offset"), F.lit(3)) == 0
    base = str(tmp_path / "arriving")
    for part in [lines.where(~is_late), lines.where(is_late), None]:
        if part is not None:
            part.write.mode("append").parquet(f"{base}/weblog_lines.parquet")
        yield base


def test_ingest_stream_restart(spark, base_dir, tmp_path):
    from lodestone.io import read_table_stream
    from lodestone.streaming.weblogs import read_ingested, run_ingest_stream

    out, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    for base in _arriving_lines(spark, base_dir, tmp_path):
        run_ingest_stream(read_table_stream(spark, base, "weblog_lines", weblogs.LINE_SCHEMA), out, ckpt)
    records, quarantine = read_ingested(spark, out)
    total = read_table(spark, base_dir, "weblog_lines").count()
    assert records.count() + quarantine.count() == total
    assert records.count() == parse_access_log(read_table(spark, base_dir, "weblog_lines")).count()


def test_hourly_stream_restart(spark, base_dir, tmp_path):
    from lodestone.io import read_table_stream
    from lodestone.streaming.weblogs import read_hourly_hits, run_hourly_hits_stream

    out, ckpt = str(tmp_path / "h"), str(tmp_path / "c")
    assert read_hourly_hits(spark, out).count() == 0
    for base in _arriving_lines(spark, base_dir, tmp_path):
        run_hourly_hits_stream(read_table_stream(spark, base, "weblog_lines", weblogs.LINE_SCHEMA), out, ckpt)
    got = {r["hour"]: r["hits"] for r in read_hourly_hits(spark, out).collect()}
    want = {r["hour"]: r["hits"] for r in weblogs.hits_by_hour(spark, base_dir).collect()}
    assert got == want


def test_ingest_counts_add_up(spark, base_dir, tmp_path):
    lines = read_table(spark, base_dir, "weblog_lines")
    out = str(tmp_path / "ingest")
    records = weblogs.ingest_lines(spark, lines, out)
    counts = spark.read.parquet(f"{out}/counts").first()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert counts["accepted"] == records.count()
    assert counts["rejected"] == quarantine.count()
    assert counts["accepted"] + counts["rejected"] == lines.count()


def test_python_steps_get_long_texts_in_small_batches(spark, tmp_path):
    texts = spark.range(0, 300, 1, 1).select("id", F.repeat(F.lit("long text "), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": pa.array([batch.num_rows]), "n_bytes": pa.array([batch.nbytes])})

    @F.pandas_udf("long")
    def together(values):
        return values.str.len() * 0 + len(values)

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    found = materialize(texts.mapInArrow(sizes, "n_rows long, n_bytes long"), str(tmp_path / "sizes"))
    assert found.agg(F.sum("n_rows"), F.max("n_bytes") < 8_000_000).first() == (300, True)
    found = materialize(texts.select("id", together("text").alias("n")), str(tmp_path / "together"))
    assert found.agg(F.count("id"), F.max("n") < 80).first() == (300, True)
    assert spark.conf.get(setting) == before
