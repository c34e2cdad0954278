"""Values that the provided tables do not contain. All rows here are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from lodestone.functions.time import wall_clock
from lodestone.operators import weblogs as W
from lodestone.plans import weblogs
from lodestone.sources.weblog import parse_access_log

LINE = '10.0.0.1 - - [08/Mar/2026:02:30:00 +0000] "GET /a b"c HTTP/1.1" 200 {}'


def _lines(spark, *texts, name="0012", start=0):
    rows = [(name, start + i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string")


def test_request_keeps_quotes_and_spaces(spark):
    row = parse_access_log(_lines(spark, LINE.format(5))).first()
    assert (row["request"], row["ts_raw"], row["status"], row["bytes"]) == ('GET /a b"c HTTP/1.1', "08/Mar/2026:02:30:00 +0000", 200, 5)


def test_sizes_too_large_for_a_long_keep_their_line(spark):
    log = parse_access_log(_lines(spark, LINE.format(5), LINE.format("9" * 20), LINE.format(7)))
    assert sorted(r["pos"] for r in W.sizes_sorted_per_host(log).collect()) == [1, 2, 3]


def test_mean_of_sums_above_double_precision(spark):
    log = parse_access_log(_lines(spark, LINE.format(2**53 + 1)))
    assert W.response_size_stats(log).first()["mean_bytes"] == 2**53 + 1


def test_wall_clock_on_a_clock_change_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = datetime.datetime(2020, 3, 8, 2, 30, tzinfo=datetime.timezone.utc).timestamp()
        hours = spark.range(1).select(F.hour(wall_clock(F.timestamp_seconds(F.lit(int(at))), "UTC")))
        assert hours.first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_incremental_load_takes_new_lines_of_a_known_file(spark, tmp_path):
    root = str(tmp_path / "load")
    first = _lines(spark, LINE.format(1), "broken", LINE.format(2))
    grown = first.union(_lines(spark, LINE.format(3), "broken", LINE.format(4), start=3))
    assert weblogs.incremental_load(spark, first, root).count() == 2
    for _ in range(2):
        table = weblogs.incremental_load(spark, grown, root)
        assert sorted(r["bytes"] for r in table.collect()) == [1, 2, 3, 4]
        assert {r["file_name"] for r in table.collect()} == {"0012"}
        assert spark.read.parquet(f"{root}/quarantine").count() == 2
