"""Raw log files: every line once, with its place, however the files are cut. All contents are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from lodestone.plans import weblogs


def _expected(data: bytes) -> list[tuple[int, bytes]]:
    found, start = [], 0
    for end in re.finditer(rb"\r\n|\r|\n", data):
        found.append((start, data[start : end.start()]))
        start = end.end()
    return found + ([(start, data[start:])] if start < len(data) else [])


@pytest.fixture
def small_ranges(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "400")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_folder_ingest_keeps_rejected_lines_apart(spark, tmp_path):
    good = 'example.org - - [01/Mar/2026:10:00:00 +0100] "GET / HTTP/1.1" 200 5'
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(f"{good}\n\nbad\n{good}", newline="")
    found = weblogs.weblog_folder_ingest(spark, str(tmp_path / "logs")).collect()
    assert [(r["file_name"], r["byte_offset"], r["host"], r["bytes"]) for r in sorted(found, key=lambda r: r["byte_offset"])] == [
        ("a.log", 0, "example.org", 5),
        ("a.log", len(good) + 6, "example.org", 5),
    ]


def test_loaded_files_are_recorded_and_skipped(spark, tmp_path):
    line = 'example.org - - [01/Mar/2026:10:00:00 +0100] "GET / HTTP/1.1" 200 5'
    rows = lambda *places: spark.createDataFrame([(name, offset, line) for name, offset in places], weblogs.LINE_SCHEMA)
    root = str(tmp_path / "table")
    weblogs.incremental_load(spark, rows(("a", 0), ("a", 99), ("b", 0)), root)
    # As many lines of "a" up to the same offset, one of them new; "b" is as before.
    table = weblogs.incremental_load(spark, rows(("a", 50), ("a", 99), ("b", 0)), root)
    assert sorted((r["file_name"], r["byte_offset"]) for r in table.collect()) == [("a", 0), ("a", 50), ("a", 99), ("b", 0)]
    record = spark.read.parquet(f"{root}/files").collect()
    assert sorted((r["file_name"], r["lines"], r["last_offset"]) for r in record) == [("a", 2, 99), ("a", 2, 99), ("b", 1, 0)]
