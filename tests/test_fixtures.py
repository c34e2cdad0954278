"""Small invented inputs with results worked out by hand."""

from __future__ import annotations

import math

import pytest
from lodestone.operators import retail as R
from lodestone.operators import weblogs as W
from lodestone.sources.products import parse_products
from lodestone.sources.weblog import parse_access_log, parse_http_requests

# Made-up access-log lines for the test.
LOG_LINES = [
    '10.0.0.1 - - [02/Mar/2020:12:30:00 +0000] "GET /a HTTP/1.0" 200 1023',
    '10.0.0.1 - - [02/Mar/2020:23:30:00 -0400] "GET /a?x=1 HTTP/1.0" 200 1024',
    'h.example.com - - [02/Mar/2020:00:05:00 +0000] "GET /a HTTP/1.0" 304 0',
    'h.example.com - - [02/Mar/2020:00:06:00 +0000] "GET /b HTTP/1.0" 404 -',
    '10.0.0.2 - kim [02/Mar/2020:01:00:00 +0000] "GET /a HTTP/1.0" 200 7',
    "junk",
]


@pytest.fixture(scope="module")
def log_lines(spark):
    return spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(LOG_LINES)], "file_name string, byte_offset bigint, line string"
    )


def test_grammars(log_lines):
    a = sorted(r["byte_offset"] for r in parse_access_log(log_lines).collect())
    b = sorted(r["byte_offset"] for r in parse_http_requests(log_lines).collect())
    assert a == [0, 1, 2, 4]
    assert b == [0, 1, 2]


def test_log_aggregates(log_lines):
    log = parse_access_log(log_lines)
    req = parse_http_requests(log_lines)
    assert {r["host"]: r["bytes"] for r in W.bytes_per_host(log).collect()} == {
        "10.0.0.1": 2047,
        "h.example.com": 0,
        "10.0.0.2": 7,
    }
    assert tuple(W.response_size_stats(req).first()) == (682, 1024, 0)
    assert {r["hour"]: r["hits"] for r in W.hits_by_hour(req).collect()} == {12: 1, 3: 1, 0: 1}
    assert {r["bucket"]: r["hits"] for r in W.hits_by_size(req).collect()} == {0: 2, 1: 1}


def test_large_sizes_sum_in_64_bits(spark):
    # Made-up downloads of several gigabytes.
    lines = spark.createDataFrame(
        [("f", i, f'h - - [02/Mar/2020:12:30:00 +0000] "GET /iso HTTP/1.0" 200 {3_500_000_000}') for i in range(3)],
        "file_name string, byte_offset bigint, line string",
    )
    assert W.bytes_per_host(parse_access_log(lines)).first()["bytes"] == 10_500_000_000


def test_empty_log_has_no_stats_row(spark):
    lines = spark.createDataFrame([("f", 0, "junk")], "file_name string, byte_offset bigint, line string")
    assert W.response_size_stats(parse_http_requests(lines)).count() == 0


# Made-up mail archive messages for the test.
MAIL = [
    'From ash@example.com Mon Mar  2 09:00:00 2020\nFrom: "Ash Lee" <ash@example.com>\nSubject: plan\n'
    "Date: Mon, 2 Mar 2020 09:00:00 +0000\n\nSubject: this body line is not a header\n",
    "From bo@example.com Mon Mar  2 12:10:00 2020\nFrom: Bo <bo@example.com>\nSubject: Re: plan\n"
    "Date: Mon, 2 Mar 2020 12:10:00 GMT\n\n>From here it looks fine.\n",
    'From ash@example.com Mon Mar  2 13:00:00 2020\nFrom: "Ash Lee" <ash@example.com>\nSubject: Re: Re: plan\n'
    "Date: Mon, 2 Mar 2020 14:00:00 +0100 (CET)\n\nThanks.\n",
]


# A made-up product file for the test.
PRODUCTS = [
    "Id:   1\nASIN: P1\n  title: Blue Blue Sky\n  group: Book\n  salesrank: 100\n  similar: 2  P2  P3\n"
    "  reviews: total: 2  downloaded: 2  avg rating: 4\n"
    "    2020-3-2  cutomer: C1  rating: 5  votes: 2  helpful: 1\n"
    "    2020-3-3  cutomer: C2  rating: 3  votes: 0  helpful: 0\n",
    "Id:   2\nASIN: P2\n  discontinued product\n",
]


def test_products(spark, tmp_path):
    blocks = spark.createDataFrame([(p,) for p in PRODUCTS], "block string")
    prods = parse_products(blocks)
    assert prods.count() == 2
    assert [tuple(r) for r in R.keyword_click_rates(prods).collect()] == [("Blue", 434)]
    feats = {r["item_id"]: tuple(r)[1:] for r in R.product_features(prods).collect()}
    assert feats == {"P1": (2, 1, 4, True), "P2": (0, 0, 0, False)}
    bought = R.frequent_customers(R.explode_reviews(prods), str(tmp_path / "bought"), above=0)
    d = R.customer_distances(bought).collect()
    assert [(r["a"], r["b"], r["distance"]) for r in d] == [("C1", "C2", 4.4)]
    recs = sorted(tuple(r) for r in R.recommend_by_content(bought, prods).collect())
    assert recs == [("C1", 1, "P2"), ("C1", 2, "P3"), ("C2", 1, "P2"), ("C2", 2, "P3")]


def test_classifier_extremes(spark):
    feats = spark.createDataFrame(
        [("none", 0, 0, 0, False), ("all", 100, 100, 1000, True)],
        "item_id string, n_reviews bigint, n_positive bigint, n_similar bigint, is_top boolean",
    )
    p = {r["item_id"]: r["p"] for r in R.bayes_classify(feats).collect()}
    assert math.isclose(p["none"], 0.011765, abs_tol=1e-6)
    assert math.isclose(p["all"], 0.988235, abs_tol=1e-6)
