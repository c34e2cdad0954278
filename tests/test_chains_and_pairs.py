"""Jobs that follow rows from one to the next, or pair them, against plain Python on small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from lodestone.operators import retail
from lodestone.operators.ads import campaign_report
from lodestone.operators.baskets import association_rules
from lodestone.operators.weblogs import click_steps, write_sizes_in_order
from lodestone.plans import ads


def test_rules_of_customers_with_very_many_items(spark, tmp_path):
    rng = random.Random(3)
    bought = {f"c{i}": set(rng.sample(range(30), 4)) for i in range(60)}
    bought |= {f"all{i}": set(range(200)) for i in range(5)}
    rows = [(c, str(i)) for c, items in bought.items() for i in items for _ in range(2)] + [(None, "1"), ("c1", None)]
    rules = association_rules(spark.createDataFrame(rows, "customer_id string, item_id string"), str(tmp_path / "rules"), 6)
    buyers = Counter(str(i) for items in bought.values() for i in items)
    both = Counter(pair for items in bought.values() for pair in itertools.permutations(map(str, items), 2))
    want = {p: (n, n / buyers[p[0]], n * len(bought) / buyers[p[0]] / buyers[p[1]]) for p, n in both.items() if n >= 6}
    got = {(r["item_id"], r["other_id"]): tuple(r)[2:] for r in rules.collect()}
    assert want and got.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for p in want for a, b in zip(got[p], want[p]))


def test_large_customers_pair_few_of_their_items(spark, tmp_path):
    rng = random.Random(8)
    bought = {f"many{i}": set(range(i, 300)) for i in range(8)} | {f"c{i}": {rng.randrange(300), rng.randrange(300)} for i in range(300)}
    bought |= {f"pair{i}": {1000, 1001} for i in range(3)}
    rows = [(c, f"{i:04}") for c, items in bought.items() for i in items if c[:4] != "many" or i % 60 == 0 or int(c[4:]) < 3]
    rules = association_rules(spark.createDataFrame(rows, "customer_id string, item_id string"), str(tmp_path / "rules"), 3)
    bought = {c: [i for _, i in items] for c, items in itertools.groupby(sorted(rows), key=lambda r: r[0])}
    both = Counter(pair for items in bought.values() for pair in itertools.permutations(items, 2))
    assert {(r["item_id"], r["other_id"]): r["buyers_both"] for r in rules.collect()} == {p: n for p, n in both.items() if n >= 3}
    # Three customers bought all 300 items, which makes 44850 pairs; each item sets two of them apart.
    assert spark.read.parquet(str(tmp_path / "rules" / "pairs")).count() <= 44850


def test_distances_of_customers_in_many_parts(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(f"c{c}", f"i{i}", rng.choice([None, 1, 3, 5]), c % 2) for c in range(40) for i in rng.sample(range(30), 5)]
    rows += [(None, "i1", 5, 0), ("c1", None, 5, 1)]
    table = spark.createDataFrame(rows, "customer_id string, item_id string, rating int, cluster int")
    for within in (None, "cluster"):
        want = {}
        for (a, i, x, g), (b, j, y, h) in itertools.product(rows, rows):
            if a and b and i and i == j and a < b and (not within or g == h):
                n, agree = want.get((a, b), (0, None))
                want[a, b] = n + 1, agree if x is None or y is None else (agree or 0) + 2 * (5 - abs(x - y))
        want = {k: (n, 0.5 if agree is None else max(5, 50 - agree) / 10) for k, (n, agree) in want.items()}
        for purchases in (20, 1000):
            monkeypatch.setattr(retail, "PURCHASES", purchases)
            got = retail.customer_distances(table, within).collect()
            assert len(got) == len(want) and {(r["a"], r["b"]): (r["n_shared"], r["distance"]) for r in got} == want


def test_steps_go_on_over_hours(spark, tmp_path):
    rng = random.Random(4)
    rows = [("busy" if i % 3 else f"h{i % 7}", rng.randrange(0, 40000, 60), f"f{i % 2}", i, f"/{rng.randrange(5)}") for i in range(600)]
    rows += [("edge", 1000, "f", 1, "/a"), ("edge", 2800, "f", 2, "/b"), ("edge", 4601, "f", 3, "/c")]
    table = spark.createDataFrame(rows, "host string, s bigint, file_name string, byte_offset bigint, url string")
    requests = table.withColumn("ts", F.timestamp_seconds("s"))
    want = Counter()
    for _, visit in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        visit = list(visit)
        for now, after in itertools.zip_longest(visit, visit[1:]):
            want[now[4], after[4] if after and after[1] - now[1] <= 1800 else ""] += 1
    got = click_steps(requests, str(tmp_path / "steps")).collect()
    assert {(r["url"], r["next_url"]): r["steps"] for r in got} == want
    assert want["/a", "/b"] == 1 and want["/b", ""] == 1
    for url in {r["url"] for r in got}:
        assert abs(sum(r["share"] for r in got if r["url"] == url) - 1) < 1e-9


def test_files_of_sizes_read_in_order(spark, tmp_path):
    rows = [("b", 10, i) for i in range(500)] + [("b", 9, 501), ("b", None, 502), ("B", 100, 503), ("a", 2, 504), ("a", None, 505)]
    log = spark.createDataFrame(rows, "host string, bytes bigint, byte_offset bigint").withColumn("file_name", F.lit("f"))
    write_sizes_in_order(log, str(tmp_path / "sizes"))
    lines = [line for f in sorted((tmp_path / "sizes").glob("part-*")) for line in f.read_text().splitlines()]
    assert lines == ["B\t100", "a\t2", "a\t", "b\t9"] + ["b\t10"] * 500 + ["b\t"]


def test_campaign_report_adds_up(spark, base_dir):
    report = ads.ad_campaign_report(spark, base_dir).collect()
    served = ads.ad_allocation(spark, base_dir).collect()
    bids = ads.bids_with_click_rates(spark, base_dir).collect()
    assert {(r["client_id"], r["keyword"]): r["bids"] for r in report} == Counter((b["client_id"], b["keyword"]) for b in bids)
    won = Counter((s["client_id"], s["keyword"]) for s in served)
    asked = Counter(s["keyword"] for s in served)
    for r in report:
        key = r["client_id"], r["keyword"]
        assert (r["won"], r["searches"], r["unserved"]) == (won[key], asked[key[1]], won[None, key[1]])
        assert r["spent"] == sum(s["price"] for s in served if (s["client_id"], s["keyword"]) == key)
        assert r["won_share"] == (r["won"] / r["searches"] if r["searches"] else None)


def test_report_of_a_keyword_nobody_searched(spark):
    bids = spark.createDataFrame([("a", "Blue")], "client_id string, keyword string")
    served = spark.createDataFrame([], "search_id bigint, keyword string, client_id string, price double")
    assert tuple(campaign_report(bids, served).first()) == ("a", "Blue", 1, 0, 0, 0, 0.0, None)
