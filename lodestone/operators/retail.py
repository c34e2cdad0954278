"""Customers, recommendations and the best-seller classifier over product data.

``purchases`` (customer_id, item_id, rating, n_items) is the common input of
the clustering and recommendation jobs. Pairwise work is driven by shared
items (a self-join on item_id), so customers who share nothing are never
compared; adaptive execution splits an item bought by very many customers
across tasks. Small side tables (medoids, per-cluster top lists) are
broadcast only after their size is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.io import materialize
from lodestone.operators.search import runs

#: Purchases in a part of the customers, and pairs that are compared together.
PURCHASES, PAIRS = 1 << 19, 1 << 20

DEFAULT_RATES = {"reviews": 0.8, "positive": 0.9, "similar": 0.7}
DEFAULT_THRESHOLDS = {"reviews": 60, "positive": 30, "similar": 150}
FEATURE_COLUMNS = {"reviews": "n_reviews", "positive": "n_positive", "similar": "n_similar"}


def explode_reviews(products: DataFrame) -> DataFrame:
    """One row per review with the product's attributes; ord is its 1-based position."""
    return products.select(
        "item_id", "title", "item_group", "salesrank", F.posexplode("reviews").alias("_pos", "_r")
    ).select(
        "item_id",
        (F.col("_pos") + 1).cast("int").alias("ord"),
        "title",
        "item_group",
        "salesrank",
        "_r.customer_id",
        "_r.rating",
        "_r.votes",
        "_r.helpful",
    )


def frequent_customers(reviews: DataFrame, folder: str, above: int = 5) -> DataFrame:
    """(customer_id, item_id, rating, n_items) for customers with more than ``above`` distinct items.

    Repeat reviews of an item keep the highest rating. ``folder`` is a new
    folder for purchases and counts: joined as stored tables, adaptive execution
    can split a customer with very many items.
    """
    purchases = reviews.groupBy("customer_id", "item_id").agg(F.max("rating").alias("rating"))
    purchases = materialize(purchases, f"{folder}/rated")
    sizes = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_items")).filter(F.col("n_items") > above)
    return purchases.join(materialize(sizes, f"{folder}/counts"), "customer_id")


def sample_customers(customers: DataFrame, n: int = 1000, seed: str = "0") -> DataFrame:
    """The ``n`` customers with the smallest md5(seed || customer_id), ties by id.

    ``orderBy().limit()`` keeps only n rows per partition before merging.
    """
    key = F.md5(F.concat(F.lit(seed), F.col("customer_id")))
    return customers.select("customer_id").distinct().orderBy(key, F.col("customer_id")).limit(n)


def _tenths(pairs: DataFrame) -> Column:
    # Distance in integer tenths: max(5, 50 - sum over shared items of 2 * (5 - |ra - rb|)).
    return F.greatest(F.lit(5), F.lit(50) - F.col("_agree"))


def _pairs_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`customer_distances` between customers of two parts, or within one."""
    table = pa.Table.from_batches(batches)
    shared = np.zeros(len(table), np.int64)
    for name in table.column_names[5:]:
        codes = table[name].combine_chunks().dictionary_encode()
        shared = shared * len(codes.dictionary) + codes.indices.to_numpy()
    codes = table["customer_id"].combine_chunks().dictionary_encode()
    by_name = pc.sort_indices(codes.dictionary).to_numpy()
    names = codes.dictionary.take(pa.array(by_name))
    customer = np.argsort(by_name)[codes.indices.to_numpy()]
    rating, part = table["rating"].to_numpy(), table["part"].to_numpy()
    one_part = table["p"][0] == table["q"][0]
    n = len(names)

    left, right = np.flatnonzero(part == table["p"][0].as_py()), np.flatnonzero(part == table["q"][0].as_py())
    left, right = left[np.argsort(customer[left], kind="stable")], right[np.lexsort((customer[right], shared[right]))]
    places = shared[right] * n + customer[right]
    # Within a part, each customer meets those that follow; otherwise all of the other part.
    first = np.searchsorted(places, shared[left] * n + (customer[left] + 1 if one_part else 0))
    sizes = np.searchsorted(places, (shared[left] + 1) * n) - first
    rows = np.searchsorted(customer[left], np.unique(customer[left]))
    for start, end in runs(np.add.reduceat(sizes, rows) if len(rows) else sizes, PAIRS):
        at = slice(rows[start], rows[end] if end < len(rows) else len(left))
        k = sizes[at]
        x, y = np.repeat(left[at], k), right[np.repeat(first[at] - np.cumsum(k) + k, k) + np.arange(k.sum())]
        pair = np.minimum(customer[x], customer[y]) * n + np.maximum(customer[x], customer[y])
        order = np.argsort(pair, kind="stable")
        pair, agree = pair[order], 2 * (5 - np.abs(rating[x] - rating[y]))[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        if len(starts):
            # Without two ratings of one item, nothing is known, which counts as the least distance.
            known = np.add.reduceat(~np.isnan(agree), starts, dtype=np.int64) > 0
            tenths = np.where(known, np.maximum(5, 50 - np.add.reduceat(np.nan_to_num(agree), starts)), 5)
            a, b = (names.take(pa.array(c)) for c in np.divmod(pair[starts], n))
            n_shared = np.diff(starts, append=len(pair))
            yield pa.record_batch({"a": a, "b": b, "n_shared": pa.array(n_shared, pa.int64()), "distance": pa.array(tenths / 10.0)})


def customer_distances(purchases: DataFrame, within: str | None = None) -> DataFrame:
    """(a, b, n_shared, distance) for every pair a < b sharing at least one item.

    If ``within`` names a column of ``purchases``, such as the customer's
    cluster, only customers with the same value there are paired.

    There are many more pairs than purchases, so pairs are never shuffled: the
    customers are dealt into parts, and the purchases of any two parts meet at one place.
    """
    on = ["item_id", within] if within else ["item_id"]
    rating = F.coalesce(F.col("rating").cast("double"), F.lit(float("nan"))).alias("rating")
    known = purchases.dropna(subset=["customer_id", *on])
    n_parts = int(known.count() // PURCHASES) + 1
    part = F.pmod(F.xxhash64("customer_id"), F.lit(n_parts)).cast("int").alias("part")
    dealt = known.select(part, "customer_id", rating, *on).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    dealt = dealt.select(F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "customer_id", "rating", *on)
    return dealt.groupBy("p", "q").applyInArrow(_pairs_of_parts, "a string, b string, n_shared long, distance double")


def cluster_medoids(distances: DataFrame, members: DataFrame) -> DataFrame:
    """(cluster_id, medoid_id, total_distance, members) per cluster.

    A member's total is 5 per other member minus, for each other member
    sharing items with it, 5 - distance. Only pairs that share items are
    touched; ties go to the lowest customer_id. Only ``distances`` within
    clusters matter.
    """
    ma = members.select(F.col("customer_id").alias("a"), F.col("cluster_id").alias("ca"))
    mb = members.select(F.col("customer_id").alias("b"), F.col("cluster_id").alias("cb"))
    within = distances.join(ma, "a").join(mb, "b").filter(F.col("ca") == F.col("cb"))
    # Work in integer tenths so that sums and ties are exact.
    saving = F.lit(50) - F.round(F.col("distance") * 10).cast("bigint")
    both_ways = within.select(F.col("a").alias("customer_id"), saving.alias("_s")).unionByName(
        within.select(F.col("b").alias("customer_id"), saving.alias("_s"))
    )
    savings = both_ways.groupBy("customer_id").agg(F.sum("_s").alias("_saving"))
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    totals = (
        members.join(sizes, "cluster_id")
        .join(savings, "customer_id", "left")
        .withColumn("_total", F.lit(50) * (F.col("members") - 1) - F.coalesce(F.col("_saving"), F.lit(0)))
    )
    best = totals.groupBy("cluster_id").agg(
        F.min(F.struct("_total", "customer_id")).alias("_m"), F.first("members").alias("members")
    )
    return best.select(
        "cluster_id",
        F.col("_m.customer_id").alias("medoid_id"),
        (F.col("_m._total") / F.lit(10.0)).alias("total_distance"),
        F.col("members").cast("bigint"),
    )


def assign_to_medoids(purchases: DataFrame, medoids: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, distance): nearest medoid of every customer in one pass.

    Customers sharing nothing with any medoid are 5 from all and go to the
    lowest cluster_id; a medoid is 0 from itself.
    """
    medoid_items = purchases.join(
        medoids.select(F.col("medoid_id").alias("customer_id"), "cluster_id"), "customer_id"
    ).select("cluster_id", "item_id", F.col("rating").alias("rm"))
    shared = purchases.select("customer_id", "item_id", "rating").join(medoid_items, "item_id")
    scored = shared.groupBy("customer_id", "cluster_id").agg(
        F.sum((F.lit(5) - F.abs(F.col("rating") - F.col("rm"))) * 2).alias("_agree")
    )
    candidates = scored.select(
        "customer_id", "cluster_id", (_tenths(scored) / F.lit(10.0)).alias("distance")
    )
    self_rows = medoids.select(F.col("medoid_id").alias("customer_id"), "cluster_id", F.lit(0.0).alias("distance"))
    # The medoid table is small; its lowest cluster id is one number.
    lowest = medoids.agg(F.min("cluster_id")).first()[0]
    default = purchases.select("customer_id").distinct().select(
        "customer_id", F.lit(lowest).alias("cluster_id"), F.lit(5.0).alias("distance")
    )
    everything = candidates.unionByName(self_rows).unionByName(default)
    best = everything.groupBy("customer_id").agg(F.min(F.struct("distance", "cluster_id")).alias("_b"))
    return best.select("customer_id", F.col("_b.cluster_id").cast("int").alias("cluster_id"), F.col("_b.distance").alias("distance"))


def rank_order_key(salesrank: Column) -> Column:
    """Sort key placing positive ranks first in ascending order, everything else last."""
    return F.when(salesrank > 0, salesrank.cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def cluster_top_items(members: DataFrame, purchases: DataFrame, products: DataFrame, k: int = 1000) -> DataFrame:
    """(cluster_id, pos, item_id, salesrank): each cluster's k best-ranked purchased items.

    The window's rank limit is applied before the shuffle (a group limit), so
    a large cluster sends at most k rows per task.
    """
    bought = purchases.select("customer_id", "item_id").join(members.select("customer_id", "cluster_id"), "customer_id")
    candidates = bought.select("cluster_id", "item_id").distinct()
    ranked = candidates.join(products.select("item_id", "salesrank"), "item_id", "left")
    order = Window.partitionBy("cluster_id").orderBy(
        rank_order_key(F.col("salesrank")).asc_nulls_last(), F.col("item_id")
    )
    return (
        ranked.withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") <= k)
        .select(F.col("cluster_id").cast("int"), F.col("pos").cast("bigint"), "item_id", "salesrank")
    )


def recommend_by_cluster(
    members: DataFrame, purchases: DataFrame, top_items: DataFrame, n: int = 10
) -> DataFrame:
    """(customer_id, pos, item_id): the cluster's best items the customer does not own, first n.

    Only list positions up to n + items owned can survive the removal of owned
    items, so each customer meets at most that many candidates.
    """
    owned = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_owned"))
    who = members.select("customer_id", "cluster_id").join(owned, "customer_id", "left").fillna(0, ["_owned"])
    lists = top_items.select("cluster_id", F.col("pos").alias("_lp"), "item_id")
    cond = (who["cluster_id"] == lists["cluster_id"]) & (lists["_lp"] <= who["_owned"] + n)
    candidates = who.join(lists, cond).select(who["customer_id"], "_lp", "item_id")
    fresh = candidates.join(purchases.select("customer_id", "item_id"), ["customer_id", "item_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy("_lp")
    return (
        fresh.withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") <= n)
        .select("customer_id", F.col("pos").cast("bigint"), "item_id")
    )


def recommend_by_content(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """(customer_id, pos, item_id) from the similar lists of owned items, in item order.

    Owned items' lists are concatenated in ascending item_id order; owned
    items are removed, each candidate keeps its first occurrence, and the
    first n remain. No scoring.
    """
    lists = products.select("item_id", F.posexplode("similar").alias("_lp", "candidate"))
    offered = purchases.select("customer_id", "item_id").join(lists, "item_id")
    fresh = offered.join(
        purchases.select("customer_id", F.col("item_id").alias("candidate")), ["customer_id", "candidate"], "left_anti"
    )
    first = fresh.groupBy("customer_id", "candidate").agg(F.min(F.struct("item_id", "_lp")).alias("_k"))
    order = Window.partitionBy("customer_id").orderBy("_k")
    return (
        first.withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") <= n)
        .select("customer_id", F.col("pos").cast("bigint"), F.col("candidate").alias("item_id"))
    )


def product_features(products: DataFrame) -> DataFrame:
    """(item_id, n_reviews, n_positive, n_similar, is_top) per product."""
    n_reviews = F.size("reviews").cast("bigint")
    n_positive = F.size(F.filter("reviews", lambda r: r["rating"] > 3)).cast("bigint")
    return products.select(
        "item_id",
        n_reviews.alias("n_reviews"),
        n_positive.alias("n_positive"),
        (n_reviews * F.size("similar")).cast("bigint").alias("n_similar"),
        F.coalesce(F.col("salesrank").between(1, 10000), F.lit(False)).alias("is_top"),
    )


def feature_flags(features: DataFrame, thresholds: dict[str, int]) -> dict[str, Column]:
    return {name: F.col(col) > thresholds[name] for name, col in FEATURE_COLUMNS.items()}


def bayes_feature_rates(features: DataFrame, thresholds: dict[str, int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """(feature, n, rate): share of best-sellers overall and among products passing each threshold."""
    flags = feature_flags(features, thresholds)
    passes = F.array(
        F.lit("overall"), *[F.when(flag, F.lit(name)) for name, flag in flags.items()]
    )
    exploded = features.select(F.explode(F.filter(passes, lambda x: x.isNotNull())).alias("feature"), "is_top")
    return exploded.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("is_top").cast("double")).alias("rate")
    )


def bayes_classify(
    features: DataFrame,
    rates: dict[str, float] = DEFAULT_RATES,
    thresholds: dict[str, int] = DEFAULT_THRESHOLDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(item_id, p, predicted): product of per-feature rates, normalised against the complement.

    ``keep`` names columns of ``features`` to carry along.
    """
    flags = feature_flags(features, thresholds)
    xs = [F.when(flags[name], F.lit(float(rates[name]))).otherwise(F.lit(1.0 - float(rates[name]))) for name in FEATURE_COLUMNS]
    yes = xs[0] * xs[1] * xs[2]
    no = (F.lit(1.0) - xs[0]) * (F.lit(1.0) - xs[1]) * (F.lit(1.0) - xs[2])
    p = F.try_divide(yes, yes + no)
    return features.select("item_id", p.alias("p"), F.coalesce(p > 0.5, F.lit(False)).alias("predicted"), *keep)


def learned_rates(rates: DataFrame, fallback: float = 0.5) -> dict[str, float]:
    """The three feature rates of a ``bayes_feature_rates`` table (at most four rows), 0.5 when missing."""
    found = {r["feature"]: float(r["rate"]) for r in rates.filter(F.col("feature") != "overall").collect()}
    return {name: found.get(name, fallback) for name in FEATURE_COLUMNS}


def keyword_click_rates(products: DataFrame) -> DataFrame:
    """(keyword, click_rate): title words scored by their products' sales ranks.

    Each occurrence of a white-space separated title token longer than three
    characters adds 1000 / ln(rank) (1000 when rank <= 1); the sum is rounded
    down once. Products without reviews, title or a non-zero rank are skipped.
    """
    eligible = products.filter(
        (F.size("reviews") > 0) & F.col("title").isNotNull() & F.col("salesrank").isNotNull() & (F.col("salesrank") != 0)
    )
    weight = F.when(F.col("salesrank") > 1, F.lit(1000.0) / F.log(F.col("salesrank").cast("double"))).otherwise(
        F.lit(1000.0)
    )
    tokens = eligible.select(
        F.explode(F.regexp_extract_all(F.col("title"), F.lit("[^ \\t\\n\\x0B\\f\\r]+"), 0)).alias("keyword"),
        weight.alias("_w"),
    ).filter(F.length("keyword") > 3)
    return tokens.groupBy("keyword").agg(F.floor(F.sum("_w")).cast("bigint").alias("click_rate"))
