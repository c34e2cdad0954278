"""Product, customer and recommendation jobs over ``product_blocks``.

``product_blocks`` holds one product metadata block per row (file_name,
byte_offset, block). Products are parsed once per job; purchases are the
frequent customers' distinct reviewed items with their highest rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.io import materialize, read_table, run_dir
from lodestone.operators import hierarchy as H
from lodestone.operators import retail as R
from lodestone.operators.baskets import association_rules
from lodestone.operators.similarity import similar_sets
from lodestone.sources.products import parse_products


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed products of the base folder's ``product_blocks``."""
    return parse_products(read_table(spark, base_dir, "product_blocks"))


def purchases(spark: SparkSession, base_dir: str, above: int = 5) -> DataFrame:
    """Frequent customers' purchases (customer_id, item_id, rating, n_items)."""
    return R.frequent_customers(R.explode_reviews(products(spark, base_dir)), run_dir(spark, "purchases"), above)


def product_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed products with similar items and reviews, written as a table."""
    out = run_dir(spark, "product_ingest")
    products(spark, base_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def product_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review with its product's attributes."""
    return R.explode_reviews(products(spark, base_dir))


def item_association_rules(spark: SparkSession, base_dir: str, min_buyers: int = 5) -> DataFrame:
    """Which items are bought by the same customers, with support, confidence and lift."""
    return association_rules(product_reviews(spark, base_dir), run_dir(spark, "item_association_rules"), min_buyers)


def frequent_customers(spark: SparkSession, base_dir: str, above: int = 5) -> DataFrame:
    """Purchases of customers with more than ``above`` distinct items, written as a table."""
    out = run_dir(spark, "frequent_customers")
    purchases(spark, base_dir, above).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("customer_id", "item_id", "rating", "n_items")


def customer_sample(spark: SparkSession, base_dir: str, n: int = 1000, seed: str = "0") -> DataFrame:
    """A reproducible sample of at most ``n`` frequent customers."""
    return R.sample_customers(purchases(spark, base_dir), n, seed)


def customer_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating-agreement distance of every frequent-customer pair sharing an item."""
    return R.customer_distances(purchases(spark, base_dir))


def customer_hierarchy(spark: SparkSession, base_dir: str, depth: int = 7) -> DataFrame:
    """Sampled customers merged bottom-up by medoid distance, cut at ``depth``.

    Returns (customer_id, cluster_id, medoid_id) with the medoid of each flat
    cluster; memberships are also written as a table.
    """
    out = run_dir(spark, "customer_hierarchy")
    bought = materialize(purchases(spark, base_dir), f"{out}/purchases")
    return materialize(H.flat_clusters(bought, R.sample_customers(bought, 1000, "0"), depth), f"{out}/clusters")


def hierarchy_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten items for every frequent customer, from the customers nearest to the same medoid of the hierarchy.

    Returns (customer_id, medoid_id, items); medoids, memberships and
    recommendations are also written as tables.
    """
    out = run_dir(spark, "hierarchy_recommendations")
    medoids = customer_hierarchy(spark, base_dir).select("medoid_id").distinct()
    # At most one row for each sampled customer.
    by_id = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("medoid_id"))
    medoids = materialize(medoids.select("medoid_id", (by_id - 1).alias("cluster_id")), f"{out}/medoids")
    found = recommend_from_blocks(spark, read_table(spark, base_dir, "product_blocks"), medoids, out)
    lists = found.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("pos", "item_id")))["item_id"].alias("items"))
    members = spark.read.parquet(f"{out}/members").join(medoids, "cluster_id").join(lists, "customer_id", "left")
    return members.select("customer_id", "medoid_id", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def recommend_from_blocks(spark: SparkSession, blocks: DataFrame, medoids: DataFrame, out: str, n: int = 10, k: int = 1000) -> DataFrame:
    """The whole cluster recommender from product blocks and a medoid table.

    Writes ``products``, ``purchases``, ``members`` and ``recommendations``
    under ``out`` and returns the recommendations (customer_id, pos, item_id).
    Each stage reads the previous stage's table, so the blocks are parsed once.
    """
    parse_products(blocks).write.mode("errorifexists").parquet(f"{out}/products")
    prods = spark.read.parquet(f"{out}/products")
    R.frequent_customers(R.explode_reviews(prods), f"{out}/reviewed").write.mode("errorifexists").parquet(f"{out}/purchases")
    bought = spark.read.parquet(f"{out}/purchases")
    R.assign_to_medoids(bought, medoids).write.mode("errorifexists").parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    top = R.cluster_top_items(members, bought, prods, k)
    R.recommend_by_cluster(members, bought, top, n).write.mode("errorifexists").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def content_recommendations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` items per customer from the similar lists of owned items."""
    return R.recommend_by_content(purchases(spark, base_dir), products(spark, base_dir), n)


def approx_similar_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of frequent customers with highly overlapping item sets, found by banded MinHash."""
    return similar_sets(purchases(spark, base_dir).select(F.col("customer_id").alias("key"), F.col("item_id").alias("member"))).select(
        F.col("a"), F.col("b"), F.col("jaccard")
    )


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts and best-seller label per product."""
    return R.product_features(products(spark, base_dir))


def bayes_feature_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-seller rate overall and per feature threshold."""
    return R.bayes_feature_rates(R.product_features(products(spark, base_dir)))


def bayes_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-seller probability of every product with the default rates."""
    return R.bayes_classify(R.product_features(products(spark, base_dir)))


BESTSELLER_THRESHOLDS = {"reviews": 30, "positive": 12, "similar": 75}


def bestseller_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn feature rates, store them as a model table, then score and store every product."""
    features = R.product_features(products(spark, base_dir))
    out = run_dir(spark, "bestseller_classifier")
    R.bayes_feature_rates(features, BESTSELLER_THRESHOLDS).write.mode("errorifexists").parquet(f"{out}/model")
    rates = R.learned_rates(spark.read.parquet(f"{out}/model"))
    scored = R.bayes_classify(features, rates, BESTSELLER_THRESHOLDS, keep=("is_top",))
    scored.write.mode("errorifexists").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored").select("item_id", "p", "predicted", "is_top")


def keyword_click_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-rate estimate per title word."""
    return R.keyword_click_rates(products(spark, base_dir))


# --- DuckDB statements of the same results ------------------------------------------------

_REVIEW_SQL_PATTERN = (
    "(?:cutomer|customer):[ \\t]*([^ \\t\\r\\n]+)[ \\t]+rating:[ \\t]*(-?[0-9]+)[ \\t]+"
    "votes:[ \\t]*(-?[0-9]+)[ \\t]+helpful:[ \\t]*(-?[0-9]+)"
)


def _value_sql(key: str) -> str:
    pattern = f"(?m)^[ \\t]*{key}[ \\t]*:([^\\n]*)"
    return (
        f"CASE WHEN regexp_matches(block, '{pattern}') THEN "
        f"regexp_replace(regexp_extract(block, '{pattern}', 1), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') END"
    )


PRODUCTS_SQL = f"""
WITH b AS (
  SELECT block, {_value_sql('ASIN')} AS item_id, {_value_sql('title')} AS title, {_value_sql('group')} AS item_group,
         {_value_sql('salesrank')} AS rank_text, coalesce({_value_sql('similar')}, '') AS sim_text,
         regexp_extract(block, '(?ms)^[ \\t]*reviews[ \\t]*:[^\\n]*\\n(.*)', 1) AS rv
  FROM product_blocks
)
SELECT item_id, title, item_group,
       CASE WHEN regexp_full_match(rank_text, '-?[0-9]+') THEN TRY_CAST(rank_text AS INTEGER) END AS salesrank,
       list_filter(regexp_split_to_array(sim_text, '[ \\t]+')[2:], lambda s: s <> '') AS "similar",
       list_transform(
         regexp_extract_all(rv, '{_REVIEW_SQL_PATTERN}', 0),
         lambda m: struct_pack(customer_id := regexp_extract(m, '{_REVIEW_SQL_PATTERN}', 1),
                               rating := TRY_CAST(regexp_extract(m, '{_REVIEW_SQL_PATTERN}', 2) AS INTEGER),
                               votes := TRY_CAST(regexp_extract(m, '{_REVIEW_SQL_PATTERN}', 3) AS INTEGER),
                               helpful := TRY_CAST(regexp_extract(m, '{_REVIEW_SQL_PATTERN}', 4) AS INTEGER))) AS reviews
FROM b
"""

PRODUCT_REVIEWS_SQL = f"""
SELECT item_id, CAST(o AS INTEGER) AS ord, title, item_group, salesrank,
       reviews[o].customer_id AS customer_id, reviews[o].rating AS rating, reviews[o].votes AS votes,
       reviews[o].helpful AS helpful
FROM (SELECT *, unnest(range(1, len(reviews) + 1)) AS o FROM ({PRODUCTS_SQL}))
"""

ITEM_ASSOCIATION_RULES_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, item_id FROM ({PRODUCT_REVIEWS_SQL}) WHERE customer_id IS NOT NULL AND item_id IS NOT NULL),
i AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
p AS (SELECT x.item_id, y.item_id AS other_id, count(*) AS buyers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id <> y.item_id GROUP BY ALL HAVING count(*) >= 5)
SELECT p.*, p.buyers_both / i.buyers AS confidence,
       p.buyers_both / i.buyers / (o.buyers / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM p JOIN i ON i.item_id = p.item_id JOIN i o ON o.item_id = p.other_id
"""

FREQUENT_CUSTOMERS_SQL = f"""
WITH p AS (SELECT customer_id, item_id, max(rating) AS rating FROM ({PRODUCT_REVIEWS_SQL}) GROUP BY 1, 2),
c AS (SELECT customer_id, count(*) AS n_items FROM p GROUP BY 1 HAVING count(*) > 5)
SELECT p.customer_id, p.item_id, p.rating, c.n_items FROM p JOIN c USING (customer_id)
"""

CUSTOMER_SAMPLE_SQL = f"""
SELECT customer_id FROM (SELECT DISTINCT customer_id FROM ({FREQUENT_CUSTOMERS_SQL}))
ORDER BY md5('0' || customer_id), customer_id COLLATE "C" LIMIT 1000
"""

CUSTOMER_DISTANCES_SQL = f"""
WITH p AS ({FREQUENT_CUSTOMERS_SQL})
SELECT x.customer_id AS a, y.customer_id AS b, count(*) AS n_shared,
       greatest(5, 50 - sum(2 * (5 - abs(x.rating - y.rating)))) / 10.0 AS distance
FROM p x JOIN p y ON x.item_id = y.item_id AND x.customer_id COLLATE "C" < y.customer_id COLLATE "C"
GROUP BY 1, 2
"""

CONTENT_RECOMMENDATIONS_SQL = f"""
WITH p AS ({FREQUENT_CUSTOMERS_SQL}), pr AS ({PRODUCTS_SQL}),
c AS (SELECT p.customer_id, p.item_id, s.pos AS lp, s.cand
      FROM p JOIN (SELECT item_id, unnest(range(1, len("similar") + 1)) AS pos, unnest("similar") AS cand FROM pr) s
      ON p.item_id = s.item_id),
f AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.customer_id = c.customer_id AND p.item_id = c.cand)),
firsts AS (SELECT customer_id, cand, min((item_id COLLATE "C", lp)) AS k FROM f GROUP BY 1, 2)
SELECT customer_id, pos, cand AS item_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY k) AS pos FROM firsts) WHERE pos <= 10
"""

PRODUCT_FEATURES_SQL = f"""
SELECT item_id, CAST(len(reviews) AS BIGINT) AS n_reviews,
       CAST(len(list_filter(reviews, lambda r: r.rating > 3)) AS BIGINT) AS n_positive,
       CAST(len(reviews) * len("similar") AS BIGINT) AS n_similar,
       coalesce(salesrank BETWEEN 1 AND 10000, false) AS is_top
FROM ({PRODUCTS_SQL})
"""

BAYES_FEATURE_RATES_SQL = f"""
WITH f AS ({PRODUCT_FEATURES_SQL})
SELECT 'overall' AS feature, count(*) AS n, avg(CAST(is_top AS DOUBLE)) AS rate FROM f HAVING count(*) > 0
UNION ALL SELECT 'reviews', count(*), avg(CAST(is_top AS DOUBLE)) FROM f WHERE n_reviews > 60 HAVING count(*) > 0
UNION ALL SELECT 'positive', count(*), avg(CAST(is_top AS DOUBLE)) FROM f WHERE n_positive > 30 HAVING count(*) > 0
UNION ALL SELECT 'similar', count(*), avg(CAST(is_top AS DOUBLE)) FROM f WHERE n_similar > 150 HAVING count(*) > 0
"""

BAYES_CLASSIFY_SQL = f"""
WITH x AS (SELECT item_id, CASE WHEN n_reviews > 60 THEN 0.8 ELSE 0.2 END AS a,
                  CASE WHEN n_positive > 30 THEN 0.9 ELSE 0.1 END AS b,
                  CASE WHEN n_similar > 150 THEN 0.7 ELSE 0.3 END AS c FROM ({PRODUCT_FEATURES_SQL}))
SELECT item_id, a * b * c / (a * b * c + (1 - a) * (1 - b) * (1 - c)) AS p,
       a * b * c / (a * b * c + (1 - a) * (1 - b) * (1 - c)) > 0.5 AS predicted
FROM x
"""

KEYWORD_CLICK_RATES_SQL = f"""
WITH e AS (SELECT title, salesrank FROM ({PRODUCTS_SQL})
           WHERE len(reviews) > 0 AND title IS NOT NULL AND salesrank IS NOT NULL AND salesrank <> 0),
t AS (SELECT unnest(regexp_extract_all(title, '[^ \\t\\n\\x0B\\f\\r]+')) AS keyword,
             CASE WHEN salesrank > 1 THEN 1000.0 / ln(salesrank) ELSE 1000.0 END AS w FROM e)
SELECT keyword, CAST(floor(sum(w)) AS BIGINT) AS click_rate FROM t WHERE length(keyword) > 3 GROUP BY keyword
"""
