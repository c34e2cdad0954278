"""Rating predictions from reader and book means and shared tastes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.io import materialize
from lodestone.operators.ordering import number_in_order

#: Ratings that a mean is pulled to zero with, so that a few ratings decide little.
CAUTION = 10
RANK, TASTES = 4, 16


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def fit(ratings: DataFrame, folder: str) -> None:
    """Learn from ``ratings`` (user_id, item_id, rating; one row a pair) and store the model in ``folder``.

    A rating is the mean of all, plus how far the item and the reader are off it,
    plus the product of the item's factors with the reader's taste. Factors come
    from alternating least squares on what the means leave over. Readers with
    like factors share one of ``TASTES`` tastes, the mean of theirs, so a list of
    the best items is needed for each taste only. The tables are ``mean``,
    ``items`` (item_id, item_bias, factors) and ``readers`` (user_id, user_bias,
    taste, wants).
    """
    mean = ratings.agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n"))
    mean.write.parquet(f"{folder}/mean")
    middle, n = mean.first()
    off = lambda left: (F.sum(left) / (F.count(F.lit(1)) + CAUTION))
    items = ratings.groupBy("item_id").agg(off(F.col("rating") - F.lit(middle)).alias("item_bias"))
    items = materialize(number_in_order(items, [F.col("item_id")], "item"), f"{folder}/item_biases")
    rated = ratings.join(items, "item_id")
    readers = rated.groupBy("user_id").agg(off(F.col("rating") - F.lit(middle) - F.col("item_bias")).alias("user_bias"))
    readers = materialize(readers, f"{folder}/reader_biases")
    if not n:
        items.select("item_id", "item_bias", F.array().cast("array<double>").alias("factors")).write.parquet(f"{folder}/items")
        readers.select("user_id", "user_bias", F.lit(0).alias("taste"), F.array().cast("array<double>").alias("wants")).write.parquet(f"{folder}/readers")
        return
    left = rated.join(readers, "user_id").select(
        F.col("user_id"), F.col("item").cast("int"), (F.col("rating") - F.lit(middle) - F.col("item_bias") - F.col("user_bias")).alias("left")
    )
    als = ALS(rank=RANK, maxIter=8, regParam=0.5, userCol="user_id", itemCol="item", ratingCol="left", seed=1, checkpointInterval=4)
    model = als.fit(materialize(left, f"{folder}/left"))
    factors = model.itemFactors.select(F.col("id").alias("item"), F.col("features").cast("array<double>").alias("factors"))
    items.join(factors, "item").select("item_id", "item_bias", "factors").write.parquet(f"{folder}/items")
    wanted = model.userFactors.select(F.col("id").alias("user_id"), array_to_vector("features").alias("features"))
    clusters = KMeans(k=TASTES, seed=1).fit(wanted)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in clusters.clusterCenters()])
    tastes = clusters.transform(wanted).select("user_id", F.col("prediction").alias("taste"), centres[F.col("prediction")].alias("wants"))
    readers.join(tastes, "user_id").write.parquet(f"{folder}/readers")


def predict(pairs: DataFrame, folder: str) -> DataFrame:
    """``pairs`` (user_id, item_id and more) plus ``predicted``, from 1 to 10.

    What is not known of a reader or an item adds nothing to the mean. A model
    without ratings predicts 5.5.
    """
    spark = pairs.sparkSession
    mean = spark.read.parquet(f"{folder}/mean").first()["mean"]
    items, readers = spark.read.parquet(f"{folder}/items"), spark.read.parquet(f"{folder}/readers")
    known = pairs.join(items, "item_id", "left").join(readers.drop("taste"), "user_id", "left")
    parts = [F.coalesce(part, F.lit(0.0)) for part in (F.col("item_bias"), F.col("user_bias"), _dot("wants", "factors"))]
    predicted = F.lit(5.5 if mean is None else mean) + parts[0] + parts[1] + parts[2]
    return known.select(*pairs.columns, F.greatest(F.lit(1.0), F.least(F.lit(10.0), predicted)).alias("predicted"))


def best_unrated(rated: DataFrame, folder: str, n: int = 10) -> DataFrame:
    """(user_id, pos, item_id): the ``n`` items with the highest prediction that a reader hasn't rated.

    ``rated`` (user_id, item_id) holds all readers and their items. Every taste has
    one list of all items; a reader who rated r of them finds the best ``n`` among
    its first r + ``n``, so the work grows with the ratings, not with all pairs of
    readers and items. Readers unknown to the model get the items that are liked most.
    """
    spark = rated.sparkSession
    items, readers = spark.read.parquet(f"{folder}/items"), spark.read.parquet(f"{folder}/readers")
    owners = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"))
    owners = owners.join(readers.select("user_id", "taste"), "user_id", "left").na.fill(-1, "taste")
    owners = materialize(owners, f"{folder}/owners")
    longest = (owners.agg(F.max("n_rated")).first()[0] or 0) + n
    no_taste = spark.createDataFrame([(-1, [0.0] * RANK)], "taste int, wants array<double>")
    # One array with all tastes goes along every item.
    tastes = readers.select("taste", "wants").distinct().union(no_taste).agg(F.collect_list(F.struct("taste", "wants"))).first()[0]
    listed = F.explode(F.array(*[F.struct(F.lit(t["taste"]).alias("taste"), F.array(*map(F.lit, t["wants"])).alias("wants")) for t in tastes]))
    scored = items.withColumn("_t", listed).select("item_id", "item_bias", "factors", "_t.taste", "_t.wants")
    scored = scored.withColumn("score", F.col("item_bias") + F.coalesce(_dot("wants", "factors"), F.lit(0.0)))
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "item_id"))
    lists = materialize(scored.withColumn("place", place).where(F.col("place") <= longest).select("taste", "place", "item_id"), f"{folder}/lists")
    offered = owners.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("n_rated") + n).cast("int"))))
    fresh = offered.join(lists, ["taste", "place"]).join(rated.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    pos = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return fresh.withColumn("pos", pos).where(F.col("pos") <= n).select("user_id", "pos", "item_id")
