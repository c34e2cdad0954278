"""Rules of the kind 'who buys this item also buys that one'."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.io import materialize


def association_rules(bought: DataFrame, folder: str, min_buyers: int = 5) -> DataFrame:
    """(item_id, other_id, buyers_both, confidence, lift) of items that ``min_buyers`` customers bought both of.

    ``bought`` has customer_id and item_id; repeated and null ones do not count.
    Each pair stands in both directions.

    Pairing all items of a customer takes work with the square of their number. Each
    item therefore sets its ``min_buyers - 1`` buyers with most items apart, and two
    items that both set a customer apart are not paired by them: a pair that counts has
    at least one other buyer, who brings it up, and the few set apart are compared then.
    ``folder`` is a new folder for intermediate tables.
    """
    if min_buyers < 1:
        raise ValueError("min_buyers must be at least 1")
    known = bought.where("customer_id is not null and item_id is not null")
    bought = materialize(known.select("customer_id", "item_id").distinct(), f"{folder}/bought")
    customers = materialize(bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), f"{folder}/customers")
    by_size = Window.partitionBy("item_id").orderBy(F.desc("n"), "customer_id")
    ranked = bought.join(customers, "customer_id").withColumn("place", F.row_number().over(by_size))
    large = ranked.where(F.col("place") < min_buyers).groupBy("item_id").agg(F.collect_list("customer_id").alias("large"))
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_buyers)
    items = buyers.join(large, "item_id", "left").withColumn("large", F.coalesce("large", F.array().cast("array<string>")))
    items = materialize(items, f"{folder}/items")

    is_large = F.array_contains("large", F.col("customer_id")).alias("is_large")
    paired = materialize(bought.join(items, "item_id").select("customer_id", "item_id", is_large), f"{folder}/paired")
    others = paired.select("customer_id", F.col("item_id").alias("other_id"), F.col("is_large").alias("other_is_large"))
    # Two items that set the customer apart in neither list meet twice.
    once = F.col("other_is_large") | (F.col("item_id") < F.col("other_id"))
    pairs = paired.where("not is_large").join(others, "customer_id").where(once)
    pairs = pairs.groupBy(F.least("item_id", "other_id").alias("item_id"), F.greatest("item_id", "other_id").alias("other_id"))
    pairs = pairs.agg(F.count(F.lit(1)).alias("paired"), F.bool_or(~F.col("other_is_large")).alias("brought_up"))
    pairs = materialize(pairs.where("brought_up").drop("brought_up"), f"{folder}/pairs")

    other_items = items.select(F.col("item_id").alias("other_id"), F.col("buyers").alias("other_buyers"), F.col("large").alias("other_large"))
    both = F.col("paired") + F.size(F.array_intersect("large", "other_large"))
    counted = pairs.join(items, "item_id").join(other_items, "other_id").withColumn("buyers_both", both)
    counted = counted.where(F.col("buyers_both") >= min_buyers)

    directions = F.array(
        F.struct("item_id", "other_id", "buyers", "other_buyers"),
        F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"), F.col("other_buyers").alias("buyers"), F.col("buyers").alias("other_buyers")),
    )
    rules = counted.select("buyers_both", F.inline(directions))
    return rules.select(
        "item_id",
        "other_id",
        "buyers_both",
        (F.col("buyers_both") / F.col("buyers")).alias("confidence"),
        (F.col("buyers_both") * F.lit(float(customers.count())) / (F.col("buyers") * F.col("other_buyers"))).alias("lift"),
    )
