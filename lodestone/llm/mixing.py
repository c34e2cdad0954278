"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target number of words, and
target over size is its repetition rate. A document is emitted floor(rate)
times, plus once more when its hash draw falls under the fraction of the rate.
The draw is seeded, so reruns agree.

Independent draws miss the target by the luck of a few long documents. The
threshold on the draws is therefore set where the words of the documents
drawn so far come closest to the words that the fraction asks for, which is
the fraction itself up to that luck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source of ``sizes`` (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source;
    what is above goes to the others by weight. One row per source is sorted
    in one place; all rows of the corpus are summed before that.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = per_source.withColumn("weight", weight).withColumn("full_at", F.col("source_size") * most / F.col("weight"))
    # Sources fill up in the order of full_at, the level (words per weight) at
    # which they reach their limit. The common level is the first one at which
    # the full sources and the level of all others together make the total.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        ranked.withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("used", F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("used")) / F.col("open"))
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    limit = F.col("source_size") * most
    return levels.select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("weight") * F.col("common"), limit)).cast("double").alias("target")
    )


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text_hash"))


def _bucket(draw: Column) -> Column:
    """The first ten bits. They order the draws; inside a bucket all draws have the same sign."""
    return F.shiftrightunsigned(draw, 54)


def repetition_plan(
    sizes: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How to repeat the documents of each source: one row per source.

    ``sizes`` has doc_id, text_hash, source and size (words); it is read several
    times, so pass a stored table. The hash tells rows without ids apart. See :func:`source_targets` for the parameters.
    """
    drawn = sizes.select("source", F.coalesce("size", F.lit(0)).alias("size"), _draw(seed).alias("draw"))
    drawn = drawn.withColumn("bucket", _bucket(F.col("draw")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(drawn, weights, share, most).withColumn("base", F.floor(rate + 1e-12).cast("int"))
    extra = F.greatest(F.col("target") - F.col("base") * F.col("source_size"), F.lit(0.0))
    t = targets.withColumn("extra", extra).alias("t")

    # The bucket of draws in which the running sum of words reaches `extra`.
    along = Window.partitionBy("source").orderBy("bucket")
    b = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    b = b.withColumn("reached", F.sum("words").over(along)).alias("b")
    crossing = (
        b.join(t, F.col("b.source").eqNullSafe(F.col("t.source")))
        .where((F.col("reached") - F.col("words") < F.col("extra")) & (F.col("reached") >= F.col("extra")))
        .select("b.source", "b.bucket", (F.col("extra") - F.col("reached") + F.col("words")).alias("missing"))
        .alias("c")
    )
    # Inside that bucket, the draw after which the sum is nearest to it.
    i = (
        drawn.alias("d")
        .join(crossing, F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.bucket") == F.col("c.bucket")))
        .groupBy("d.source", "d.bucket", "draw", "missing")
        .agg(F.sum("size").alias("words"))
        .withColumn("reached", F.sum("words").over(Window.partitionBy("source").orderBy("draw")))
        .withColumn("last", F.when(F.col("reached") - F.col("words") / 2 <= F.col("missing"), F.col("draw")))
        .groupBy("source", "bucket")
        .agg(F.max("last").alias("last"))
        .alias("i")
    )
    return t.join(i, F.col("t.source").eqNullSafe(F.col("i.source")), "left").select(
        "t.source", "source_size", "target", "base", "extra", "bucket", "last"
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` (double) and ``copies`` (int) by a :func:`repetition_plan`.

    ``copies`` says how often the mix takes the document; :func:`repeated`
    emits the copies. ``docs`` needs doc_id, source and text_hash as the plan's
    sizes had them. Rows equal in doc_id and text share a draw, so repeated rows
    are taken alike. Null sources form a source of their own. An empty table
    stays empty, and existing columns of these names are replaced.
    """
    added = ("source_size", "target", "copies")
    plan = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    p, draw = F.col("_plan"), _draw(seed)
    inside = (_bucket(draw) == p["bucket"]) & F.coalesce(draw <= p["last"], F.lit(False))
    taken = (p["extra"] > 0) & (p["bucket"].isNull() | (_bucket(draw) < p["bucket"]) | inside)
    return (
        docs.drop(*added)
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({"source_size": p["source_size"], "target": p["target"], "copies": p["base"] + taken.cast("int")})
        .drop("_source", "_plan")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` as often as its ``copies`` says, without that column."""
    times = F.array_repeat(F.lit(0), F.col("copies"))
    return mixed.withColumn("_copy", F.explode(times)).drop("_copy", "copies")
