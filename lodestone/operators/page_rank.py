"""Importance of pages in a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.io import materialize

#: Links of one page that are handled at one place.
SLICE = 100_000
#: Times that scores are passed on before they are stored.
STEPS = 4


def page_rank(links: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(url, rank) of every page at either end of ``links`` (src, dst; repeats count once).

    A page passes ``damping`` of its rank on to the pages it links to, in equal
    parts. Pages without links pass it on to all pages alike, and the rest is
    spread evenly. Ranks add up to 1.

    What pages without links pass on is the same for every page, so it only
    scales the ranks, which are worked out without it and divided by their sum
    at the end. What a page passes to itself is solved at once. Scores start at 1
    and only grow. The rounds end when no score has grown by more than a share
    that keeps the error of every rank near ``tolerance``, however many that
    takes. Only pages with links of their own take part in them. The links of a
    page with very many are spread over slices, and those to one page are added
    up before they meet.
    """
    pairs = materialize(links.select("src", "dst").distinct(), f"{folder}/pairs")
    pages = pairs.select(F.col("src").alias("url")).union(pairs.select("dst")).distinct()
    pages = materialize(pages.withColumn("id", F.monotonically_increasing_id()), f"{folder}/pages")
    edges = pairs.join(pages.toDF("src", "from"), "src").join(pages.toDF("dst", "to"), "dst").select("from", "to")
    edges = materialize(edges, f"{folder}/edges")
    to_itself = F.max((F.col("from") == F.col("to")).cast("int"))
    sources = edges.groupBy("from").agg(F.count(F.lit(1)).alias("n_links"), to_itself.alias("own"))
    sources = sources.select("from", "n_links", F.ceil(F.col("n_links") / SLICE).alias("n_slices"), (damping * F.col("own") / F.col("n_links")).alias("own"))
    sources = materialize(sources, f"{folder}/sources")
    edges = edges.join(sources, "from").withColumn("slice", F.pmod(F.xxhash64("to"), "n_slices")).select("from", "to", "slice")
    edges = materialize(edges, f"{folder}/slices")
    inner = materialize(edges.where("from != to").join(sources.select(F.col("from").alias("to")), "to", "left_semi"), f"{folder}/inner")

    def passed_on(scores: DataFrame, along: DataFrame) -> DataFrame:
        slices = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_slices") - 1))
        parts = scores.select("from", slices.alias("slice"), (damping * F.col("score") / F.col("n_links")).alias("part"))
        return along.join(parts, ["from", "slice"]).groupBy("to").agg(F.sum("part").alias("received"))

    def received_by(table: DataFrame, column: str, received: DataFrame) -> DataFrame:
        joined = table.join(received.withColumnRenamed("to", column), column, "left")
        return joined.withColumn("received", F.coalesce("received", F.lit(0.0)))

    scores, turn, later = materialize(sources.withColumn("score", F.lit(1.0)), f"{folder}/scores/0"), 0, damping**STEPS
    while True:
        turn, new = turn + 1, scores
        for _ in range(STEPS):
            new = received_by(sources, "from", passed_on(new, inner))
            new = new.select(*sources.columns, ((1 + F.col("received")) / (1 - F.col("own"))).alias("score"))
        new = materialize(new, f"{folder}/scores/{turn}")
        both = new.join(scores.select("from", F.col("score").alias("old")), "from")
        growth = both.agg(F.max((F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        scores = new
        # Each time, at most this share of the last growth follows.
        if (growth or 0) * later / (1 - later) <= tolerance:
            break
    ranked = received_by(pages, "id", passed_on(scores, edges)).select("url", (1 + F.col("received")).alias("score"))
    ranked = materialize(ranked, f"{folder}/ranked")
    total = ranked.agg(F.sum("score")).first()[0] or 1.0
    return ranked.select("url", (F.col("score") / total).alias("rank"))
