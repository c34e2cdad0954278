"""Similar-set search by banded MinHash (locality-sensitive hashing).

Each set gets ``bands * rows`` min-hashes of its members (built-in
``xxhash64`` with a different seed per hash). Two sets become candidates
when all ``rows`` min-hashes of some band agree, which happens with
probability 1 - (1 - J^rows)^bands for Jaccard similarity J: about 0.97 at
J = 0.6 and 0.04 at J = 0.2 for the defaults. Only candidates are compared,
exactly, by joining their members; no pair of sets is enumerated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(pairs: DataFrame, bands: int = 25, rows: int = 4, threshold: float = 0.5) -> DataFrame:
    """(a, b, jaccard) for set pairs a < b found as candidates with exact Jaccard >= ``threshold``.

    ``pairs`` has columns key (the set) and member.
    """
    sets = pairs.select("key", "member").distinct()
    # All least hashes of a set come from one aggregation, so its members are neither repeated nor shuffled.
    least = [F.min(F.xxhash64(F.lit(h), F.col("member"))).alias(f"_{h}") for h in range(bands * rows)]
    bucket = lambda band: F.xxhash64(*[f"_{h}" for h in range(band * rows, (band + 1) * rows)])
    banded = sets.groupBy("key").agg(*least).select(
        "key", F.posexplode(F.array(*[bucket(band) for band in range(bands)])).alias("band", "bucket")
    )
    left = banded.select(F.col("key").alias("a"), "band", "bucket")
    right = banded.select(F.col("key").alias("b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()

    sizes = sets.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    common = (
        candidates.join(sets.select(F.col("key").alias("a"), "member"), "a")
        .join(sets.select(F.col("key").alias("b"), "member"), ["b", "member"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    scored = (
        common.join(sizes.select(F.col("key").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("key").alias("b"), F.col("n").alias("nb")), "b")
        .select("a", "b", (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("jaccard"))
    )
    return scored.filter(F.col("jaccard") >= threshold)
