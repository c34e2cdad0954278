"""Product metadata blocks.

A block is a run of ``key: value`` lines (``Id``, ``ASIN``, ``title``,
``group``, ``salesrank``, ``similar: <n> <ASIN>...``, ``categories``) ending
with ``reviews:`` and one line per review (date, ``cutomer:`` or
``customer:`` id, ``rating:``, ``votes:``, ``helpful:``). Files on disk are
split into blocks by :func:`lodestone.sources.files.read_records` with a
blank-line separator; :func:`parse_products` works on one block per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("votes", T.IntegerType()),
            T.StructField("helpful", T.IntegerType()),
        ]
    )
)

_BLANKS = "^[ \\t\\r]+|[ \\t\\r]+$"
_REVIEW = (
    "(?:cutomer|customer):[ \\t]*([^ \\t\\r\\n]+)[ \\t]+rating:[ \\t]*(-?[0-9]+)[ \\t]+"
    "votes:[ \\t]*(-?[0-9]+)[ \\t]+helpful:[ \\t]*(-?[0-9]+)"
)


def block_value(block: Column, key: str) -> Column:
    """Trimmed value of the first ``key:`` line of the block (key trimmed), null if absent."""
    pattern = f"(?md)^[ \\t]*{key}[ \\t]*:([^\\n]*)"
    value = F.regexp_replace(F.regexp_extract(block, pattern, 1), _BLANKS, "")
    return F.when(block.rlike(pattern), value)


def parse_products(blocks: DataFrame, block_col: str = "block") -> DataFrame:
    """(item_id, title, item_group, salesrank, similar, reviews) per block."""
    block = F.col(block_col)
    rank_text = block_value(block, "salesrank")
    similar_tokens = F.split(F.coalesce(block_value(block, "similar"), F.lit("")), "[ \\t]+", -1)
    similar = F.filter(F.slice(similar_tokens, 2, 1 << 30), lambda s: s != "")
    after_reviews = F.regexp_extract(block, "(?msd)^[ \\t]*reviews[ \\t]*:[^\\n]*\\n(.*)", 1)

    def field(i: int) -> Column:
        return F.regexp_extract_all(after_reviews, F.lit(_REVIEW), i)

    zipped = F.arrays_zip(field(1).alias("c"), field(2).alias("r"), field(3).alias("v"), field(4).alias("h"))
    reviews = F.transform(
        zipped,
        lambda z: F.struct(
            z["c"].alias("customer_id"),
            z["r"].try_cast("int").alias("rating"),
            z["v"].try_cast("int").alias("votes"),
            z["h"].try_cast("int").alias("helpful"),
        ),
    )
    return blocks.select(
        block_value(block, "ASIN").alias("item_id"),
        block_value(block, "title").alias("title"),
        block_value(block, "group").alias("item_group"),
        F.when(rank_text.rlike("^-?[0-9]+$"), rank_text.try_cast("int")).alias("salesrank"),
        similar.alias("similar"),
        reviews.cast(REVIEW_TYPE).alias("reviews"),
    )
