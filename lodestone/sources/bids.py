"""Advertiser bid lines: ``<client>\\tbudget=<int>,bid=<keyword>|<int>,...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BID_ENTRY = "^bid=(.+)\\|([0-9]+)\\z"


def parse_bids(lines: DataFrame) -> DataFrame:
    """(client_id, bid_pos, keyword, budget, bid): one row per valid bid entry.

    The client is the text before the first tab; the rest splits at ','.
    ``budget`` is the integer after ``budget=`` (null if absent). Entries
    ``bid=K|N`` with non-empty K and all-digit N are bids, numbered from 1 in
    line order; other entries are skipped. A client listed on several lines
    keeps only its last line (highest file_name, then line_no).
    """
    has_tab = F.col("line").contains("\t")
    client = F.when(has_tab, F.substring_index(F.col("line"), "\t", 1)).otherwise(F.col("line"))
    rest = F.when(has_tab, F.regexp_extract(F.col("line"), "(?s)^[^\\t]*\\t(.*)", 1)).otherwise(F.lit(""))
    staged = lines.select(client.alias("client_id"), rest.alias("_rest"), "file_name", "line_no")
    last = staged.groupBy("client_id").agg(
        F.max_by(F.col("_rest"), F.struct("file_name", "line_no")).alias("_rest")
    )
    budget_text = F.regexp_extract(F.col("_rest"), "(?:^|,)budget=([0-9]+)(?:,|$)", 1)
    entries = F.filter(F.split(F.col("_rest"), ",", -1), lambda e: e.rlike(_BID_ENTRY))
    exploded = last.select(
        "client_id",
        F.when(budget_text != "", budget_text.try_cast("double")).alias("budget"),
        F.posexplode(entries).alias("_pos", "_e"),
    )
    return exploded.select(
        "client_id",
        (F.col("_pos") + 1).cast("int").alias("bid_pos"),
        F.regexp_extract(F.col("_e"), _BID_ENTRY, 1).alias("keyword"),
        "budget",
        F.regexp_extract(F.col("_e"), _BID_ENTRY, 2).try_cast("double").alias("bid"),
    )
