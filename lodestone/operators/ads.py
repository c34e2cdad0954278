"""Keyword ad auctions with budgets (the balance rule of Mehta, Saberi,
Vazirani and Vazirani, "AdWords and Generalized Online Matching", 2007).

Each bid row has its own remaining budget. A keyword's searches are served
one at a time in (ts, search_id) order: among bids with 0 < bid <= remaining,
the highest ``bid * click_rate * (1 - exp(-remaining / budget))`` wins (ties
to the greatest (client_id, bid_pos)) and pays its bid.

The winner does not depend on the search itself, only on how many searches of
the keyword came before. :func:`allocate` therefore works out the winners of a
keyword from its bids alone, numbers all searches in order, and joins the two
by that number. No task holds all searches of a keyword.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.io import ship_package
from lodestone.operators.ordering import number_in_order

ALLOCATION_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("bid_pos", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("remaining", T.DoubleType()),
    ]
)


def bids_with_click_rates(bids: DataFrame, click_rates: DataFrame) -> DataFrame:
    """Bids joined to their keyword's click rate (at least 1); unsupported keywords drop out."""
    rates = click_rates.select("keyword", F.greatest(F.lit(1.0), F.col("click_rate").cast("double")).alias("click_rate"))
    return bids.join(rates, "keyword").select("client_id", "bid_pos", "keyword", "budget", "bid", "click_rate")


def keyword_bidders(bids: DataFrame) -> DataFrame:
    """(keyword, n_bids, bidders, total_bid, click_rate) with 'client|pos|bid' strings sorted."""
    label = F.concat_ws("|", "client_id", F.col("bid_pos").cast("string"), F.col("bid").cast("bigint").cast("string"))
    return bids.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_bids"),
        F.array_sort(F.collect_list(label)).alias("bidders"),
        F.sum("bid").alias("total_bid"),
        F.max("click_rate").alias("click_rate"),
    )


def packed_bids(bids: DataFrame) -> DataFrame:
    """(keyword, bids array) with each keyword's bids in a fixed order.

    ``bids`` may say what is ``remaining`` of a budget; where it does not, the whole budget is.
    """
    left = F.coalesce("remaining", "budget") if "remaining" in bids.columns else F.col("budget")
    bid = F.struct("client_id", "bid_pos", "budget", "bid", "click_rate", left.alias("remaining"))
    return bids.where("keyword is not null").groupBy("keyword").agg(F.array_sort(F.collect_list(bid)).alias("bids"))


class KeywordBudgets:
    """Remaining budgets of one keyword's bids and the rule that serves a search.

    ``bids`` is a value of :func:`packed_bids` inside a pandas function.
    """

    def __init__(self, bids):
        rows = pd.DataFrame(
            [b.asDict() if hasattr(b, "asDict") else dict(b) for b in bids],
            columns=["client_id", "bid_pos", "budget", "bid", "click_rate", "remaining"],
        )
        # Sorted by (client_id, bid_pos) descending, so the first of equal
        # scores is the greatest key.
        rows = rows.sort_values(["client_id", "bid_pos"], ascending=False, kind="stable")
        self.client = rows["client_id"].to_numpy(dtype=object)
        self.pos = rows["bid_pos"].to_numpy(dtype=np.int64)
        self.budget = rows["budget"].to_numpy(dtype=np.float64)
        self.bid = rows["bid"].to_numpy(dtype=np.float64)
        self.rate = rows["click_rate"].to_numpy(dtype=np.float64)
        self.remaining = rows["remaining"].to_numpy(dtype=np.float64, copy=True)

    def serve(self) -> tuple[str, int, float, float] | None:
        """Charge the winning bid of one search; None when no bid is eligible."""
        with np.errstate(invalid="ignore", divide="ignore"):
            eligible = (self.bid > 0) & (self.bid <= self.remaining)
            if not eligible.any():
                return None
            score = self.bid * self.rate * (1.0 - np.exp(-self.remaining / self.budget))
        score = np.where(eligible, score, -np.inf)
        i = int(np.argmax(score))
        self.remaining[i] -= self.bid[i]
        return self.client[i], int(self.pos[i]), float(self.bid[i]), float(self.remaining[i])


#: Winners handed on together.
CHUNK = 1 << 16


def _winners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Winning bids of the searches numbered from ``first``, until no bid can pay or the searches end."""

    def frame(found: list[tuple]) -> pd.DataFrame:
        rows = pd.DataFrame(found, columns=["number", "client_id", "bid_pos", "price", "remaining"])
        return rows.astype({"number": "int64", "bid_pos": "int32", "price": "float64", "remaining": "float64"})

    for batch in batches:
        for first, n, bids in zip(batch["first"], batch["n_searches"], batch["bids"]):
            budgets, found = KeywordBudgets(bids), []
            for number in range(int(first), int(first) + int(n)):
                won = budgets.serve()
                if won is None:
                    break
                found.append((number, *won))
                if len(found) == CHUNK:
                    yield frame(found)
                    found = []
            yield frame(found)


def allocate(searches: DataFrame, bids: DataFrame) -> DataFrame:
    """One row per distinct search: the winning bid, its price and the winner's remaining budget.

    ``searches`` has search_id, ts, keyword (repeated rows count once);
    ``bids`` has client_id, bid_pos, keyword, budget, bid, click_rate and, where
    searches were served before, what is ``remaining`` of the budget. A null
    keyword matches nothing.
    """
    spark = searches.sparkSession
    ship_package(spark)
    distinct = searches.dropDuplicates(["search_id"]).select("keyword", "ts", "search_id")
    numbered = number_in_order(distinct, [F.col("keyword"), F.col("ts"), F.col("search_id")], "number")
    keywords = numbered.groupBy("keyword").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n_searches"))
    # A given number of partitions: the rows are few and small, their work is not.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = packed_bids(bids).join(keywords, "keyword").repartition(tasks, "keyword")
    won = asked.select("first", "n_searches", "bids").mapInPandas(
        _winners, "number long, client_id string, bid_pos int, price double, remaining double"
    )
    return numbered.join(won, "number", "left").select(*ALLOCATION_SCHEMA.fieldNames())


def campaign_report(bids: DataFrame, served: DataFrame) -> DataFrame:
    """(client_id, keyword, bids, searches, won, unserved, spent, won_share) for every client and keyword with a bid.

    ``served`` is a result of :func:`allocate`. Bids that won nothing count too;
    ``won_share`` is null for a keyword nobody searched.
    """
    demand = served.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("client_id").isNull()).alias("unserved")
    )
    won = served.where("client_id is not null").groupBy("client_id", "keyword").agg(
        F.count(F.lit(1)).alias("won"), F.sum("price").alias("spent")
    )
    placed = bids.groupBy("client_id", "keyword").agg(F.count(F.lit(1)).alias("bids"))
    report = placed.join(demand, "keyword", "left").join(won, ["client_id", "keyword"], "left")
    return report.fillna(0, ["searches", "won", "unserved", "spent"]).select(
        "client_id", "keyword", "bids", "searches", "won", "unserved", "spent",
        F.when(F.col("searches") > 0, F.col("won") / F.col("searches")).alias("won_share"),
    )
