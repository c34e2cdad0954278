"""Ad auction jobs over ``bid_lines``, ``search_events`` and ``product_blocks``.

Keyword click rates come from product titles and sales ranks; bids from the
advertiser lines; searches from the search event table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodestone.io import materialize, read_table, read_table_stream, run_dir
from lodestone.operators import ads as A
from lodestone.operators.retail import keyword_click_rates as click_rates_of
from lodestone.plans.retail import KEYWORD_CLICK_RATES_SQL, products
from lodestone.sources.bids import parse_bids
from lodestone.streaming.ads import read_served, run_allocation_stream

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
    ]
)


def bid_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid bid of each advertiser's last line."""
    return parse_bids(read_table(spark, base_dir, "bid_lines"))


def _bids(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.bids_with_click_rates(bid_ingest(spark, base_dir), click_rates_of(products(spark, base_dir)))


def bids_with_click_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bids with their keyword's click rate; keywords no title supports drop out."""
    return _bids(spark, base_dir)


def keyword_bidders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword: bid count, sorted bidder labels, total bid and click rate."""
    return A.keyword_bidders(_bids(spark, base_dir))


def ad_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct search with its winning bid, price and the winner's remaining budget."""
    searches = read_table(spark, base_dir, "search_events")
    out = run_dir(spark, "ad_allocation")
    A.allocate(searches, _bids(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def ad_campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each advertiser's report per keyword: demand, searches won and money spent."""
    bids = materialize(_bids(spark, base_dir), f"{run_dir(spark, 'ad_campaign_report')}/bids")
    served = run_dir(spark, "ad_campaign_report")
    return A.campaign_report(bids, materialize(A.allocate(read_table(spark, base_dir, "search_events"), bids), served))


def ad_allocation_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches served from a stream, with budgets kept between batches and restarts."""
    out = run_dir(spark, "ad_allocation_stream")
    searches = read_table_stream(spark, base_dir, "search_events", SEARCH_SCHEMA)
    # Stored once: every batch of the stream reads the bids again.
    bids = materialize(_bids(spark, base_dir), f"{out}/bids")
    run_allocation_stream(searches, bids, f"{out}/served", f"{out}/checkpoint")
    return read_served(spark, f"{out}/served")


# --- DuckDB statements of the same results ------------------------------------------------

_BID_LINES_SQL = """
WITH l AS (
  SELECT CASE WHEN contains(line, chr(9)) THEN split_part(line, chr(9), 1) ELSE line END AS client_id,
         CASE WHEN contains(line, chr(9)) THEN regexp_extract(line, '^[^\\t]*\\t(.*)$', 1) ELSE '' END AS rest,
         file_name, line_no
  FROM bid_lines
), last AS (SELECT client_id, arg_max(rest, (file_name, line_no)) AS rest FROM l GROUP BY client_id)
SELECT client_id, rest FROM last
"""

BID_INGEST_SQL = f"""
WITH last AS ({_BID_LINES_SQL}),
e AS (SELECT client_id,
             TRY_CAST(NULLIF(regexp_extract(rest, '(?:^|,)budget=([0-9]+)(?:,|$)', 1), '') AS DOUBLE) AS budget,
             list_filter(string_split(rest, ','), lambda x: regexp_matches(x, '^bid=(.+)\\|([0-9]+)$')) AS entries
      FROM last)
SELECT client_id, CAST(i AS INTEGER) AS bid_pos, regexp_extract(entries[i], '^bid=(.+)\\|([0-9]+)$', 1) AS keyword,
       budget, CAST(regexp_extract(entries[i], '^bid=(.+)\\|([0-9]+)$', 2) AS DOUBLE) AS bid
FROM (SELECT *, unnest(range(1, len(entries) + 1)) AS i FROM e)
"""

BIDS_WITH_CLICK_RATES_SQL = f"""
SELECT b.client_id, b.bid_pos, b.keyword, b.budget, b.bid, greatest(1.0, CAST(k.click_rate AS DOUBLE)) AS click_rate
FROM ({BID_INGEST_SQL}) b JOIN ({KEYWORD_CLICK_RATES_SQL}) k ON b.keyword = k.keyword
"""

KEYWORD_BIDDERS_SQL = f"""
SELECT keyword, count(*) AS n_bids,
       list_sort(list(client_id || '|' || CAST(bid_pos AS VARCHAR) || '|' || CAST(CAST(bid AS BIGINT) AS VARCHAR))) AS bidders,
       sum(bid) AS total_bid, max(click_rate) AS click_rate
FROM ({BIDS_WITH_CLICK_RATES_SQL}) GROUP BY keyword
"""
