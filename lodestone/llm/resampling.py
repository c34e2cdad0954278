"""Draw the documents that look most like a target collection.

A text's features are its runs of one to three words, hashed into a fixed
number of buckets. Each bucket has a gain: the logarithm of how much more
frequent it is in the target than in the corpus. A document's weight is the sum
of the gains of its features. Gumbel noise, fixed by the document's id, turns
the choice of the highest scores into a draw without replacement in proportion
to the exponential of the weights.

The highest scores are found without sorting the corpus. Random rows serve as
pivots, every row is compared with them, and the exact counts below, at and
above each pivot narrow the range that holds the last score to draw. Only drawn
rows are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lodestone.io import materialize
from lodestone.operators.ordering import number_in_order

BUCKETS = 10_000
LONGEST_RUN = 3
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: What sorts rows from the first drawn to the last; ``row`` makes it unique.
KEY = ["below_best", "no_id", "doc_id", "n_features", "row"]


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 ``text``: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def feature_buckets(found: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words, joined by single spaces."""
    # A run's checksum goes on from that of the run without its last word.
    sums = list(map(crc32, found))
    spaced, parts = [b" " + word for word in found], [sums]
    for length in range(1, LONGEST_RUN):
        sums = list(map(crc32, spaced[length:], sums))
        parts.append(sums)
    return np.concatenate([np.array(part, dtype=np.int64) for part in parts]) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) lie in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(words(text.as_py() or b"")), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    found = np.zeros(BUCKETS, dtype=np.int64)
    # At most one row for each bucket.
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed frequency in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weighed(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of a text, as a struct."""

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text or b"")
            buckets = feature_buckets(found)
            rows.append((len(found), len(buckets), int(gains[buckets].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, the same for the same id and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _fixed(found: Row, rows: DataFrame) -> Column:
    """The key ``found`` as a constant of the types it has in ``rows``."""
    return F.struct(*[F.lit(found[name]).cast(rows.schema[name].dataType).alias(name) for name in KEY])


def kth_key(rows: DataFrame, k: int, pivots: int = 12) -> Row:
    """The ``k``-th smallest key (columns ``KEY``, a unique one for each row) of ``rows``.

    ``rows`` is read twice a round and should be stored. The expected number of
    rounds grows with the logarithm of their number.
    """
    key, low, high, turn = F.struct(*KEY), None, None, 0
    while True:
        turn += 1
        left = rows if low is None else rows.where(key > _fixed(low, rows))
        left = left if high is None else left.where(key < _fixed(high, rows))
        # Any rows of the range will do, so a hash picks them.
        drawn = left.orderBy(F.xxhash64("row", F.lit(turn)), "row").select(*KEY).limit(pivots).collect()
        counts = rows.agg(
            *[F.count_if(key < _fixed(found, rows)).alias(f"below_{i}") for i, found in enumerate(drawn)],
            *[F.count_if(key == _fixed(found, rows)).alias(f"at_{i}") for i, found in enumerate(drawn)],
        ).first()
        for i in sorted(range(len(drawn)), key=lambda i: counts[f"below_{i}"]):
            if counts[f"below_{i}"] >= k:
                high = drawn[i]
                break
            low = drawn[i]
            if counts[f"below_{i}"] + counts[f"at_{i}"] >= k:
                return low


def importance_resample(
    docs: DataFrame, target: DataFrame, folder: str, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Score every document of ``docs`` by its likeness to ``target`` and draw ``percent`` of 100 of them.

    Columns: doc_id, ``n_features``, ``weight``, ``score`` and ``rank``, which
    counts the drawn documents from the highest score on and is null for others.
    Documents of fewer than ``min_words`` words are scored but never drawn.

    ``docs`` has doc_id and text and ``target`` has text; other columns are
    ignored. Null texts count as empty. Equal scores go by doc_id, null last, and
    then by ``n_features``. Repeated rows are documents of their own with one
    score. An empty target gives gains as if each bucket were equally likely in
    it, and empty ``docs`` give no rows. ``folder`` is a new folder that all
    executors reach.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    found = docs.select("doc_id", weighed(F.col("text"), gains).alias("_found")).select("doc_id", "_found.*")
    scored = found.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumns(
        {"below_best": -F.col("score"), "no_id": F.col("doc_id").isNull(), "row": F.monotonically_increasing_id()}
    )
    scored = materialize(scored, f"{folder}/scored")
    long_enough = scored.where(F.col("n_words") >= min_words)
    k = long_enough.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    is_drawn = (F.col("n_words") >= min_words) & (F.struct(*KEY) <= _fixed(kth_key(long_enough, k), scored))
    drawn = number_in_order(scored.where(is_drawn), [F.col(name) for name in KEY], "rank")
    others = scored.where(~is_drawn).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return drawn.select(*columns, F.col("rank").cast("bigint")).unionByName(others)
