"""Winnowed fingerprints of texts and how alike they are.

Every run of ``GRAM`` characters has a hash. Of each ``WINDOW`` neighbouring
runs the smallest hash is kept, the rightmost one on ties, with its position.
Two texts that share ``GRAM + WINDOW - 1`` characters in a row therefore keep
at least one hash in common, wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.llm.hashing import BASE, mix, powers

GRAM, WINDOW = 12, 8
#: Rows handed back at a time; fingerprints are several times as long as their texts.
ROWS = 500


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) of ``text`` and their positions, in order.

    A text shorter than ``gram`` is one run; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    gram = min(gram, len(codes))
    if not gram:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = powers(len(codes))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up * BASE, dtype=np.uint64, out=total[1:])
    n = len(codes) - gram + 1
    hashes = mix((total[gram:] - total[:n]) * down[:n]) >> np.uint64(32)
    # One number for both: the smallest hash wins, then the largest position.
    last = np.uint64(0xFFFFFFFF)
    least = hashes << np.uint64(32) | (last - np.arange(n, dtype=np.uint64))
    width = 1
    while width < min(window, n):
        step = min(width, min(window, n) - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    return kept >> np.uint64(32), (last - (kept & last)).astype(np.int64)


def as_string(hashes: np.ndarray, positions: np.ndarray) -> str:
    """16 hexadecimal digits for each kept hash: 8 of the hash, 8 of its position."""
    return np.column_stack([hashes, positions]).astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that both texts keep; two texts without any are alike."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def with_neighbour_rows(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``text`` in ranges of doc_id, each range followed by the row that comes after it.

    ``part`` numbers the ranges and ``guest`` marks the added rows; the last
    range gets the first row of all. Rows without doc_id come last. Only the
    bounds and the first id of each range, a few per partition, leave the
    executors.
    """
    quantiles = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    bounds = sorted(set(quantiles))
    part = F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(_bucket(bounds, 0, len(bounds)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("part", part)
    by_part = Window.orderBy("part")
    first = (
        rows.groupBy("part")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("host", F.coalesce(F.lag("part").over(by_part), F.max("part").over(Window.partitionBy())))
        .select(F.col("part").alias("_part"), "first_id", "host")
    )
    # At most parts + 1 rows, so every task may hold them.
    guests = rows.join(
        F.broadcast(first), (F.col("part") == F.col("_part")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    ).groupBy("host", "doc_id").agg(F.min("text").alias("text"))
    return rows.withColumn("guest", F.lit(False)).unionByName(
        guests.select("doc_id", "text", F.col("host").alias("part"), F.lit(True).alias("guest"))
    )


def _bucket(bounds: list[float], low: int, high: int):
    """Number of ``bounds`` at or below doc_id, as a search tree of comparisons."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(F.col("doc_id") < F.lit(int(bounds[middle])), _bucket(bounds, low, middle)).otherwise(
        _bucket(bounds, middle + 1, high)
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, and compare both with their neighbours.

    The next document is the one after it by doc_id, then text; the first
    follows the last. In the edited text the last half (rounded down) of the
    characters gives way to as many from the start of the next document, or all
    it has. Null texts count as empty. Repeated rows are documents of their own.

    Columns: doc_id, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, and likeness ``near_edited`` and ``near_next``.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_chars", T.LongType()),
            T.StructField("edited", T.StringType()),
            T.StructField("fingerprint", T.StringType()),
            T.StructField("edited_fingerprint", T.StringType()),
            T.StructField("near_edited", T.DoubleType()),
            T.StructField("near_next", T.DoubleType()),
        ]
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(found: list[tuple], like: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(found, columns=schema.names).astype({"doc_id": like["doc_id"].dtype})

        waiting = None  # id, text and kept hashes of the row before
        for batch in batches:
            found = []
            for doc_id, text, guest in zip(batch["doc_id"], batch["text"], batch["guest"]):
                own = winnow(text)
                if waiting is not None:
                    before_id, before, kept = waiting
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    new = winnow(edited)
                    found.append(
                        (before_id, len(before), edited, as_string(*kept), as_string(*new), likeness(kept[0], new[0]), likeness(kept[0], own[0]))
                    )
                waiting = None if guest else (doc_id, text, own)
                if len(found) == ROWS:
                    yield frame(found, batch)
                    found = []
            yield frame(found, batch)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Several ranges for each task even out their sizes.
    rows = with_neighbour_rows(docs, parts=4 * tasks).repartition(tasks, "part")
    ordered = rows.sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_last(), "text")
    return ordered.select("doc_id", "text", "guest").mapInPandas(compare, schema)
