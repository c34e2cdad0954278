"""Link texts whose SimHash fingerprints differ in at most two bits.

Every fingerprint has a row in a distance table: its Hamming distances to a
list of reference fingerprints. Two fingerprints that differ in d bits have
distances that differ by at most d, whatever the reference. So a pair that
differs by more in any column is discarded, and only the rest is verified.

Nothing compares all rows of the table. One flipped bit moves a fingerprint by
exactly one in every column, and two linked fingerprints have one between them
that is one bit or less away from both. Each fingerprint is therefore put at its
own distances and at the 64 rows one flipped bit away, and only those that meet
at the same distances are compared. There are enough references that
fingerprints up to four bits apart never have equal distances, so a meeting
place holds at most 65 fingerprints near each other, however many copies and
near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestone.io import materialize
from lodestone.llm.hashing import BASE, mix
from lodestone.llm.near_duplicates import components

BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: Reference fingerprints; any fixed ones do that tell neighbours apart.
REFERENCES = mix(np.arange(1, 33, dtype=np.uint64))
_FACTORS = mix(np.arange(101, 101 + len(REFERENCES), dtype=np.uint64)) | np.uint64(1)


def simhash(text: bytes, size: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of UTF-8 ``text``: the majority of each bit over the hashes of its shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Shingles are ``size`` words joined by a space, repeats included; a shorter
    text is one shingle and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)])) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i : i + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(BITS[2 * ones > len(hashes)].sum())


def fingerprint(text: Column) -> Column:
    """:func:`simhash` of a text column as a signed long; null texts count as empty."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text or b"") for text in texts], dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def distance_table(fingerprints: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each reference."""
    return np.bitwise_count(fingerprints[:, None] ^ REFERENCES).astype(np.int64)


def meeting_places(fingerprints: np.ndarray) -> np.ndarray:
    """For each fingerprint 65 numbers that stand for rows of distances: its own, then with each bit flipped."""
    own = distance_table(fingerprints)
    # Flipping a bit brings a fingerprint nearer to the references that differ in it.
    differs = ((fingerprints[:, None] ^ REFERENCES)[:, None, :] & BITS[:, None]) != 0
    flipped = own[:, None, :] + np.where(differs, -1, 1)
    rows = np.concatenate([own[:, None, :], flipped], axis=1).astype(np.uint64)
    return mix((rows * _FACTORS).sum(axis=2, dtype=np.uint64) * BASE)


def _placed(fingerprints: DataFrame) -> DataFrame:
    """``place`` and ``fingerprint``, 65 rows for each input row."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(found), 1024):
                part = found[i : i + 1024]
                places = meeting_places(part.view(np.uint64)).view(np.int64)
                columns = [pa.array(places.ravel()), pa.array(np.repeat(part, places.shape[1]))]
                yield pa.record_batch(columns, names=["place", "fingerprint"])

    return fingerprints.select("fingerprint").mapInArrow(place, "place bigint, fingerprint bigint")


def links(fingerprints: DataFrame, most: int = 2) -> DataFrame:
    """Pairs ``a`` and ``b`` that join all ``fingerprints`` (distinct longs) with at most ``most`` (up to 2) differing bits.

    Linked fingerprints are always joined over some path of pairs, but not every
    linked pair is a row: of those that meet, each is paired with the least one it
    is linked with, so the rows grow with the fingerprints alone.
    """
    met = _placed(fingerprints).groupBy("place").agg(F.collect_list("fingerprint").alias("met")).where(F.size("met") > 1)
    near = lambda a: F.array_min(F.filter("met", lambda b: F.bit_count(a.bitwiseXOR(b)) <= most))
    pairs = met.select(F.explode(F.transform("met", lambda a: F.struct(near(a).alias("a"), a.alias("b")))).alias("pair"))
    return pairs.select("pair.*").where("a != b").distinct()


def near_copies(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the least doc_id that can be reached over links, the
    document's own included. Null texts count as empty; all texts without words
    have fingerprint 0 and are linked like others. Rows without doc_id are linked
    too but name no component; it is null where no row has an id. Repeated rows
    each come back, empty tables give none, and other columns are ignored.
    ``folder`` is a new folder that all executors reach.
    """
    found = materialize(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), f"{folder}/found")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), f"{folder}/distinct")
    roots = components(materialize(links(distinct), f"{folder}/links"), f"{folder}/components")
    named = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    named = named.withColumn("root", F.coalesce("root", "fingerprint"))
    ids = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(ids, "root").select("fingerprint", "component_id"), f"{folder}/named")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
