"""Find all texts that share most of their five-word shingles.

Candidates come from forests of MinHash prefixes. Each tree orders the texts by a
sequence of minimum hashes, and texts with a common prefix are candidates. The
prefix is shortened only until a pair at the wanted similarity shares one in some
tree with the wanted recall. Where very many texts have a prefix in common, most
of them share a passage but are not alike; they go on to a forest of more trees,
which allows longer prefixes at the same recall. What is still together in the
last one is compared as it is.

Texts that share keys are numbered next to each other and cut into blocks of
one size, where a long text takes the room of several. All texts of two blocks
that have a key in common are compared with each other on their full shingle
sets, so no candidate pair is left out and no task holds more than two blocks. A block returns one row per linked text, not
one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.io import materialize
from lodestone.llm.hashing import BASE, mix, shingle_hashes
from lodestone.operators.ordering import number_in_order

SHINGLE = 5


#: Places in one block, and shingles that fit in one place. A block holds 8 MB of hashes and its longest text at most.
BLOCK, PLACE = 256, 4096
#: Trees and longest prefixes of the forests, and how many texts may share a prefix before they go on to the next.
FORESTS, CROWD = ((20, 8), (60, 16), (240, 32)), 256


def prefix_length(similarity: float, recall: float, trees: int, longest: int) -> int:
    """Shorten prefixes from ``longest`` until a pair shares one with ``recall``."""
    for length in range(longest, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't find pairs at similarity {similarity} with recall {recall}")


def prefix_keys(shingles: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One hash for each tree."""
    factors = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(trees * length, 2**64 - 1, dtype=np.uint64)
    step = max(1, (1 << 18) // len(factors))
    for i in range(0, len(shingles), step):
        least = np.minimum(least, (shingles[i : i + step, None] * factors).min(axis=0))
    keys = mix(np.arange(trees, dtype=np.uint64))
    for column in least.reshape(trees, length).T:
        keys = mix(keys * BASE + column)
    return keys


def _signed(docs: DataFrame, trees: int, length: int) -> DataFrame:
    """doc_id, ``node`` (digest of the text), ``keys`` and ``room`` (places) of each text with words; others have a null node."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(text.as_py() or "", SHINGLE) for text in batch.column(2)]
            keys = [prefix_keys(s, trees, length) if len(s) else np.empty(0, np.uint64) for s in found]
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
            nodes = [node if len(s) else None for node, s in zip(batch.column(1).to_pylist(), found)]
            room = pa.array([1 + len(s) // PLACE for s in found], pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(nodes, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), room],
                names=["doc_id", "node", "keys", "room"],
            )

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("node", T.BinaryType()),
            T.StructField("keys", T.ArrayType(T.LongType())),
            T.StructField("room", T.IntegerType()),
        ]
    )
    return docs.select("doc_id", _node(), "text").mapInArrow(sign, schema)


def _node():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("node")


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` has in common with each of ``b``; if both are one list, its diagonal means nothing."""
    sizes = [len(x) for x in (*a, *b)]
    values, places = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    owners, split = np.repeat(np.arange(len(sizes)), sizes), sum(sizes[: len(a)])
    in_a, in_b = (np.bincount(part, minlength=len(values)) for part in (places[:split], places[split:]))
    # Values of a single text are most of them and add nothing.
    wanted = in_a > 1 if a is b else (in_a > 0) & (in_b > 0)
    owners, places = owners[wanted[places]], (np.cumsum(wanted) - 1)[places[wanted[places]]]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    found, width = np.zeros((len(a), len(b)), dtype=np.float32), 4096
    for start in range(0, int(wanted.sum()), width):
        low, high = np.searchsorted(places, [start, start + width])
        has = np.zeros((len(sizes), width), dtype=np.float32)
        has[owners[low:high], places[low:high] - start] = 1
        found += has[: len(a)] @ has[len(a) :].T
    return found


def block_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """``node``, ``root`` and ``n_links`` of the texts linked between two blocks, or within one.

    ``rows`` has ``node``, ``block`` and ``shingles``. ``root`` is one text for
    all that are linked with each other over any path here.
    """
    rows = rows.sort_values(["block", "node"])
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    n = int((rows["block"] == rows["block"].iloc[0]).sum())
    a = sets[:n]
    b = sets[n:] or a
    both = common_counts(a, b).astype(np.float64)
    if a is b:
        np.fill_diagonal(both, 0)
    alike = both / (np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - both) >= similarity
    if a is b:
        linked = alike
    else:
        linked = np.zeros((len(sets), len(sets)), dtype=bool)
        linked[:n, n:], linked[n:, :n] = alike, alike.T
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():
        before, root = root, np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
    nodes, n_links = rows["node"].to_numpy(), linked.sum(axis=1)
    return pd.DataFrame({"node": nodes, "root": nodes[root], "n_links": n_links})[n_links > 0]


@F.pandas_udf(T.BinaryType())
def shingle_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_hashes(text or "", SHINGLE).tobytes() for text in texts], dtype="object")


def possible_members(rows: DataFrame, nodes: DataFrame, bits: int = 1 << 25) -> DataFrame:
    """``rows`` without most of those whose ``node`` is not in ``nodes``; every one that is in it stays.

    Each node sets one of ``bits`` bits, so that what is broadcast has a fixed
    size (4 MB). Where nodes fill it, more rows pass; a join has to follow.
    """
    block = 8 * 4096  # Spark's bitmaps have 4096 bytes
    place = F.pmod(F.xxhash64("node"), F.lit(bits))
    bitmaps = nodes.groupBy(F.floor(place / block).alias("_block")).agg(F.bitmap_construct_agg(place % block).alias("_bits"))
    at = rows.withColumns({"_block": F.floor(place / block), "_place": (place % block).cast("int")})
    is_set = F.expr("bit_get(cast(conv(hex(substr(_bits, _place div 8 + 1, 1)), 16, 10) as int), _place % 8) = 1")
    return at.join(F.broadcast(bitmaps), "_block").where(is_set).select(*rows.columns)


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node it is linked with over any path.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. Stars come out
    after a logarithmic number of rounds; each round is a written table.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = materialize(edges, f"{folder}/0")
    state, step = None, 0
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if new == state:
            return edges
        state, step = new, step + 1
        both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).union(edges.select("root", "node"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("node"), F.col("m").alias("root"))
        edges = smaller.union(least.select("u", "m")).distinct()
        edges = materialize(edges, f"{folder}/{step}")


def least_nearby(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node at most two links away.

    Linked texts mostly get one root, which is enough to bring them together;
    :func:`components` is exact.
    """
    a, b = links.columns
    both = links.union(links.select(b, a)).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("other"), F.least("node", "least").alias("root"))
    return both.join(least, "other").groupBy("node").agg(F.min("root").alias("root"))


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of ``nodes``; other texts and all but one copy of each are left out before rows move."""
    texts = possible_members(docs.select(_node(), F.coalesce("text", F.lit("")).alias("text")), nodes)
    return texts.groupBy("node").agg(F.first("text").alias("text")).join(nodes, "node", "left_semi")


def _sharing(signed: DataFrame) -> DataFrame:
    """``key`` and ``node`` of all prefixes that two texts have at least."""
    rows = signed.where("node is not null").select("node", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.min(F.xxhash64("node")).alias("low"), F.max(F.xxhash64("node")).alias("high"))
    return rows.join(shared.where("low != high"), "key").select("key", "node").distinct()


def prefix_members(docs: DataFrame, signed: DataFrame, folder: str, similarity: float, recall: float) -> DataFrame:
    """``key`` and ``node`` of candidates over all forests; ``signed`` has the prefixes of the first."""
    found = None
    for i in range(len(FORESTS)):
        members = materialize(_sharing(signed), f"{folder}/{i}/members")
        crowded = members.groupBy("key").count().where(F.col("count") > CROWD).select("key")
        crowded = materialize(crowded, f"{folder}/{i}/crowded")
        is_last = i + 1 == len(FORESTS) or crowded.isEmpty()
        kept = members if is_last else members.join(crowded, "key", "left_anti")
        found = kept if found is None else found.union(kept)
        if is_last:
            return materialize(found, f"{folder}/members") if i else found
        # Both texts of a pair that met only here go on.
        nodes = materialize(members.join(crowded, "key", "left_semi").select("node").distinct(), f"{folder}/{i}/nodes")
        texts = _texts_of(docs, nodes).withColumn("doc_id", F.lit(0))
        trees, longest = FORESTS[i + 1]
        signed = materialize(_signed(texts, trees, prefix_length(similarity, recall, trees, longest)), f"{folder}/{i + 1}/signed")


def in_blocks(near: DataFrame, long: DataFrame) -> DataFrame:
    """``node`` and ``block`` of ``near`` (node, root), with texts of one root side by side.

    ``long`` has ``node`` and ``room`` of the texts that take more than one place.
    """
    taken = F.explode(F.sequence(F.lit(1), F.coalesce("room", F.lit(1)))).alias("taken")
    rows = near.join(long, "node", "left").select("root", "node", taken)
    places = number_in_order(rows, [F.col("root"), F.col("node"), F.col("taken")], "place").where("taken = 1")
    return places.select("node", F.floor((F.col("place") - 1) / BLOCK).alias("block"))


def near_duplicates(docs: DataFrame, folder: str, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, ``node``, ``root``, ``class_id`` and ``n_links``.

    Documents whose sets of five-word shingles have a Jaccard similarity of at
    least ``similarity`` are linked, and linked documents are in one class,
    named by its least doc_id. A text of fewer than five words is one shingle.
    ``root`` is the node of one text of the class. It tells classes apart where
    documents have no doc_id or share one.
    ``node`` is a digest of the text, so equal texts share a node, and
    ``n_links`` counts the links from that node to all other texts. Texts
    without words (null, empty, white space) have no node, no links and a class
    of their own. Rows may repeat; each comes back. ``folder`` is a new folder
    that all executors reach, for intermediate tables.
    """
    trees, longest = FORESTS[0]
    signed = materialize(_signed(docs, trees, prefix_length(similarity, recall, trees, longest)), f"{folder}/signed")
    members = prefix_members(docs, signed, f"{folder}/forests", similarity, recall)
    texts = _texts_of(docs, members.select("node").distinct())

    # Candidates stand next to each other, so that few blocks have keys in common.
    first = members.groupBy("key").agg(F.min("node").alias("first"))
    near = least_nearby(members.join(first, "key").where("node != first").select("first", "node").distinct())
    long = signed.where("node is not null and room > 1").select("node", "room").distinct()
    places = materialize(in_blocks(near, long), f"{folder}/places")
    held = materialize(members.join(places, "node").select("key", "block").distinct(), f"{folder}/held")
    pairs = held.join(held.toDF("key", "other"), "key").where("block <= other").select("block", "other").distinct()
    pairs = pairs.select(F.col("block").alias("a"), F.col("other").alias("b"))
    pairs = pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    sets = texts.join(places, "node").select("node", "block", shingle_bytes("text").alias("shingles"))
    sets = materialize(sets, f"{folder}/sets")
    links = sets.join(pairs, "block").groupBy("a", "b").applyInPandas(
        lambda rows: block_links(rows, similarity), "node binary, root binary, n_links bigint"
    )
    links = materialize(links, f"{folder}/links")

    classes = components(links.where("node != root").toDF("a", "b", "n_links"), f"{folder}/classes")
    ends = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    rows = signed.select("doc_id", "node").join(classes, "node", "left").join(ends, "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    names = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "root", "left").select(
        "doc_id",
        "node",
        "root",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of ``found`` (see :func:`near_duplicates`), and every row without words."""
    first = F.min(F.struct("doc_id", "node")).alias("first")
    kept = found.where("node is not null").groupBy("root").agg(first).select(
        F.col("first.doc_id").alias("_kept_id"), F.col("first.node").alias("_kept_node")
    )
    has_words = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = docs.withColumn("_node", _node())
    matched = rows.where(has_words).join(
        kept, (F.col("_node") == F.col("_kept_node")) & F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi"
    )
    return matched.dropDuplicates(["_node", "doc_id"]).unionByName(rows.where(~has_words)).drop("_node")
