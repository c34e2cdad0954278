"""Statistics of the trie of all conversation prefixes.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns and cut into ranges, one for each task, so the conversations of a node
stand next to each other. Almost every node lies within one range, where one
pass over the sorted rows finishes it.

Only nodes on the way to the first conversation of a range, a splitter, can lie
in several ranges. The trie of the splitters, the skeleton, is sent to every
task: one path for each range. For its nodes the tasks return partial
aggregates, which are summed by node and then rolled up from the leaves of the
skeleton. However many conversations begin alike, no task reads more than its
range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.io import materialize, work_root

#: Bytes of one turn in a path.
TURN = 16
#: Rows handed back at a time, and conversation ids in one row of a list.
ROWS, IDS = 5000, 1000

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_FOUND = (
    "kind string, node bigint, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, place bigint"
)
_FOUND_ARROW = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _FOUND.split(", "))]
)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text sorted by turn (null first), role and text.

    Null roles and texts become empty. Rows without conv_id are one conversation.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _path(turns: Column) -> Column:
    """A digest of each turn, one after another."""
    digest = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    return F.unhex(F.array_join(F.transform(turns, digest), ""))


def _word_counts(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.size(F.array_remove(F.split(t["text"], r"[\x20\x09-\x0D]+"), "")))


class Skeleton:
    """The trie of the splitters. Nodes are numbers, the root 0, and a parent's is below its children's."""

    def __init__(self, splitters: Iterable[tuple[bytes, list[int]]]):
        self.children: list[dict[bytes, int]] = [{}]
        self.parent, self.depth, self.words = [None], [0], [0]
        for path, words in splitters:
            node = 0
            for depth, n_words in enumerate(words, 1):
                turn = path[(depth - 1) * TURN : depth * TURN]
                if turn not in self.children[node]:
                    self.children[node][turn] = len(self.parent)
                    self.children.append({})
                    self.parent.append(node)
                    self.depth.append(depth)
                    self.words.append(n_words)
                node = self.children[node][turn]

    def rolled_up(self, parts: dict[int, tuple]) -> list[tuple]:
        """Finished rows of all nodes from the summed parts: conv_id and the four counts by node."""
        nodes = range(len(self.parent))
        ids, convs, children, leaves, saved = ([parts[node][i] for node in nodes] for i in range(5))
        for node in reversed(nodes):
            children[node] += len(self.children[node])
            leaves[node] += not children[node]
            saved[node] += (convs[node] - 1) * self.words[node]
            if node:
                leaves[self.parent[node]] += leaves[node]
                saved[self.parent[node]] += saved[node]
        above = [None, *(ids[parent] for parent in self.parent[1:])]
        return list(zip(nodes, ids, self.depth, above, convs, children, leaves, saved))


class _Open:
    """A node whose conversations are being read. ``shared`` is its number in the skeleton, if it has one."""

    def __init__(self, words: int, shared: int | None):
        self.words, self.shared = words, shared
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[str] = []
        self.digest = hashlib.sha256()
        self.n_ends = 0
        self.finished: list[tuple] = []  # children that wait for conv_id; all in this range, as the node is

    def count(self, conv_id: int | None, n_convs: int) -> None:
        self.n_convs += n_convs
        if self.conv_id is None or (conv_id is not None and conv_id < self.conv_id):
            self.conv_id = conv_id


def _closed(node: _Open, parent: _Open | None, depth: int) -> Iterator[tuple]:
    """Rows that are finished with ``node``; adds it to its parent."""
    if parent:
        parent.count(node.conv_id, node.n_convs)
    if node.shared is not None:
        yield "part", node.shared, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None, None
        return
    for kind, _, *row in node.finished:
        yield kind, None, *row[:2], node.conv_id, *row[3:]
    leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.words
    parent.n_children += 1
    parent.n_leaves += leaves
    parent.saved += saved
    row = ("node", parent.shared, node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, node.digest.hexdigest(), None)
    if parent.shared is None:
        parent.finished.append(row)
    else:
        yield row


def _listed(node: _Open, place: int) -> tuple:
    """A row with the next ids of the conversations that end at a node of the skeleton."""
    ids, node.ends = ",".join(node.ends), []
    return "ends", node.shared, None, None, None, None, None, None, None, ids, place


def read_range(rows: Iterable[tuple[int, int | None, bytes, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Result rows of one range of sorted conversations: place, conv_id, path and word counts of the turns."""
    stack, last, place = [_Open(0, 0)], b"", 0
    for place, conv_id, path, words in rows:
        same, most = 0, min(len(words), len(stack) - 1)
        while same < most and path[same * TURN : (same + 1) * TURN] == last[same * TURN : (same + 1) * TURN]:
            same += 1
        while len(stack) > same + 1:
            node = stack.pop()
            if node.ends:
                yield _listed(node, place)
            yield from _closed(node, stack[-1], len(stack))
        for depth in range(same, len(words)):
            above = stack[-1].shared
            shared = None if above is None else skeleton.children[above].get(path[depth * TURN : (depth + 1) * TURN])
            stack.append(_Open(words[depth], shared))
        last, node = path, stack[-1]
        node.count(conv_id, 1)
        if conv_id is None:
            continue
        if node.shared is None:
            node.digest.update(b",%d" % conv_id if node.n_ends else b"%d" % conv_id)
            node.n_ends += 1
        else:
            node.ends.append(str(conv_id))
            if len(node.ends) == IDS:
                yield _listed(node, place)
    while stack:
        node = stack.pop()
        if node.ends:
            yield _listed(node, place + 1)
        yield from _closed(node, stack[-1] if stack else None, len(stack))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _list_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ids, joined by commas in the order of ``place``, without holding a list."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != current:
                    if digest:
                        yield current, digest.hexdigest()
                    current, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if digest:
            yield current, digest.hexdigest()

    schema = pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())])
    ordered = ends.repartition("node").sortWithinPartitions("node", "place").select("node", "ends")
    return ordered.mapInArrow(lambda batches: _in_batches(digests(batches), schema), "node bigint, ends_sha256 string")


def prefix_trie(conversations: DataFrame, folder: str) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations`` (see :func:`ordered_turns`).

    Columns, all of the conversations that begin with the sequence: ``conv_id``,
    the least one; ``depth``, the number of turns; ``parent_conv_id``, that of the
    sequence without its last turn; ``n_convs``; ``n_children``, the sequences one
    turn longer; ``n_leaves``, the longest sequences among those that begin with
    it; ``saved_tokens``, the words of last turns that a shared prefix saves in all
    of these; ``ends_sha256``, the digest of the ids of the conversations that end
    here, ascending and joined by commas.

    Conversations without turns end at the root. A conversation without conv_id
    counts but names no node and is in no list of ids. Repeated rows are
    conversations of their own, and an empty table has no nodes. A conversation's
    turns have to fit in a row. The ids that end at one node pass through one task
    as a stream, since their digest depends on their order. ``folder`` is a new
    folder that all executors reach.
    """
    spark = conversations.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is configured
    rows = conversations.select(F.col("conv_id").cast("bigint"), _path(F.col("turns")).alias("path"), _word_counts(F.col("turns")).alias("words"))
    order = ["path", "conv_id"]
    ranges = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    # Tasks after this one see the same ranges, also when an executor was lost.
    ranges = ranges.checkpoint().withColumn("place", F.monotonically_increasing_id())
    splitters = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct("path", "words")).alias("first")).select("first.*").collect()
    if not splitters:
        return spark.createDataFrame([], _NODES)
    skeleton = Skeleton((bytes(path), words) for path, words in splitters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        return _in_batches(read_range(found, skeleton), _FOUND_ARROW)

    found = materialize(ranges.select("place", *reversed(order), "words").mapInArrow(read, _FOUND), f"{folder}/found")
    sums = found.where("kind = 'part'").groupBy("node").agg(F.min("conv_id"), *[F.sum(c) for c in COUNTS])
    parts = {node: tuple(sums) for node, *sums in sums.collect()}  # as many as the skeleton has
    top = spark.createDataFrame(skeleton.rolled_up(parts), "node bigint, " + _NODES.rpartition(",")[0])
    top = top.join(_list_digests(found.where("kind = 'ends'")), "node", "left")
    top = top.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    above = top.select("node", F.col("conv_id").alias("above"))
    nodes = found.where("kind = 'node'").join(F.broadcast(above), "node", "left")
    nodes = nodes.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "above"), "ends_sha256": F.col("ends")})
    return nodes.select(*top.columns[1:]).unionByName(top.drop("node"))


_NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
