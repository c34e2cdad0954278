"""Pack documents into token sequences of a fixed width.

Documents keep their order. Each partition is a stream of tokens, cut into
windows of at most ``width`` tokens. A cut at the end of a document is free,
one at the end of a sentence costs a little, one inside a sentence more; every
token of padding costs 1. The cheapest cuts come from dynamic programming over
the possible cuts: ``best(i) = min over j of best(j) + padding(j, i) + cost(i)``,
where padding is ``width - (i - j)``, so the minimum of ``best(j) + j`` over a
sliding range is wanted and a monotone queue gives it in constant time.

What is left at the end of a partition is cut into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.llm.vocabulary import word_ids

SENTENCE_COST, INSIDE_COST = 4, 256
#: Tokens whose cuts are chosen together.
BLOCK = 1 << 20
#: Text whose words are looked up together.
TEXT_BYTES = 1 << 24


def cheapest_cuts(places: list[int], costs: list[int], width: int) -> list[int]:
    """The places of the cheapest cuts, from the first place to the last.

    ``places`` increase by steps of at most ``width``; ``costs`` are those of
    a cut at each place.
    """
    came, keys, queue = [0] * len(places), [places[0]] * len(places), deque([0])
    for i in range(1, len(places)):
        reach = places[i] - width
        while places[queue[0]] < reach:
            queue.popleft()
        came[i] = queue[0]
        key = keys[i] = keys[queue[0]] + width + costs[i]
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(i)
    cuts, i = [places[-1]], len(places) - 1
    while i:
        i = came[i]
        cuts.append(places[i])
    return cuts[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Cuts from ``start`` to ``end`` whose distances are falling powers of two."""
    cuts = [start]
    while cuts[-1] < end:
        cuts.append(cuts[-1] + (1 << ((end - cuts[-1]).bit_length() - 1)))
    return cuts


class _Documents(NamedTuple):
    """Documents one after another, as token ids, with the places where they may be cut."""

    doc_ids: pa.Array
    ids: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    costs: np.ndarray

    def part(self, first: int, last: int) -> _Documents:
        """The documents from number ``first`` up to ``last``, with places counted from there."""
        start, end = self.ends[first - 1] if first else 0, self.ends[last - 1]
        a, b = np.searchsorted(self.places, [start, end], side="right")
        return _Documents(
            self.doc_ids[first:last], self.ids[start:end], self.ends[first:last] - start, self.places[a:b] - start, self.costs[a:b]
        )


def _with_steps(places: np.ndarray, costs: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The same places and costs, with places inside sentences wherever the next one is over ``step`` away."""
    gaps = np.diff(places, prepend=0)
    counts = (gaps - 1) // step + 1
    lasts = np.cumsum(counts) - 1
    number = np.arange(counts.sum()) - np.repeat(lasts - counts, counts)
    all_places = np.repeat(places - gaps, counts) + step * number
    all_costs = np.full(len(all_places), INSIDE_COST)
    all_places[lasts], all_costs[lasts] = places, costs
    return all_places, all_costs


def _tokenized(doc_ids: pa.Array, texts: pa.Array, tokenizer: str, end_id: int, step: int) -> _Documents:
    """The ids of whole texts, each followed by ``end_id``. Every distinct word is looked up once."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    words = pc.split_pattern(lines.values, " ")
    line_starts, coded = words.offsets.to_numpy(), words.values.dictionary_encode()
    found = word_ids(tokenizer, coded.dictionary).take(coded.indices)
    reached = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy() // 4, dtype=np.int64)])
    ids = np.frombuffer(found.buffers()[2] or b"", "<u4", reached[-1])
    ends = reached[line_starts[lines.offsets.to_numpy()[1:]]]
    # A sentence ends with its line, or with a mark before a space. The end id belongs to the last one.
    marked = pc.match_substring_regex(coded.dictionary, r"[.!?]$").take(coded.indices).to_numpy(zero_copy_only=False)
    sentences = np.setdiff1d(np.concatenate([reached[line_starts[1:]], reached[1:][marked]]), np.append(ends, 0))
    ids = np.insert(ids, ends, end_id)
    sentences += np.searchsorted(ends, sentences, side="right")
    ends = ends + np.arange(1, len(ends) + 1)
    places, costs = np.concatenate([sentences, ends]), np.repeat([SENTENCE_COST, 0], [len(sentences), len(ends)])
    order = np.argsort(places)
    return _Documents(doc_ids, ids, ends, *_with_steps(places[order], costs[order], step))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, with about ``TEXT_BYTES`` of text at a time."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(reached // TEXT_BYTES)) + 1).tolist(), len(reached)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield batch.slice(a, b - a)


class _Stream:
    """Tokens of a partition that have no sequence yet, with their documents and possible cuts."""

    def __init__(self, width: int, id_type: pa.DataType, first_sequence: int):
        self.width, self.sequence = width, first_sequence
        self.docs, self.ids = pa.array([], id_type), np.empty(0, "<u4")
        self.begins = self.ends = np.empty(0, np.int64)
        self.places = self.costs = np.zeros(1, np.int64)

    @property
    def size(self) -> int:
        return len(self.ids)

    def add(self, docs: _Documents) -> Iterator[pa.RecordBatch]:
        """Take documents in; the pieces of full windows whenever there are tokens for a block."""
        first, n = 0, len(docs.ends)
        while first < n:
            start = docs.ends[first - 1] if first else 0
            last = min(n, int(np.searchsorted(docs.ends, start + BLOCK - self.size)) + 1)
            self._append(docs.part(first, last))
            if self.size >= BLOCK:
                yield self.cut(last=False)
            first = last

    def _append(self, docs: _Documents) -> None:
        size = self.size
        self.docs = pa.concat_arrays([self.docs, docs.doc_ids])
        self.begins = np.concatenate([self.begins, [size], docs.ends[:-1] + size])
        self.ends = np.concatenate([self.ends, docs.ends + size])
        self.places = np.concatenate([self.places, docs.places + size])
        self.costs = np.concatenate([self.costs, docs.costs])
        self.ids = np.concatenate([self.ids, docs.ids])

    def cut(self, last: bool) -> pa.RecordBatch:
        """The pieces of all full windows; with ``last``, of everything."""
        cuts = cheapest_cuts(self.places.tolist(), self.costs.tolist(), self.width)
        rest = cuts[-2]
        cuts = cuts[:-1] + powers_of_two(rest, cuts[-1])[1:] if last else cuts[:-1]
        data, begins, ends, cuts = self.ids.tobytes(), self.begins, self.ends, np.array(cuts)
        edges = np.union1d(cuts, ends[ends < cuts[-1]])
        starts, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right") - 1
        pieces = pa.record_batch(
            {
                "doc_id": self.docs.take(pa.array(doc)),
                "start": pa.array(starts - begins[doc], pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "doc_tokens": pa.array((ends - begins)[doc], pa.int64()),
                "sequence_id": pa.array(window + self.sequence, pa.int64()),
                "offset": pa.array(starts - cuts[window], pa.int64()),
                "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary()),
            }
        )
        self.sequence += len(cuts) - 1
        # What follows the last full window stays, counted from there.
        keep = int(np.searchsorted(ends, cuts[-1], side="right"))
        at = int(np.searchsorted(self.places, cuts[-1]))
        self.docs, self.ids = self.docs[keep:], self.ids[cuts[-1] :]
        self.begins, self.ends = begins[keep:] - cuts[-1], ends[keep:] - cuts[-1]
        self.places, self.costs = self.places[at:] - cuts[-1], self.costs[at:]
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str, width: int = 4096, end_id: int = 2, id_column: str = "doc_id") -> DataFrame:
    """One row per piece of a document in a sequence.

    ``tokenizer`` is the path, on every node, of a tokenizers file that lower-cases
    and drops white space. A document is the ids of its whole text and ``end_id``;
    a null or empty text is ``end_id`` alone. Columns: the document's id, ``start``
    (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian
    unsigned 32-bit). Sequences hold at most ``width`` ids. Each row is a document
    of its own, also if its id is null or repeated; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        for batch in batches:
            if stream is None:
                stream = _Stream(width, batch.schema.field(0).type, TaskContext.get().partitionId() << 33)
            for rows in _slices(batch):
                yield from stream.add(_tokenized(rows.column(0), rows.column(1), tokenizer, end_id, width // 8))
        if stream is not None and stream.size:
            yield stream.cut(last=True)

    schema = T.StructType(
        [T.StructField("doc_id", id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )
    return docs.select(F.col(id_column), F.col("text")).mapInArrow(pack, schema).withColumnRenamed("doc_id", id_column)
