"""SimHash components against all pairs in plain Python. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestone.llm import simhash

ODD = [None, "", " \n", "a", "A", "a  b", "a b c", "a b c d", "É́ İ. Σ 日本語。 x y", "x" * 5000, "one two three four " * 3000]


def _fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _least_reachable(rows: list[tuple[int | None, int]]) -> list[int | None]:
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and (rows[i][1] ^ rows[j][1]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None] for g in set(group)}
    return [min(ids[g], default=None) for g in group]


def test_components_match_all_pairs(spark, tmp_path):
    r = random.Random(1)
    texts = list(ODD)
    for _ in range(40):
        words = ["".join(r.choices("abcdef", k=4)) for _ in range(r.randint(40, 300))]
        for _ in range(r.randint(1, 8)):
            texts.append(" ".join(words))
            words[r.randrange(len(words))] = "changed"
    rows = [(None if i % 19 == 3 else i, text) for i, text in enumerate(texts)]
    rows = rows[::-1] + rows[20:25]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, fingerprint int").repartition(4)
    found = simhash.near_copies(docs, str(tmp_path / "a")).collect()
    fingerprints = [(doc_id, _fingerprint(text)) for doc_id, text in rows]
    wanted = [(*row, least) for row, least in zip(fingerprints, _least_reachable(fingerprints))]
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[2] or 0)
    assert sorted(((d, f % 2**64, c) for d, f, c in found), key=key) == sorted(wanted, key=key)
    assert len({row[2] for row in wanted}) < len(set(texts)) - 50
    assert simhash.near_copies(docs.limit(0), str(tmp_path / "b")).count() == 0


def test_every_link_is_kept_in_a_dense_group(spark):
    r = random.Random(2)
    centre = r.getrandbits(64)
    flipped = lambda n: centre ^ sum(1 << bit for bit in r.sample(range(64), n))
    values = {flipped(r.randint(0, 5)) for _ in range(1500)} | {r.getrandbits(64) for _ in range(500)}
    table = spark.createDataFrame([(v - 2**63,) for v in values], "fingerprint long")
    # Shifting by 2**63 flips the highest bit of all, which leaves distances as they are.
    rows = simhash.links(table).collect()
    assert len(rows) <= 65 * len(values)
    root = {v - 2**63: v - 2**63 for v in values}

    def top(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for a, b in rows:
        assert ((a ^ b) % 2**64).bit_count() <= 2
        root[max(top(a), top(b))] = min(top(a), top(b))
    ordered = sorted(v - 2**63 for v in values)
    assert all(top(a) == top(b) for a in ordered for b in ordered if a < b and ((a ^ b) % 2**64).bit_count() <= 2)


def test_fingerprints_up_to_four_bits_apart_have_their_own_distances():
    signs = np.where((simhash.REFERENCES & simhash.BITS[:, None]) != 0, -1, 1)
    i, j = np.triu_indices(64, 1)
    moves = np.concatenate([signs[i] + signs[j], signs[i] - signs[j]])
    assert moves.any(axis=1).all()
    # Two moves that cancel would be one of the other's negative.
    assert len(np.unique(np.concatenate([moves, -moves]), axis=0)) == 2 * len(moves)


def test_hash_is_the_one_of_spark(spark):
    row = spark.createDataFrame([("a b c",)], "t string").select(F.xxhash64("t"), simhash.fingerprint(F.col("t"))).first()
    assert row[0] == row[1]
