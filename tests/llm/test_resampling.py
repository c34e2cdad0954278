"""The draw by likeness to a target against plain Python. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from lodestone.llm import resampling

ODD = [None, "", " ", "a", "A-b_C d", "É́ İ. Σ 日本語。 x", "x" * 5000, "one two " * 3000]


def _texts(n: int, letters: str, seed: int) -> list[str]:
    r = random.Random(seed)
    return [" ".join("".join(r.choices(letters, k=2)) for _ in range(r.randint(15, 60))) for _ in range(n)]


def _features(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(rows: list[tuple], target: list[str | None]) -> Counter:
    found = [(doc_id, *_features(text)) for doc_id, text in rows]
    s = Counter(b for _, _, buckets in found for b in buckets)
    t = Counter(b for text in target for b in _features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    scored = []
    for doc_id, n_words, buckets in found:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, n_words, len(buckets), weight, score))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[2]))
    drawn = [(*r[:1], *r[2:], i) for i, r in enumerate(eligible[: 5 * len(eligible) // 100], 1)]
    rest = [(*r[:1], *r[2:], None) for r in eligible[len(drawn) :] + [r for r in scored if r[1] < 20]]
    return Counter(drawn + rest)


def test_scores_and_ranks_match_plain_python(spark, tmp_path):
    target = _texts(20, "abc", 1) + [None]
    texts = ODD + _texts(300, "abcdefgh", 2) + _texts(60, "abc", 3)
    rows = [(None if i % 50 == 9 else i, text) for i, text in enumerate(texts)]
    rows += rows[-1:] * 150  # one row makes up a third of all and is drawn in part
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, rank string, row int").repartition(5)
    found = resampling.importance_resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), str(tmp_path / "a"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == _expected(rows, target)


def test_empty_tables(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(_texts(40, "abcd", 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert resampling.importance_resample(docs.limit(0), docs, str(tmp_path / "a")).count() == 0
    found = resampling.importance_resample(docs, docs.select("text").limit(0), str(tmp_path / "b"))
    assert Counter(map(tuple, found.collect())) == _expected(rows, [])


def test_selected_key_is_the_kth_smallest(spark):
    rows = spark.range(500).select(
        (F.col("id") % 7).alias("below_best"), F.lit(False).alias("no_id"), (F.col("id") % 3).alias("doc_id"),
        F.lit(1).alias("n_features"), F.col("id").alias("row"),
    ).cache()
    ordered = sorted(tuple(r) for r in rows.collect())
    for k in (1, 2, 250, 499, 500):
        assert tuple(resampling.kth_key(rows, k, pivots=3)) == ordered[k - 1]
