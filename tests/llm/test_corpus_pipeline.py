"""The whole corpus pipeline on a small made-up corpus with known good, bad, copied and odd documents."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _doc string"


def _corpus(spark, folder):
    r = random.Random(8)
    words = ["".join(r.choice(["ba", "ne", "ri", "so", "tu", "la"]) for _ in range(r.randint(2, 4))) for _ in range(900)]
    prose = lambda: ". ".join(" ".join(r.choice(words) for _ in range(9)).capitalize() for _ in range(12)) + "."
    junk = lambda: " ".join("CLICK $$$ " + r.choice(["win", "free", "now"]) for _ in range(30))
    good, bad = [prose() for _ in range(160)], [junk() for _ in range(80)]
    near = [good[i].replace(good[i].split()[50], "changed", 1) for i in range(20)]
    odd = [None, "", "   ", good[30], good[30], " ".join(prose() for _ in range(300))]
    texts = good + bad + near + odd
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "own") for i, t in enumerate(texts)] + [(None, prose(), None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 160), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_stages_filter_merge_mix_and_pack(spark, tmp_path):
    base = str(tmp_path)
    texts = _corpus(spark, base)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, base)
        assert result.columns == docs.columns, name
        result.write.parquet(f"{base}/stage{number}")
        docs = spark.read.parquet(f"{base}/stage{number}")
        kept[name] = [row["doc_id"] for row in docs.collect()]

    good = set(range(160))
    for name in ("quality classifier", "quality rules"):
        assert good <= set(kept[name]) and not set(kept[name]) & set(range(160, 240)), name
        assert None in kept[name]
    single = kept["near duplicates"]
    assert len(set(single)) == len(single)
    assert all((i in single) + (240 + i in single) == 1 for i in range(20))
    assert sum(i in single for i in (30, 263, 264)) == 1
    assert set(range(20, 160)) - {30} <= set(single)

    size = {i: len((t or "").split()) for i, t in enumerate(texts)}
    size[None] = 108
    taken, whole = (sum(size[i] for i in kept[name]) for name in ("source mix", "near duplicates"))
    assert abs(taken - 1.5 * whole) <= 3 * max(size.values())

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from lodestone.llm.vocabulary import load

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, base).agg(F.sum("length")).first()[0]
    ids = [len(load(path).encode(row["text"] or "", add_special_tokens=False).ids) + 1 for row in docs.collect()]
    assert pieces == np.sum(ids)


def test_no_documents(spark, tmp_path):
    base = str(tmp_path)
    _corpus(spark, base)
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, base).count() == 0, name
