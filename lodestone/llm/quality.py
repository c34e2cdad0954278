"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

A text is a sparse vector: its distinct hashed words, numbers that describe
its structure, and numeric columns of its row. The score adds a weight for
every feature and, for every pair of features, the product of their factors.
Half of (square of the sum less sum of the squares) gives all pairs in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.hashing import word_hashes

WORDS = 1 << 15
STRUCTURE = 14


def features(text: str | None, numbers: tuple[float, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values for ``text``; ``numbers`` are metadata, null for unknown.

    Empty texts have structure too, so they get a score.
    """
    text = text or ""
    hashes = word_hashes(text)
    words = np.unique(hashes & np.uint64(WORDS - 1)).astype(np.int64)
    lines = text.split("\n")
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n_bytes, n_words = max(int(count.sum()), 1), max(len(hashes), 1)
    structure = [
        np.log1p(len(text)) / 10,
        len(hashes) == 0,
        len(np.unique(hashes)) / n_words,
        float(np.count_nonzero(hashes[1:] == hashes[:-1])) / n_words,
        len(hashes) / n_bytes * 5,
        count[65:91].sum() / n_bytes,
        count[48:58].sum() / n_bytes,
        sum(count[ord(c)] for c in "#*$%&<>") / n_bytes * 5,
        count[ord("|")] / n_words,
        count[ord("!")] / n_words,
        sum(count[ord(c)] for c in ".,;:?") / n_words,
        len(lines) / n_words,
        1 - len(set(lines)) / len(lines),
        n_words < 10,
    ]
    meta = [x for n in numbers for x in ((0.0, 1.0) if n is None or n != n else (np.log1p(max(n, 0)) / 10, 0.0))]
    dense = np.array([*structure, *meta], dtype=np.float64)
    index = np.concatenate([words, WORDS + np.arange(len(dense))])
    return index, np.concatenate([np.full(len(words), 1 / np.sqrt(max(len(words), 1))), dense])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = value[:, None] * self.factors[index]
        pairs = np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        return self.bias + float(value @ self.weights[index]) + 0.5 * float(pairs)

    def score(self, text: str | None, numbers: tuple[float, ...] = ()) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(*features(text, numbers)), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, rank: int = 8, epochs: int = 8, seed: int = 0) -> FactorisationMachine:
    """Fit by stochastic gradient descent with a step size for each parameter (AdaGrad)."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.02, (size, rank)))
    of_weights, of_factors, of_bias = np.full(size, 1e-2), np.full((size, rank), 1e-2), 1e-2
    if not rows:
        model.factors[:] = 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            index, value, label = rows[i]
            error = 1 / (1 + np.exp(-np.clip(model.raw(index, value), -30, 30))) - label
            factors = model.factors[index]
            total = value @ factors
            step = error * value + 1e-5 * model.weights[index]
            steps = error * value[:, None] * (total - value[:, None] * factors) + 1e-5 * factors
            of_bias += error * error
            of_weights[index] += step * step
            of_factors[index] += steps * steps
            model.bias -= 0.1 * error / np.sqrt(of_bias)
            model.weights[index] -= 0.1 * step / np.sqrt(of_weights[index])
            model.factors[index] -= 0.02 * steps / np.sqrt(of_factors[index])
    return model


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), most: int = 8000) -> FactorisationMachine:
    """Learn ``label`` (0 or 1) of ``labels`` (doc_id, label) from the texts of ``docs``.

    At most ``most`` labelled rows are used, drawn by a hash of their id; their
    features, not their texts, come to the driver. Rows without id or label are
    left out. Without any labelled text every score is one half.
    """
    drawn = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    # At most `most` rows, so every task may hold them.
    texts = docs.select("doc_id", "text", *[F.col(c).cast("double") for c in metadata])
    rows = texts.join(F.broadcast(drawn), "doc_id")

    def extract(batches):
        for batch in batches:
            numbers = zip(*[batch[c] for c in metadata]) if metadata else iter(lambda: (), None)
            found = [features(text, given) for text, given in zip(batch["text"], numbers)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("int64"),
                    "label": batch["label"].astype("int32"),
                    "index": [i.astype("<i4").tobytes() for i, _ in found],
                    "value": [v.astype("<f4").tobytes() for _, v in found],
                }
            )

    sample = rows.mapInPandas(extract, "doc_id long, label int, index binary, value binary").collect()
    # Tasks end in any order; the fit must not depend on it.
    sample.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["index"]), bytes(r["value"])))
    found = [(np.frombuffer(r["index"], "<i4"), np.frombuffer(r["value"], "<f4").astype(np.float64), r["label"]) for r in sample]
    return fit(found, WORDS + STRUCTURE + 2 * len(metadata))


def quality_score(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """Score from 0 to 1 for each row of ``docs``; higher is better. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, *numbers: pd.Series) -> pd.Series:
        model = shared.value
        given = zip(*numbers) if numbers else iter(lambda: (), None)
        return pd.Series([model.score(t, n) for t, n in zip(text, given)], dtype="float64")

    return score(F.col("text"), *[F.col(c).cast("double") for c in metadata])
