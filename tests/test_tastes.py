"""Rating predictions: errors on held-out ratings, and the best unrated items by brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodestone.operators import tastes


def _error(rows, predicted=None):
    return math.sqrt(sum(((r["predicted"] if predicted is None else predicted) - r["rating"]) ** 2 for r in rows) / len(rows))


def test_best_unrated_items_have_the_highest_predictions(spark, tmp_path):
    r = random.Random(1)
    # Made-up readers who like even or odd items; one has rated almost everything.
    rows = {(u, f"b{i}"): 9 - 6 * ((u + i) % 2) + r.randint(0, 1) for u in range(40) for i in r.sample(range(60), 55 if u == 3 else 12)}
    ratings = spark.createDataFrame([(*pair, rating) for pair, rating in rows.items()], "user_id int, item_id string, rating int")
    folder = str(tmp_path / "model")
    tastes.fit(ratings, folder)
    rated = ratings.select("user_id", "item_id").union(spark.createDataFrame([(99, "unknown")], "user_id int, item_id string"))
    found = defaultdict(list)
    for row in tastes.best_unrated(rated, folder).orderBy("user_id", "pos").collect():
        found[row["user_id"]].append(row["item_id"])
    pairs = rated.select("user_id").distinct().crossJoin(ratings.select("item_id").distinct())
    scores = {(row["user_id"], row["item_id"]): row["predicted"] for row in tastes.predict(pairs, folder).collect()}
    for user in [*range(40), 99]:
        left = sorted((s for (u, i), s in scores.items() if u == user and (u, i) not in rows), reverse=True)
        assert [scores[user, i] for i in found[user]] == pytest.approx(left[:10])
        assert not any((user, i) in rows for i in found[user])
    assert sum(int(i[1:]) % 2 == u % 2 for u in range(40) if u != 3 for i in found[u]) > 300


def test_no_ratings(spark, tmp_path):
    folder = str(tmp_path / "model")
    tastes.fit(spark.createDataFrame([], "user_id int, item_id string, rating int"), folder)
    pairs = spark.createDataFrame([(1, "a")], "user_id int, item_id string")
    assert tastes.predict(pairs, folder).first()["predicted"] == 5.5
    assert tastes.best_unrated(pairs, folder).count() == 0
