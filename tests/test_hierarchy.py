"""Customer clusters and what they recommend, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from lodestone.operators import hierarchy as H
from lodestone.plans import retail


def _merged(near: np.ndarray) -> set[frozenset[int]]:
    """All clusters that merging goes through, by trying every pair each time."""
    far = np.where(near < 0, 50, near)
    medoid = lambda group: min(group, key=lambda i: (sum(int(far[i, j]) for j in group), i))
    clusters, seen = [[i] for i in range(len(near))], set()
    while True:
        pairs = [
            (near[medoid(a), medoid(b)], len(a) + len(b), a[0], b[0], a, b)
            for a in clusters for b in clusters if a[0] < b[0] and near[medoid(a), medoid(b)] >= 0
        ]
        if not pairs:
            return seen
        a, b = min(pairs)[4:]
        clusters = [c for c in clusters if c not in (a, b)] + [sorted(a + b)]
        seen.add(frozenset(a + b))


def test_merging_matches_all_pairs():
    r = random.Random(1)
    for n in (0, 1, 2, 5, 25):
        near = np.full((n, n), -1)
        for i in range(n):
            near[i, i] = 0
            for j in range(i):
                near[i, j] = near[j, i] = r.choice([-1, 5, 10, 20, 30, 44])
        children, medoids, roots = H.merge_tree(near)
        groups = {node: H.cut(children, [node], 0)[node] for node in range(len(children))}
        assert {frozenset(group) for node, group in groups.items() if children[node]} == _merged(near)
        assert sorted(i for root in roots for i in groups[root]) == list(range(n))
        flat = H.cut(children, roots, 3)
        assert sorted(i for group in flat.values() for i in group) == list(range(n))
        assert len(flat) <= 8 * max(len(roots), 1) and all(medoids[top] in group for top, group in flat.items())


def test_recommendations_follow_from_the_medoids(spark, base_dir):
    products = {r["item_id"]: r["salesrank"] for r in retail.products(spark, base_dir).collect()}
    ratings = defaultdict(dict)
    for r in retail.purchases(spark, base_dir).collect():
        ratings[r["customer_id"]][r["item_id"]] = r["rating"]
    found = {r["customer_id"]: r for r in retail.hierarchy_recommendations(spark, base_dir).collect()}
    assert found.keys() == ratings.keys()
    medoids = {r["medoid_id"] for r in retail.customer_hierarchy(spark, base_dir).collect()}

    def distance(a: str, b: str) -> float:
        shared = ratings[a].keys() & ratings[b].keys()
        return 0 if a == b else max(5, 50 - sum(2 * (5 - abs(ratings[a][i] - ratings[b][i])) for i in shared)) if shared else 50

    joined = {c: min(medoids, key=lambda m: (distance(c, m), m)) for c in ratings}
    lists = defaultdict(set)
    for customer, medoid in joined.items():
        lists[medoid] |= ratings[customer].keys()
    order = lambda item: ((products.get(item) or 0) <= 0, products.get(item) if (products.get(item) or 0) > 0 else 0, item)
    best = {medoid: sorted(items, key=order)[:1000] for medoid, items in lists.items()}
    for customer, row in found.items():
        assert row["medoid_id"] == joined[customer]
        assert row["items"] == [i for i in best[joined[customer]] if i not in ratings[customer]][:10]
