"""Bottom-up clustering of a customer sample by medoid distance.

Merging goes one pair at a time, each choice depending on the one before, so it
runs in one task over the distances among the sampled customers. Their number is
bounded (:data:`MOST`), whatever the number of all customers; these are then
assigned to the medoids in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.operators.retail import customer_distances

#: Customers that can be merged at once. Their distances take 8 bytes a pair.
MOST = 4000


def merge_tree(near: np.ndarray) -> tuple[list[tuple[int, int] | None], list[int], list[int]]:
    """Merge the two nearest clusters until no two medoids have a distance.

    ``near`` holds the distances in tenths, with 0 on the diagonal and -1 where
    two customers share nothing. Returns the children of each node (None for the
    customers, which come first), each node's medoid and the roots. A medoid has
    the least total distance to its cluster, counting 50 where nothing is shared.
    Among equal distances the smaller clusters merge first, which keeps trees flat.
    """
    n = len(near)
    never = np.iinfo(np.int64).max
    total = np.where(near < 0, 50, near).astype(np.int64)
    sizes, medoids, nodes = np.ones(n, dtype=np.int64), np.arange(n), np.arange(n)
    members = [np.array([i]) for i in range(n)]
    children, medoid_of = [None] * n, list(range(n))
    active = np.ones(n, dtype=bool)

    def keys(i: int) -> np.ndarray:
        found = near[medoids[i], medoids].astype(np.int64)
        key = np.where((found < 0) | ~active, never, found * (2 * n + 1) + sizes + sizes[i])
        key[i] = never
        return key

    order = np.array([keys(i) for i in range(n)]).reshape(n, n)
    while n and order.min() < never:
        i, j = sorted(divmod(int(order.argmin()), n))
        members[i] = np.sort(np.concatenate([members[i], members[j]]))
        medoids[i] = members[i][total[np.ix_(members[i], members[i])].sum(axis=1).argmin()]
        children.append((int(nodes[i]), int(nodes[j])))
        medoid_of.append(int(medoids[i]))
        nodes[i], sizes[i], active[j] = len(children) - 1, len(members[i]), False
        order[j, :] = order[:, j] = never
        order[i, :] = order[:, i] = keys(i)
    return children, medoid_of, [int(node) for node in nodes[active]]


def cut(children: list[tuple[int, int] | None], roots: list[int], depth: int) -> dict[int, list[int]]:
    """Customers of each node ``depth`` merges below its root, or of a customer that hangs higher."""
    level, done = roots, []
    for _ in range(depth):
        done += [node for node in level if children[node] is None]
        level = [child for node in level if children[node] for child in children[node]]
    found = {}
    for top in done + level:
        found[top], left = [], [top]
        while left:
            node = left.pop()
            if children[node] is None:
                found[top].append(node)
            else:
                left += children[node]
    return found


def flat_clusters(purchases: DataFrame, customers: DataFrame, depth: int = 7) -> DataFrame:
    """(customer_id, cluster_id, medoid_id) of ``customers``, merged bottom-up and cut at ``depth`` below the roots.

    ``cluster_id`` is the lowest customer_id of a cluster. Customers that share no
    item with any medoid stay alone. More than :data:`MOST` customers are refused.
    """
    own = purchases.join(customers.select("customer_id"), "customer_id", "left_semi")
    itself = customers.select(F.col("customer_id").alias("a"), F.col("customer_id").alias("b"), F.lit(0.0).alias("distance"))
    pairs = customer_distances(own).select("a", "b", "distance").unionByName(itself)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(rows.loc[rows["a"] == rows["b"], "a"].unique())
        if len(ids) > MOST:
            raise ValueError(f"{len(ids)} customers are too many to merge at once; sample at most {MOST}")
        a, b = np.searchsorted(ids, rows["a"]), np.searchsorted(ids, rows["b"])
        near = np.full((len(ids), len(ids)), -1, dtype=np.int32)
        near[a, b] = near[b, a] = np.rint(10 * rows["distance"])
        children, medoid_of, roots = merge_tree(near)
        found = cut(children, roots, depth)
        return pd.DataFrame(
            [(ids[i], ids[min(group)], ids[medoid_of[top]]) for top, group in found.items() for i in group],
            columns=["customer_id", "cluster_id", "medoid_id"],
        )

    return pairs.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(cluster, "customer_id string, cluster_id string, medoid_id string")
