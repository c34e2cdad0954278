"""Reproducible shuffle into shards with a computable place for every row.

Rows get a global number in a fixed order. A Feistel network over the numbers
``0 .. n - 1`` permutes them; the permuted number gives the shard (its
remainder) and the slot inside the shard (its quotient). Shard sizes differ by
one row at most, and anyone who knows ``n`` and the seed can compute where row
``i`` went without reading the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.operators.ordering import number_in_order

ROUNDS = 6
MAX_WALK = 16


def permuted(number: Column, n: int, seed: int) -> Column:
    """Where the permutation of ``0 .. n - 1`` chosen by ``seed`` sends ``number``.

    The network works on the cells of an ``a`` by ``b`` grid with
    ``n <= a * b < n + a`` and ``a`` about the square root of ``n``. A number
    that lands on one of the fewer than ``a`` surplus cells is sent on (cycle
    walking). A walk cannot be longer than the surplus, and each further step
    has a chance below one in ``a``; a walk that is not home after
    ``MAX_WALK`` steps fails the job instead of giving a wrong place.
    """
    if n <= 1:
        return F.lit(0).cast("bigint")
    a = math.isqrt(n - 1) + 1
    b = -(-n // a)

    cells = a * b

    def network(x: Column) -> Column:
        def step(cell: Column, k: Column) -> Column:
            left = F.pmod(cell["l"] + F.pmod(F.xxhash64(cell["r"], k, F.lit(seed)), F.lit(a)), F.lit(a))
            right = F.pmod(cell["r"] + F.pmod(F.xxhash64(cell["l"], k, F.lit(seed)), F.lit(b)), F.lit(b))
            return F.when(k % 2 == 0, F.struct(left.alias("l"), cell["r"].alias("r"))).otherwise(
                F.struct(cell["l"].alias("l"), right.alias("r"))
            )

        start = F.struct((x % a).alias("l"), quotient(x, a).alias("r"))
        rounds = F.array(*[F.lit(k) for k in range(ROUNDS)])
        return F.aggregate(rounds, start, step, lambda cell: cell["r"] * a + cell["l"])

    # A number that has not been through the network yet is marked by adding `cells`.
    def walk(x: Column, _: Column) -> Column:
        return F.when(x < n, x).otherwise(network(x % cells))

    def arrived(x: Column) -> Column:
        return F.when(x < n, x).otherwise(F.raise_error(F.lit("cycle walking did not end")).cast("bigint"))

    steps = F.array(*[F.lit(k) for k in range(min(cells - n, MAX_WALK) + 1)])
    return F.aggregate(steps, number.cast("bigint") + cells, walk, arrived)


def quotient(x: Column, by: int) -> Column:
    """Whole part of ``x`` / ``by`` for ``x`` from 0 to 2^53."""
    return ((x - x % by) / by).cast("bigint")


def shuffle_into_shards(rows: DataFrame, order: list[Column], n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` plus ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in its shard).

    ``order`` fixes the row numbers and so the whole result; rows that tie in
    it should be equal, and then it does not matter which of them comes first.
    Nulls sort first. Every row is placed, repeated rows each in a place of
    their own; an empty table stays empty. Existing columns named ``shard`` or
    ``slot`` are replaced. Pass narrow rows: they are sorted by range.
    """
    numbered = number_in_order(rows, order, "_number")
    n = numbered.count()
    place = permuted(F.col("_number") - 1, n, seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
        .withColumn("slot", quotient(F.col("_place"), n_shards))
        .drop("_number", "_place")
    )
