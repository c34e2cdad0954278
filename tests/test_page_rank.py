"""Page ranks against a dense solution of small graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lodestone.operators import page_rank as P


def _solved(links: set[tuple[str, str]]) -> dict[str, float]:
    pages = sorted({page for link in links for page in link})
    n, place = len(pages), {page: i for i, page in enumerate(pages)}
    passed = np.zeros((n, n))
    for src, dst in links:
        passed[place[dst], place[src]] = 1
    passed[:, passed.sum(axis=0) == 0] = 1  # pages without links
    passed /= passed.sum(axis=0)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def _graphs():
    r = random.Random(1)
    ring = {(f"p{i}", f"p{(i + 1) % 9}") for i in range(9)} | {("in", "p0")}
    hub = {("hub", f"p{i}") for i in range(300)} | {(f"p{i}", "hub") for i in range(0, 300, 3)} | {("p1", "p1"), ("p4", "/relative")}
    mixed = {(f"p{int(r.paretovariate(1)) % 200}", f"p{r.randrange(200)}") for _ in range(600)}
    return {"ring": ring, "hub": hub, "mixed": mixed}


@pytest.mark.parametrize("name, tolerance", [("ring", 1e-2), ("hub", 1e-2), ("mixed", 1e-4)])
def test_ranks_are_near_the_exact_solution(spark, tmp_path, monkeypatch, name, tolerance):
    monkeypatch.setattr(P, "SLICE", 50)  # the hub's links lie in several slices
    links = _graphs()[name]
    rows = spark.createDataFrame(sorted(links) + sorted(links)[:9], "src string, dst string")
    found = {r["url"]: r["rank"] for r in P.page_rank(rows, str(tmp_path / "a"), tolerance=tolerance).collect()}
    wanted = _solved(links)
    assert found.keys() == wanted.keys()
    assert all(abs(found[page] / wanted[page] - 1) < 5 * tolerance for page in wanted)


def test_no_links(spark, tmp_path):
    assert P.page_rank(spark.createDataFrame([], "src string, dst string"), str(tmp_path / "a")).count() == 0
