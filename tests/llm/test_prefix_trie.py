"""The conversation trie against plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from lodestone.llm import prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def _expected(conversations: list[tuple[int | None, list[tuple[str, str]]]]) -> Counter:
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns) == depth))
    least = {path: min((i for i, _ in found if i is not None), default=None) for path, found in members.items()}
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * (len(path[-1][1].split(" ")) if path and path[-1][1] else 0)
    rows = Counter()
    for path, found in members.items():
        ends = ",".join(map(str, sorted(i for i, is_end in found if is_end and i is not None)))
        parent = least[path[:-1]] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[(least[path], len(path), parent, len(found), children[path], leaves[path], saved[path], digest)] += 1
    return rows


def test_trie_matches_plain_python(spark, tmp_path):
    r = random.Random(1)
    turn = lambda: (r.choice(["user", "assistant", ""]), r.choice(["", "a", "a b", "c d e"]))
    conversations = [(i, [turn() for _ in range(r.choice([0, 1, 2, 3, 3, 4, 9]))]) for i in range(600)]
    # One conversation makes up a third of all, and one has very many turns.
    conversations += [(i, conversations[0][1] + [("user", "hot")]) for i in range(600, 2900)]
    conversations += [(2900, [("user", "long")] * 150), (None, [turn()]), (None, [("user", "only without id")]), (5, conversations[5][1])]
    r.shuffle(conversations)
    rows = spark.createDataFrame(conversations, TURNS).repartition(3)
    found = prefix_trie.prefix_trie(rows, str(tmp_path / "a")).collect()
    assert Counter(map(tuple, found)) == _expected(conversations)
    assert prefix_trie.prefix_trie(rows.limit(0), str(tmp_path / "b")).count() == 0


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "b", None), (1, 1, "b", None), (None, 0, "user", "x")]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row["conv_id"]: [tuple(t) for t in row["turns"]] for row in turns.collect()}
    assert found == {1: [("", "a"), ("b", ""), ("b", ""), ("user", "c")], None: [("user", "x")]}
