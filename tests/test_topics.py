"""Topics of made-up messages about known subjects."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from lodestone.operators.topics import discover_topics

SUBJECTS = [
    "engine wheel brake gear clutch tyre motor driver garage fuel".split(),
    "orbit rocket planet lunar shuttle comet telescope launch gravity crater".split(),
    "goalie puck skate league playoff stick rink penalty coach season".split(),
]
COLUMNS = ["subject", "body"]


def test_messages_of_one_subject_share_a_topic(spark, tmp_path):
    r = random.Random(3)
    rows = [(f"m{i}", r.choice(SUBJECTS[i % 3]), " ".join(["the", "every", *r.choices(SUBJECTS[i % 3], k=30)])) for i in range(240)]
    rows += [("empty", "", None), ("unknown", "zzz", "of")]
    texts = spark.createDataFrame(rows, "doc_id string, subject string, body string")
    topics, mixes = discover_topics(texts, COLUMNS, str(tmp_path / "topics"), n_topics=3)
    shares = defaultdict(dict)
    for row in mixes.collect():
        shares[row["doc_id"]][row["topic"]] = row["share"]
    assert len(shares) == 242 and all(len(s) == 3 and abs(sum(s.values()) - 1) < 1e-9 for s in shares.values())
    assert set(shares["empty"].values()) == set(shares["unknown"].values()) == {1 / 3}
    main = [Counter(max(shares[f"m{i}"], key=shares[f"m{i}"].get) for i in range(s, 240, 3)).most_common(1)[0] for s in range(3)]
    assert len({topic for topic, _ in main}) == 3 and all(n >= 76 for _, n in main)
    words = {row["topic"]: row["words"] for row in topics.collect()}
    assert all(set(words[topic]) == set(SUBJECTS[s]) for s, (topic, _) in enumerate(main))


def test_no_known_words(spark, tmp_path):
    for i, rows in enumerate([[], [("a", "single", None)]]):
        texts = spark.createDataFrame(rows, "doc_id string, subject string, body string")
        topics, mixes = discover_topics(texts, COLUMNS, str(tmp_path / str(i)), n_topics=4)
        assert [row["words"] for row in topics.collect()] == [[]] * 4
        assert [row["share"] for row in mixes.collect()] == [0.25] * 4 * len(rows)
