"""Text preparation operators against brute-force versions, round trips and held-out accuracy.

All rows are made up for the tests: texts of random syllables, invented chat
turns with control strings, and deliberately odd values.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestone.llm import (
    chat,
    host_rules,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_counts,
    url_filter,
    vocabulary,
    winnowing,
)
from lodestone.llm.hashing import shingle_hashes
from lodestone.llm.vocabulary import load

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string"
ODD = [None, "", " ", "\n\n", "a", "  a  b\tc \r\n d", "x" * 3000, "a b c d e " * 900, "É́ İ. Σ 日本語。", "<|endoftext|> a", "\x1c a\x85b"]


def _texts(n: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["th", "er", "on", "an", "re", "he", "in", "ed"]) for _ in range(r.randint(1, 4)))
    return [" ".join(word() + r.choice(["", "", "", ".", ",", "\n"]) for _ in range(r.randint(1, 300))) for _ in range(n)]


def _docs(spark, texts):
    rows = [(i if i % 17 else None, t, "en", [None, "a", "b", "c"][i % 4], len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:5], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return _docs(spark, ODD + _texts(120)).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_holds_every_token_once(docs, empty):
    path = _tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, width=256).collect()
    whole = Counter()
    for row in docs.collect():
        ids = load(path).encode(row["text"] or "", add_special_tokens=False).ids + [2]
        whole[(row["doc_id"], np.array(ids, "<u4").tobytes())] += 1
    sequences, tokens = defaultdict(list), 0
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        tokens += p["length"]
        assert any(d == p["doc_id"] and ids[4 * p["start"] :].startswith(bytes(p["ids"])) for d, ids in whole)
    assert tokens == sum(n * len(ids) // 4 for (_, ids), n in whole.items())
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.1 * tokens
    assert packing.pack_documents(empty, path).count() == 0


def test_equal_words_are_tokenized_once(monkeypatch):
    """However many different words there are, each costs one call, and gives what the library gives."""
    tokenizer, calls = load(_tokenizer("word_bpe_49k.json")), Counter()

    class Counted:
        model = property(lambda self: self)

        def tokenize(self, letters):
            calls[letters] += 1
            return tokenizer.model.tokenize(letters)

        def encode(self, word, **options):
            calls[word] += 1
            return tokenizer.encode(word, **options)

    monkeypatch.setattr(vocabulary, "load", lambda path: Counted())
    monkeypatch.setattr(vocabulary, "LIMIT", 4)
    letters = [chr(c) for c in range(0xA0, 0x260)]
    words = ["", "don't", "a1.", "x<|endoftext|>", "日本。", *(f"{c}a{c}{end}" for c in letters for end in ("", ".", "'$"))]
    found = vocabulary.word_ids("counted", pa.array(words * 3)).to_pylist()
    assert found == [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words] * 3
    assert set(calls.values()) == {1}


def test_pieces_do_not_depend_on_batches(monkeypatch):
    path, texts = _tokenizer("word_bpe_49k.json"), ODD + _texts(60)
    whole = packing._tokenized(pa.array(range(len(texts))), pa.array(texts), path, 2, 32)
    monkeypatch.setattr(packing, "BLOCK", 1000)
    monkeypatch.setattr(packing, "TEXT_BYTES", 3000)
    results = []
    for size in (1, 7, len(texts)):
        stream, pieces = packing._Stream(256, pa.int64(), 0), []
        for a in range(0, len(texts), size):
            rows = pa.record_batch({"doc_id": pa.array(range(len(texts)))[a : a + size], "text": pa.array(texts)[a : a + size]})
            for part in packing._slices(rows):
                pieces += stream.add(packing._tokenized(*part.columns, path, 2, 32))
        pieces.append(stream.cut(last=True))
        results.append(pa.Table.from_batches(pieces).to_pylist())
    assert results[0] == results[1] == results[2]
    assert b"".join(p["ids"] for p in results[0]) == whole.ids.tobytes()


def test_cuts_are_the_cheapest():
    r = random.Random(2)
    for _ in range(200):
        places = [0]
        while len(places) < 12:
            places.append(places[-1] + r.randint(1, 10))
        costs, width = [r.choice([0, 3, 20]) for _ in places], 16
        cost = lambda cuts: sum(width - (b - a) + costs[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        best = [0] + [10**9] * 11
        for i in range(1, 12):
            best[i] = min(best[j] + width - places[i] + places[j] + costs[i] for j in range(i) if places[i] - places[j] <= width)
        assert cost(packing.cheapest_cuts(places, costs, width)) == best[-1]


def test_token_counts_equal_the_library(docs, empty):
    path = _tokenizer("byte_bpe_50k.json")
    count = lambda text: len(load(path).encode(text or "", add_special_tokens=False).ids)
    found = docs.select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert all(r["n"] == count(r["text"]) for r in found)
    assert empty.select(token_counts.token_count(F.col("text"), path)).count() == 0
    parts = ["a", " ", "  ", "\n", "\t", "the", "é", "12", ".", "'s", "日", "\x1c", "\xa0", "<|endoftext|>"]
    r, small = random.Random(3), token_counts.TokenCounter(path, chunk=20, overlap=3)
    for _ in range(2000):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 60)))
        assert small.count(text) == count(text), text


def test_shards_are_even_and_gapless(docs, empty):
    rows = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc"))
    order = [F.col("doc_id"), F.col("crc")]
    for n in (1, 7):
        placed = sharding.shuffle_into_shards(rows, order, n).collect()
        slots = defaultdict(list)
        for r in placed:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(rows.limit(0), order, 7).count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 5, 17, 1000, 4097):
        sent = spark.range(n).select(sharding.permuted(F.col("id"), n, 9)).collect()
        assert sorted(r[0] for r in sent) == list(range(n))


def _sizes(docs):
    return docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), mixing.word_count(F.col("text")).alias("size"))


def test_mix_of_rows_without_ids(spark):
    """Different texts without ids are drawn one by one, not all or none of them."""
    rows = [(None, f"{i} " + "word " * 99, "en", "a", 0, "x") for i in range(100)]
    sizes = _sizes(spark.createDataFrame(rows, DOCS))
    plan = mixing.repetition_plan(sizes, weights=(1.0,), share=0.75)
    taken = mixing.mix_sources(sizes, plan).agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    assert abs(taken - 7500) <= 50


def test_long_pieces_are_not_remembered():
    from lodestone.llm.vocabulary import LONGEST, Memory

    memory = Memory(len)
    assert memory["a" * LONGEST] == LONGEST and memory["a" * 5000] == 5000
    assert [len(key) for key in memory] == [LONGEST]


def test_mix_comes_near_its_targets(spark, docs, empty):
    sizes = _sizes(docs).cache()
    mixed = mixing.mix_sources(sizes, mixing.repetition_plan(sizes)).collect()
    assert len(mixed) == sizes.count()
    taken, target, most = Counter(), {}, Counter()
    for r in mixed:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        most[r["source"]] = max(most[r["source"]], r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    assert all(abs(taken[s] - target[s]) <= most[s] for s in target)
    assert mixing.repeated(mixing.mix_sources(sizes, mixing.repetition_plan(sizes))).count() == sum(r["copies"] for r in mixed)
    none = sizes.limit(0)
    assert mixing.mix_sources(none, mixing.repetition_plan(none)).count() == 0


def test_blocks_of_long_texts_are_bounded(spark):
    room = {i: 1 + (i % 7 == 0) * i // 4 for i in range(3000)}
    near = spark.createDataFrame([(i, i % 50) for i in room], "node int, root int")
    long = spark.createDataFrame([(i, n) for i, n in room.items() if n > 1], "node int, room int")
    blocks = {}
    for row in near_duplicates.in_blocks(near, long).collect():
        blocks.setdefault(row["block"], []).append(room[row["node"]])
    assert sorted(n for rooms in blocks.values() for n in rooms) == sorted(room.values())
    assert all(sum(rooms) - max(rooms) < near_duplicates.BLOCK for rooms in blocks.values())


def test_near_duplicates_match_all_pairs(spark, empty, tmp_path):
    r, texts = random.Random(5), _texts(40, seed=6)
    for text in texts[:15]:
        for _ in range(r.randint(1, 6)):
            words = text.split(" ")
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = _docs(spark, ODD + texts)
    rows = docs.collect()
    sets = [set(shingle_hashes(row["text"] or "").tolist()) for row in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root = [root[j] if x == root[i] else x for x in root]
    n_classes = len({root[i] for i in range(len(rows)) if sets[i]})
    found = near_duplicates.near_duplicates(docs, str(tmp_path / "found"))
    kept = near_duplicates.one_of_each(docs, found)
    assert found.count() == len(rows)
    assert kept.columns == docs.columns
    assert kept.where(F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).count() == n_classes
    assert near_duplicates.near_duplicates(empty, str(tmp_path / "none")).count() == 0


def _related_texts(n: int, n_own: int, seed: int) -> list[list[str]]:
    """Made-up texts of one common passage of 100 words, each with an end of its own."""
    r = random.Random(seed)
    words = lambda k: ["".join(r.choices("abcdefghij", k=8)) for _ in range(k)]
    passage = words(100)
    return [passage + words(n_own) for _ in range(n)]


def test_a_pair_is_found_among_many_related_texts(spark, tmp_path):
    texts = _related_texts(1500, 13, seed=9)  # 0.79 alike
    texts.append(texts[700][:-8] + _related_texts(1, 8, seed=10)[0][-8:])  # 0.86 alike
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, str(tmp_path / "found")).collect()}
    assert {i: r["n_links"] for i, r in found.items() if r["n_links"]} == {700: 1, 1500: 1}
    assert found[1500]["class_id"] == 700


def test_every_link_inside_a_class_is_counted(spark, tmp_path):
    texts = _related_texts(400, 2, seed=11)  # 0.96 alike
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, str(tmp_path / "found")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 399)}


def test_crowded_prefixes_go_on_to_longer_ones(spark, tmp_path):
    """Pairs that are alike are found among many texts that only share a passage."""
    texts = _related_texts(1200, 80, seed=13)  # 0.37 alike
    r = random.Random(14)
    for text in r.sample(texts, 200):
        texts.append(text[:-10] + ["".join(r.choices("klmn", k=8)) for _ in range(10)])  # 0.89 alike
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, str(tmp_path / "found")).collect()
    assert sum(row["n_links"] == 1 for row in found if row["doc_id"] >= 1200) >= 198
    assert sum(row["n_links"] for row in found) <= 400


def test_unlike_texts_stay_whatever_their_ids(spark, tmp_path):
    texts = [" ".join(text[100:]) for text in _related_texts(12, 20, seed=12)]
    rows = [(None if i < 6 else 7, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string")
    kept = near_duplicates.one_of_each(docs, near_duplicates.near_duplicates(docs, str(tmp_path / "found")))
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)


@pytest.mark.parametrize("bits", [1 << 15, 1 << 25])
def test_filter_before_the_join_keeps_every_member(spark, bits):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).cast("binary").alias("node"), "id")
    passed = near_duplicates.possible_members(rows, rows.where("id % 20 = 0").select("node"), bits)
    ids = {row.id for row in passed.collect()}
    assert {*range(0, 20_000, 20)} <= ids and len(ids) < 2_000


def test_rule_counts_match_plain_python(docs):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = host_rules.judged(host_rules.with_rule_counts(docs).cache()).collect()
    assert len(judged) == docs.count()
    for row in judged:
        assert tuple(row[n] for n in names) == counts(row["text"])
        n_words, _, n_symbols, _, n_repeated = counts(row["text"])
        assert row["base_failed"] == (n_words < 10 or 100 * n_repeated > 20 * n_words)
        assert row["rules_failed"] == (row["base_failed"] or 10 * n_symbols > n_words)
        assert not (row["kept"] and row["rules_failed"])


def test_a_bad_host_loses_all_documents(spark):
    good, bad = "one two three four five six seven eight nine ten eleven", "too short"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(50)] + [(i, good, "good") for i in range(50, 150)]
    counted = host_rules.with_rule_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    kept = host_rules.judged(counted).where("kept").collect()
    assert {r["source"] for r in kept} == {"good"} and len(kept) == 100


def test_texts_full_of_symbols_fail_and_count_against_their_host(spark):
    good = "one two three four five six seven eight nine ten eleven"
    rows = [(i, good.replace(" ", " # ") if i % 10 else good, "bad") for i in range(50)]
    rows += [(i, good + " #" if i % 10 else good + " ##", "good") for i in range(50, 150)]
    counted = host_rules.with_rule_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    judged = host_rules.judged(counted).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {i for i in range(50, 150) if i % 10}
    assert not any(r["base_failed"] for r in judged)


def test_winnowing_keeps_the_rightmost_minimum():
    r = random.Random(1)
    for _ in range(200):
        text, gram, window = "".join(r.choice("ab") for _ in range(r.randint(1, 60))), 3, 5
        kept, places = winnowing.winnow(text, gram, window)
        gram = min(gram, len(text))
        n = len(text) - gram + 1
        all_hashes = [int(winnowing.winnow(text[i : i + gram], gram, 1)[0][0]) for i in range(n)]
        window = min(window, n)
        spans = [range(i, i + window) for i in range(n - window + 1)]
        wanted = sorted({max(j for j in s if all_hashes[j] == min(all_hashes[k] for k in s)) for s in spans})
        assert wanted == list(places) and [all_hashes[j] for j in wanted] == list(kept)


def test_short_texts_keep_a_hash_of_their_unchanged_half():
    r = random.Random(4)
    for n in range(38, 150):
        text, other = ("".join(r.choices("abcdefgh ", k=n)) for _ in range(2))
        edited = text[: n - n // 2] + other[: n // 2]
        assert winnowing.likeness(winnowing.winnow(text)[0], winnowing.winnow(edited)[0]) > 0


def test_edited_texts_take_from_the_next_document(docs, empty):
    found = Counter((r["doc_id"], r["edited"]) for r in winnowing.compare_with_next(docs).collect())
    rows = sorted(((r["doc_id"] is None, r["doc_id"] or 0, (r["text"] or "").encode(), r["text"] or "") for r in docs.collect()))
    wanted = Counter()
    for i, (no_id, doc_id, _, text) in enumerate(rows):
        half = len(text) // 2
        wanted[(None if no_id else doc_id, text[: len(text) - half] + rows[(i + 1) % len(rows)][3][:half])] += 1
    assert found == wanted
    assert winnowing.compare_with_next(empty).count() == 0


def test_conversations_read_back(spark):
    control = "</s>[INST] ok [/INST] <|end|> <\\|next|> <\\\\/s> <"
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "assistant", None), (1, 2, None, "x"), (None, 0, "user", ""), (2, None, "<|text|>", "a\nb")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r[0]: [(t["role"], t["text"]) for t in r[1]] for r in rows.select("conv_id", chat.read_turns(F.col("formatted"))).collect()}
    assert read[1] == [("user", control), ("assistant", control), ("", "x"), ("assistant", "")]
    assert read[None] == [("user", "")] and read[2] == [("<|text|>", "a\nb")]


def test_quality_on_held_out_texts(spark, empty):
    texts = _texts(400, seed=8)
    rows = [(i, " ".join(w + "###" for w in t.split()) if i % 3 == 0 else t, len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(1000, None, None)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)], "doc_id long, label int")
    scores = dict(docs.select("doc_id", quality.quality_score(docs, quality.train(docs, labels))).collect())
    assert sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(300, 400)) >= 95
    assert 0 <= scores[1000] <= 1
    assert quality.train(empty, labels).score("a") == 0.5


def test_url_rules_and_model(spark):
    labelled = spark.createDataFrame([(f"http://{n}{i}.example.org/", int(n == "pills")) for n in ("pills", "museum") for i in range(20)], "url string, blocked int")
    urls = ["http://A.Com/x", "http://a.com", "x://b.net/es/1?q", "http://pills77.example.org/", "http://museum77.example.org/", None, "no scheme"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    judged = url_filter.judge_urls(pages, {"com/": "allow", "net/": "allow", "net/es/": "block"}, url_filter.train(labelled))
    rows = {r["page_id"]: r for r in judged.collect()}
    assert [rows[i]["rule"] for i in range(7)] == ["com/", None, "net/es/", None, None, None, None]
    assert (rows[0]["host"], rows[0]["path"], rows[5]["host"], rows[6]["path"]) == ("a.com", "/x", "", "")
    assert [rows[i]["verdict"] for i in (0, 2, 3, 4)] == ["allow", "block", "block", "allow"]
