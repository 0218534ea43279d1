"""Benchmark overlap against a brute-force search of every window."""

import random
import re

from recordflow.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
        yield doc_id, len(own), len(hit), sorted(found)


def result(spark, docs, items):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, doc_id string")
    rows = benchmark_overlap(docs, items).collect()
    for r in rows:
        assert r["n_hit"] == len({i for s in r["spans"] for i in range(s["start"], s["end"])})
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_words"], r["n_hit"], r["items"]) for r in rows)


def test_matches_brute_force(spark):
    """Few distinct words make many partial, repeated and overlapping matches."""
    rng = random.Random(5)
    some = lambda n, kinds: " ".join(rng.choice(["a", "B", "c9", "é", "Ü"][:kinds]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 7, 12, 13, 14, 30]) + 4 * (i % 3), 5)) for i in range(12)]
    items += [(3, items[3][1]), (50, None), (51, ""), (52, "--")]
    docs = [(i, some(rng.randrange(80), 5)) for i in range(40)]
    docs += [(100 + i, f"{some(9, 5)}, {items[i][1].upper()}! {some(9, 5)}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "?!"), (100, docs[40][1]), (-1, docs[41][1])]
    assert result(spark, docs, items) == sorted(brute_force(docs, items))


def test_missing_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    assert result(spark, [(None, text)], [(None, text)]) == [(-1, 13, 13, [])]
    assert result(spark, [(1, text)], []) == [(1, 13, 0, [])]
    assert result(spark, [], [(1, text)]) == []


def test_long_text(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    text = ("filler " * 300_000) + passage
    assert result(spark, [(1, text)], [(7, passage)]) == [(1, 300_013, 13, ["7"])]
