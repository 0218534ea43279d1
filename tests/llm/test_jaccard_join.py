"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np

from recordflow.llm import jaccard_join
from recordflow.llm.jaccard_join import Segments, near_duplicates
from recordflow.llm.settrie import SetTrie

members = jaccard_join._members


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def all_pairs(sets):
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(sets)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= 85 * len(a | b):
            root[max(top(i), top(j))] = min(top(i), top(j))
    return [top(i) for i in range(len(sets))]


def texts():
    """Made-up texts: families of copies with a growing number of edits, and odd cases."""
    rng = random.Random(3)
    out = ["", " \t\n", "one", "ONE", "one two", "one two three", "One two\nthree", "a\x00b c", "a\x1cb c"]
    for size in (4, 6, 8, 9, 12, 20, 45, 130, 400):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 3, 5):
            words = list(base)
            for _ in range(edits * max(1, size // 100)):
                words[rng.randrange(size)] = f"w{rng.randrange(500)}"
            if rng.random() < 0.4:
                words += [f"w{rng.randrange(500)}" for _ in range(rng.randrange(1 + size // 6))]
            out.append(" ".join(words))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, digest int")
    got = sorted(tuple(r) for r in near_duplicates(docs).collect())
    sets = [shingles(t) for _, t in rows]
    want = [(i, len(s), rows[r][0]) for (i, _), s, r in zip(rows, sets, all_pairs(sets), strict=True)]
    assert got == sorted(want)


def test_matches_all_pairs(spark):
    check(spark, [*enumerate(texts()), (1000, None)])


def test_large_groups_are_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 300)
    check(spark, list(enumerate(texts())))


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "A b"), (5, "a B"), (None, "c"), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(5, 1, 5), (5, 1, 5), (None, 0, None), (None, 1, 5), (None, 1, None)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(1)
    both = [(85, Segments(85, 100, 5000)), (80, Segments(80, 100, 5000))]
    for i in range(8000):
        numerator, segments = both[i % 2]
        n = int(rng.integers(2, 400))
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
        away = int(rng.integers(0, n * (100 - numerator) // 100 + 1))
        b = np.unique(np.concatenate([a[rng.permutation(len(a))[away:]], rng.integers(0, 2**63, int(rng.integers(0, 3 + n // 9))).astype(np.uint64)]))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= numerator * (len(a) + len(b) - shared) and not len(a) == len(b) == shared:
            assert len(np.intersect1d(segments.keys(a), segments.keys(b)))


def test_common_lines_group_nothing(spark, monkeypatch):
    """Documents that share frequent lines only are hardly ever compared, and never grouped."""
    rng = random.Random(5)
    lines = [" ".join(f"l{i}x{k}" for k in range(12)) for i in range(4)]
    rows = [(i, f"{rng.choice(lines)} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(200))) for i in range(400)]
    compared = []
    monkeypatch.setattr(jaccard_join, "_members", lambda docs, wanted, width: compared.append(wanted.count()) or members(docs, wanted, width))
    check(spark, rows)
    assert max(compared) < 12


def test_tree_finds_the_links_of_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(60):
        base = rng.integers(0, 2**62, 40).astype(np.uint64)
        sets = []
        for _ in range(25):
            keep = base[rng.random(40) > rng.choice([0.02, 0.1, 0.2])]
            sets.append(np.unique(np.concatenate([keep, rng.integers(0, 50, int(rng.integers(1, 4))).astype(np.uint64)])))
        sets = list({s.tobytes(): s for s in sets}.values())
        assert SetTrie(sets, 85, 100).components() == all_pairs([set(s.tolist()) for s in sets])



def test_shared_keys_of_every_part(spark):
    keys = [*range(-6, 7), 2**63 - 1, -(2**63)]
    rows = [(30, keys), (10, keys[::2]), (20, keys[::3]), (30, keys), (None, [])]
    found = jaccard_join._shared_keys(spark.createDataFrame(rows, "digest bigint, keys array<bigint>")).collect()
    places = {k: 10 if i % 2 == 0 else 20 for i, k in enumerate(keys) if i % 2 == 0 or i % 3 == 0}
    assert sorted((r["key"], r["place"]) for r in found) == sorted(places.items())
