"""Fingerprints against whole shingle sets."""

import random

from pyspark.sql import functions as F

from recordflow.llm import fingerprints as fp


def made_up(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fp.fingerprint(F.col("a")).alias("fa"), fp.fingerprint(F.col("b")).alias("fb")
    )
    a, b = F.col("fa"), F.col("fb")
    return rows.select("*", fp.likeness(a, b).alias("like"), fp.containment(a, b).alias("within"), fp.merge(a, b).alias("merged")).collect()


def test_short_texts_are_compared_exactly(spark):
    rng = random.Random(1)
    base = [made_up(rng, n) for n in (1, 2, 4, 5, 6, 12, 30)]
    pairs = [(t, t.upper()) for t in base] + [(t, t + " " + made_up(rng, 3)) for t in base] + [(None, ""), ("", " \t"), ("a b", None)]
    for row in compared(spark, pairs):
        a, b = shingles(row["a"]), shingles(row["b"])
        if len(a) < fp.AT_LEAST and len(b) < fp.AT_LEAST:
            assert row["like"] == (len(a & b) / len(a | b) if a | b else 1)
            assert row["within"] == (len(a & b) / len(a) if a else 1)
            assert len(row["fa"]) == len(a)


def test_estimates_for_unequal_lengths(spark):
    rng = random.Random(2)
    pairs = []
    for n, more in ((200, 0), (200, 100), (1500, 1500), (400, 12000), (9000, 300)):
        for _ in range(12):
            part = made_up(rng, n)
            pairs.append((part, f"{made_up(rng, more // 2)} {part} {made_up(rng, more - more // 2)}"))
    error = []
    for row in compared(spark, pairs):
        a, b = shingles(row["a"]), shingles(row["b"])
        assert row["within"] > 0.85
        error.append(row["like"] - len(a & b) / len(a | b))
        smallest = sorted(row["fa"])
        assert smallest == row["fa"] and len(set(smallest)) == len(smallest)
    assert abs(sum(error) / len(error)) < 0.02 and max(map(abs, error)) < 0.3


def test_keeps_every_hash_below_the_threshold(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(made_up(rng, n),) for n in (20, 600, 5000)], "text string")
    both = rows.select(fp.fingerprint(F.col("text")).alias("kept"), fp._shingles(F.col("text")).alias("all")).collect()
    for row in both:
        below = sorted({h for h in row["all"] if h < fp.THRESHOLD})
        assert row["kept"] == (below if len(below) >= fp.AT_LEAST else sorted(set(row["all"]))[: fp.AT_LEAST])


def test_merged_fingerprints_are_those_of_both_texts(spark):
    rng = random.Random(4)
    pairs = [(made_up(rng, n), made_up(rng, m)) for n, m in ((3, 20), (20, 60), (60, 3000), (2000, 2500), (0, 50))]
    rows = spark.createDataFrame(pairs, "a string, b string")
    union = F.sort_array(F.array_union(fp._shingles(F.col("a")), fp._shingles(F.col("b"))))
    want = [r[0] for r in rows.select(fp._keep(union)).collect()]
    assert [r["merged"] for r in compared(spark, pairs)] == want
