"""How quality filters overlap: what each removes in every order of applying them.

A document's failures form a set of filters. The number of documents that a
coalition of filters removes together makes a cooperative game. Its potential
(Hart and Mas-Colell) is found coalition by coalition, the smallest first: the
potential of a coalition is its worth plus the potentials of the coalitions with
one filter fewer, divided by its size. A filter's Shapley value, the mean of what
it removes over all orders, is the potential of all filters less the potential
without it, and what it removes at one step of one order is the difference
between two coalitions. So the documents are read once, to count the sets of
failures, and never again for an order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at the text alone.

    A: fewer than 200 words; B: fewer than half of its words are distinct; C: more
    than 3% of its characters are A to Z; D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` (language) by the set of filters they fail.

    ``failed`` has a bit for each filter, A the lowest. Filter E fails a document
    whose text an earlier document has, by ``doc_id``, whether or not that one stays.
    ``good`` and ``toxic`` count those labelled so. A null text is empty and a null
    language is the empty one. Repeated rows each count; the rows of the earliest
    document with a text all pass E. A row without an id passes E and has no label.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(fails, _bit(name)).otherwise(0) for name, fails in text_failures(text).items()), F.lit(0))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("failed")
    )
    labelled = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = ["n", "good", "toxic"]
    by_doc = (
        rows.join(labelled, "doc_id", "left")
        .groupBy("doc_id", "part", "digest", "failed")
        .agg(F.count("*").alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts[1:]])
    )
    # Copies are folded before they meet, so a text that a third of all documents
    # share leaves one row for each language.
    by_text = by_doc.groupBy("digest", "part", "failed").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[F.sum(F.when(F.col("doc_id").isNull(), F.col(c)).otherwise(0)).alias(f"{c}_without_id") for c in counts],
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", *counts))).alias("earliest"),
    )
    first = by_text.groupBy("digest").agg(F.min("earliest.doc_id").alias("first_id"))
    holds_first = F.col("earliest.doc_id") == F.col("first_id")
    passing = {c: F.col(f"{c}_without_id") + F.when(holds_first, F.col("earliest")[c]).otherwise(0) for c in counts}
    split = F.array(
        F.struct("failed", *[passing[c].alias(c) for c in counts]),
        F.struct((F.col("failed") + _bit("E")).alias("failed"), *[(F.col(c) - passing[c]).alias(c) for c in counts]),
    )
    return (
        by_text.join(first, "digest")
        .select("part", F.inline(split))
        .groupBy("part", "failed")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def _potential(worth: Column, players: int) -> Column:
    """Potentials of all coalitions, times the number of orders, so that they are whole numbers."""

    def add(known: Column, coalition: Column) -> Column:
        smaller = [
            F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(players)
        ]
        total = sum(smaller, factorial(players) * F.get(worth, coalition))
        return F.concat(known, F.array(F.call_function("div", total, F.bit_count(coalition).cast("long"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << players) - 1)), F.array(F.lit(0).cast("long")), add)


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for the counts of ``failure_counts``.

    One row per part, ``filter_order`` and ``step``. ``kept``: documents left after
    the step; ``removed``: removed at it, with ``good_lost`` and ``toxic_lost`` of
    them labelled so; ``redundant``: those that fail its filter but went earlier;
    ``unique_fails``: those that fail its filter alone; ``shapley``: what its filter
    removes, summed over all orders. A table without documents gives no rows.
    """
    players = len(FILTERS)
    everyone = (1 << players) - 1
    fails_any = lambda coalition: F.col("failed").bitwiseAND(coalition) != 0
    removed_by = lambda c: F.array(*[F.sum(F.when(fails_any(s), F.col(c)).otherwise(0)) for s in range(everyone + 1)])
    games = counts.groupBy("part").agg(
        F.sum("n").alias("total"), removed_by("n").alias("worth"), removed_by("good").alias("good"), removed_by("toxic").alias("toxic")
    ).withColumn("potential", _potential(F.col("worth"), players))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    bit = lambda letter: F.call_function("shiftleft", F.lit(1), F.instr(F.lit(FILTERS), letter) - 1)
    steps = (
        games.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(players))))
        .withColumn("own", bit(F.substring("filter_order", F.col("step"), F.lit(1))))
        .withColumn(
            "before",
            F.aggregate(
                F.sequence(F.lit(0), F.col("step") - 1),
                F.lit(0),
                lambda seen, i: seen + F.when(i > 0, bit(F.substring("filter_order", i, F.lit(1)))).otherwise(0),
            ),
        )
    )
    own, before = F.col("own"), F.col("before")
    gained = lambda game: F.get(game, before + own) - F.get(game, before)
    without = F.lit(everyone) - own
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("worth", before + own)).alias("kept"),
        gained("worth").alias("removed"),
        (F.get("worth", own) - gained("worth")).alias("redundant"),
        (F.get("worth", F.lit(everyone)) - F.get("worth", without)).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - F.get("potential", without)).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interaction of the five filters over all documents; see ``audit_orders``."""
    return audit_orders(failure_counts(docs, labels))
