"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats benchmark text. The unit is a
window: ``WINDOW`` consecutive words of an item, or the whole of a shorter item.
Both sides are winnowed: of every run of k-word hashes that a window can hold,
the smallest is kept as a fingerprint, so any shared window shares at least one
fingerprint. Documents' fingerprints pass a filter of fixed size that knows all
benchmark fingerprints, and the few that remain are joined with the benchmark's
and extended word by word in both directions. Only matches that grow to a whole
window count, so the result is exact however the hashes fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.sieve import Sieve
from recordflow.llm.textwords import ALPHANUMERIC, WordGroup, winnow, word_groups
from recordflow.plans.files import staged

WINDOW = 13
#: Copies of each benchmark fingerprint, so that a passage found in a large part
#: of all documents is joined by as many tasks.
SPREAD = 16

_MARK = "struct<size: int, gram: bigint, at: int, core: string, before: array<string>, after: array<string>>"
_MARK_ARROW = pa.struct(
    [
        ("size", pa.int32()),
        ("gram", pa.int64()),
        ("at", pa.int32()),
        ("core", pa.string()),
        ("before", pa.list_(pa.string())),
        ("after", pa.list_(pa.string())),
    ]
)


def gram_length(window: int) -> int:
    """Words of a fingerprint that any shared window of this many words has to contain."""
    return window - window * 5 // 13


def _winnow(group: WordGroup, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the fingerprints that windows of this many words keep, and all k-gram hashes."""
    return winnow(group, gram_length(window), window, seed=window)


def _marks(group: WordGroup, window: int, at: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Each k-gram with its text and the words around it that a window can still reach."""
    k = gram_length(window)
    first = np.concatenate([[0], np.cumsum(group.counts)])
    for i, text in zip(at.tolist(), group.text_of[at].tolist(), strict=True):
        begin, end = int(first[text]), int(first[text + 1])
        yield text, {
            "size": window,
            "gram": int(grams[i].astype(np.int64)),
            "at": i - begin,
            "core": " ".join(group.words(i, i + k)),
            "before": group.words(max(begin, i - (window - k)), i)[::-1],
            "after": group.words(i + k, min(end, i + window)),
        }


def benchmark_fingerprints(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per fingerprint of every item: ``item`` and ``mark``."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks = [], []
            for group in word_groups(batch.column(1), ALPHANUMERIC):
                for size in np.unique(np.minimum(group.counts, WINDOW)):
                    if size:
                        at, grams = _winnow(group, int(size))
                        at = at[np.minimum(group.counts, WINDOW)[group.text_of[at]] == size]
                        for i, mark in _marks(group, int(size), at, grams):
                            rows.append(group.first + i)
                            marks.append(mark)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(marks, _MARK_ARROW)], ["item", "mark"]
            )

    kind = benchmark.schema[item].dataType.simpleString()
    source = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    return source.mapInArrow(fingerprints, f"item {kind}, mark {_MARK}")


def document_marks(docs: DataFrame, fingerprints: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words`` and the ``marks`` that may match."""
    known = docs.sparkSession.sparkContext.broadcast(Sieve(fingerprints, "mark.gram"))
    windows = sorted(r["size"] for r in fingerprints.select("mark.size").distinct().collect())  # WINDOW at most

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, marks = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for group in word_groups(batch.column(2), ALPHANUMERIC):
                counts[group.first : group.first + len(group.counts)] = group.counts
                for window in windows:
                    at, grams = _winnow(group, window)
                    at = at[known.value.passes(grams[at])]
                    for i, found in _marks(group, window, at, grams):
                        marks[group.first + i].append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), pa.array(marks, pa.list_(_MARK_ARROW))],
                ["doc_id", "text_key", "n_words", "marks"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return source.mapInArrow(mark, f"doc_id {kind}, text_key bigint, n_words bigint, marks array<{_MARK}>")


def _agreeing(a: str, b: str) -> Column:
    """How many leading entries of two arrays are equal."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """What each document shares with a benchmark.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a benchmark window), ``items`` (ids of the items whose
    windows occur, sorted as text) and ``spans`` (the matches, in words, end
    exclusive; they may overlap). Null and word-free texts have no words and no hits, and
    word-free items no windows. Repeated rows give repeated results; items that
    repeat count once; an item without an id hits words but is not listed. Other
    columns of either table are ignored.
    """
    fingerprints = staged(benchmark_fingerprints(benchmark, item, item_text), "benchmark-fingerprints")
    marked = staged(document_marks(docs, fingerprints, doc_id, text), "document-marks")
    found = marked.select("doc_id", "text_key", F.explode("marks").alias("d")).distinct()
    found = found.select(
        "doc_id", "text_key", "d", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SPREAD)).alias("part"), "d.gram", "d.size"
    )
    items = fingerprints.select("item", F.col("mark").alias("b"), "mark.gram", "mark.size").dropDuplicates()
    items = items.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    left, right = _agreeing("d.before", "b.before"), _agreeing("d.after", "b.after")
    grown = (
        found.join(items, ["gram", "size", "part"])
        .where(F.col("d.core") == F.col("b.core"))
        .select("doc_id", "text_key", "item", "size", "d.at", "d.core", left.alias("left"), right.alias("right"))
        .select(
            "doc_id",
            "text_key",
            "item",
            "size",
            (F.col("at") - F.col("left")).alias("start"),
            (F.col("at") + F.size(F.split("core", " ")) + F.col("right")).alias("end"),
        )
        .where(F.col("end") - F.col("start") >= F.col("size"))
    )
    hits = grown.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    hits = hits.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "items", "spans")
    same = marked["doc_id"].eqNullSafe(hits["_doc"]) & (marked["text_key"] == hits["_key"])
    no_spans = F.array().cast("array<struct<start: int, end: int>>")
    out = marked.drop("marks").join(hits, same, "left").select(
        F.col("doc_id").alias(doc_id),
        "n_words",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", no_spans).alias("spans"),
    )
    return out.select(doc_id, "n_words", _covered("spans").alias("n_hit"), "items", "spans")


def _covered(ranges: str) -> Column:
    """Words inside any of the ranges, which are sorted by their start."""
    state = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    grow = lambda s, r: F.struct(
        (s["n"] + F.greatest(r["end"] - F.greatest(r["start"], s["reach"]), F.lit(0))).alias("n"),
        F.greatest(s["reach"], r["end"]).alias("reach"),
    )
    return F.aggregate(ranges, state, grow, lambda s: s["n"])


def is_contaminated() -> Column:
    """A twentieth of the document's words, and at least one, repeats the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
