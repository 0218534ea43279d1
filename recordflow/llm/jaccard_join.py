"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each document becomes the set of its distinct shingles, hashed and in the global
order of the hashes. Two sets can only link if they differ in few members, so if
the order is cut into more segments than that, some segment is the same in both.
Its members together are a key. The smallest segments are left out as far as enough
others remain, so documents that merely share a line or a common phrase hardly
ever share a key. No step forms pairs:

1. The sets that share a key are tied to the first of them by digest. Each such
   first set and those tied to it are stored in a prefix tree, where the exact
   links are found (``settrie``). Large groups are dealt out in blocks.
2. A key whose sets all hang together by now is settled. The other sets of any
   other key meet in a second tree, at the largest group among them: those inside
   it need only be compared with those outside.
3. The links of both steps are followed to their connected components.

Documents with the same set count as one until the end. Sets are compared by
64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.settrie import SetTrie
from recordflow.llm.sieve import Sieve
from recordflow.llm.textwords import NOT_SPACE, mix, runs, small_batches, small_transfers, word_groups
from recordflow.operators.clusters import connected_components
from recordflow.plans.files import held, staged

BLOCK_MEMBERS = 1_000_000  # shingles of the sets that one block of a large group holds
KEY_PARTS = 4  # parts of the keys that are grouped apart, so that a task holds the keys of one part only


def _shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text of a batch that has words, with its sorted distinct shingles."""
    for group in word_groups(column, NOT_SPACE):
        shingles, at = runs(group.hash, width), 0
        for i, n in enumerate(group.counts.tolist()):
            if n >= width:
                yield group.first + i, np.unique(shingles[at : at + n - width + 1])
            elif n:
                yield group.first + i, runs(group.hash[at : at + n], n)
            at += n


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


class Segments:
    """How many segments the sets of each size are cut into.

    Sizes fall into classes. A set gives keys for its own class and for any larger
    class that a partner may be in. Linked sets differ in at most ``differ`` members,
    each of which spoils one segment; ``count`` is somewhat more.
    """

    def __init__(self, numerator: int, denominator: int, largest: int):
        self.top, self.bottom = numerator, denominator
        lower = [1]
        while lower[-1] <= largest * denominator // numerator:
            lower.append(max(lower[-1] + 1, lower[-1] * 6 // 5))
        self.lower = np.array(lower)
        self.differ = 2 * (self.lower[1:] - 1) * (denominator - numerator) // (denominator + numerator)
        self.count = self.differ + 2 + self.differ // 4

    def keys(self, members: np.ndarray) -> np.ndarray:
        """Keys of a sorted set; sets that can link share one."""
        size, found = len(members), []
        c = int(np.searchsorted(self.lower, size, "right")) - 1
        while self.lower[c] * self.top <= size * self.bottom:
            if self.differ[c]:  # otherwise only equal sets link
                n = int(self.count[c])
                segment = ((members >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
                begin = np.flatnonzero(np.diff(segment, prepend=np.uint64(n + 1)))
                found.append(mix(np.add.reduceat(mix(members + np.uint64(1)), begin) + segment[begin] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(c)))
                # Linked sets have at least ``alike`` segments in common. The last of those, in
                # any order, is kept if each set leaves out fewer segments from the front of it.
                partner = min(int(self.lower[c + 1]) - 1, size * self.bottom // self.top)  # its largest size
                differ = (size + partner) * (self.bottom - self.top) // (self.bottom + self.top)
                alike, empty = n - differ, n - len(begin)
                if empty < alike:
                    sizes = np.diff(begin, append=size)
                    found[-1] = found[-1][np.lexsort((found[-1], sizes))[alike - 1 - empty :]]
                else:
                    # Too many empty segments: linked sets also share one of their first members.
                    prefix = size - -(-size * self.top // self.bottom) + 1
                    found.append(mix(members[:prefix] ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            c += 1
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(docs: DataFrame, width: int, numerator: int, denominator: int) -> DataFrame:
    """A row per document: id, row hash, set size, digest of the set and keys."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(numerator, denominator, 1024)
        for batch in small_batches(batches):
            sizes, digests = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            keys, counts = [], np.zeros(batch.num_rows + 1, np.int64)
            for i, members in _shingle_sets(batch.column(2), width):
                if len(members) * denominator // numerator >= segments.lower[-2]:
                    segments = Segments(numerator, denominator, 2 * len(members))
                sizes[i] = len(members)
                digests[i] = mix(members ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)
                keys.append(segments.keys(members))
                counts[i + 1] = len(keys[-1])
            values = _signed(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes),
                    pa.array(_signed(mix(digests)), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(values)),
                ],
                ["doc_id", "row_key", "n_shingles", "digest", "keys"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(shingle, f"doc_id {kind}, row_key bigint, n_shingles bigint, digest bigint, keys array<bigint>")


def _shared_keys(sets: DataFrame) -> DataFrame:
    """The keys that different sets have in common, each with the first of those sets as its place."""
    keys = sets.select("digest", F.explode("keys").alias("key"))
    parts = [
        keys.where(F.pmod("key", F.lit(KEY_PARTS)) == part)
        .groupBy("key")
        .agg(F.min("digest").alias("place"), F.max("digest").alias("last"))
        .where("place != last")
        for part in range(KEY_PARTS)
    ]
    return reduce(DataFrame.union, parts).drop("last")


def _holders(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """The distinct sets that hold each shared key."""
    known = sets.sparkSession.sparkContext.broadcast(Sieve(shared, "key"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            keys = batch.column(1).flatten().to_numpy()
            passed = known.value.passes(keys)
            yield pa.RecordBatch.from_arrays([pa.array(digests[passed]), pa.array(keys[passed])], ["digest", "key"])

    rows = sets.where("digest is not null").select("digest", "keys")
    return rows.mapInArrow(pick, "digest bigint, key bigint").distinct().join(shared, "key")


def _members(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The sets themselves, for the wanted rows (``row_key``) only."""
    known = docs.sparkSession.sparkContext.broadcast(Sieve(wanted, "row_key"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(known.value.passes(batch.column(0).to_numpy(zero_copy_only=False))))
            found = list(_shingle_sets(batch.column(1), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([i for i, _ in found], pa.int64())), pa.array([m.tobytes() for _, m in found], pa.binary())],
                ["row_key", "members"],
            )

    return docs.select("row_key", "text").mapInArrow(shingle, "row_key bigint, members binary").join(wanted, "row_key")


def _dealt(rows: DataFrame, classes: DataFrame, outsiders_meet: bool = False) -> DataFrame:
    """Deal the sets of each place out to cells that one task can hold.

    Every set inside meets every set outside, and with ``outsiders_meet`` those
    outside also meet each other. Sets inside need not meet.
    """
    rows = rows.distinct().join(classes.select("digest", "n"), "digest")
    members = lambda side: F.ceil(F.sum(F.when(side, F.col("n")).otherwise(0)) / BLOCK_MEMBERS).cast("int")
    sizes = rows.groupBy("place").agg(members(F.col("inside")).alias("inner"), members(~F.col("inside")).alias("outer"))
    own = F.pmod(F.xxhash64("digest"), F.when(F.col("inside"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    outer = F.sequence(F.lit(0), F.col("outer") - 1)
    # A cell: a block of sets inside with one outside, or (from -2 down) two blocks outside.
    across = F.when(F.col("inside"), F.transform(outer, lambda o: F.struct(F.col("own").alias("low"), o.alias("high")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("inner") - 1), lambda i: F.struct(i.alias("low"), F.col("own").alias("high")))
    )
    among = F.transform(
        F.filter(outer, lambda o: o != F.col("own")),
        lambda o: F.struct((-2 - F.least(o, F.col("own"))).alias("low"), F.greatest(o, F.col("own")).alias("high")),
    )
    cells = F.when(F.col("inside") | F.lit(not outsiders_meet), across).otherwise(F.concat(across, among))
    return rows.join(sizes, "place").withColumn("own", own).select("digest", "place", F.inline(cells))


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 4,
    numerator: int = 85,
    denominator: int = 100,
) -> DataFrame:
    """Groups of documents whose shingle sets are similar, directly or through others.

    Two documents link when ``denominator * shared >= numerator * all`` of their
    distinct shingles of ``width`` words; a shorter text is one shingle. Returns a
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links reach. Null and word-free texts have no shingles and link with
    nothing. Repeated rows give repeated results; rows without an id get the
    smallest id of their group, or null. Other columns are ignored.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    with small_transfers(docs.sparkSession), held(_sets(source, width, numerator, denominator), "shingle-sets") as keyed:
        sets = staged(keyed.drop("keys"), "set-digests")
        holders = staged(_holders(keyed, staged(_shared_keys(keyed), "shared-keys")), "key-holders")
    classes = staged(
        sets.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n")),
        "distinct-sets",
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("digest")
        sets = [np.frombuffer(m, np.uint64) for m in group["members"]]
        root = SetTrie(sets, numerator, denominator).components()
        return pd.DataFrame({"digest": group["digest"], "root": group["digest"].to_numpy()[root]})

    def linked(dealt: DataFrame, name: str) -> DataFrame:
        """The sets that meet in a cell of a place, each with the first set of its component there."""
        met = dealt.join(classes.select("digest", "row_key"), "digest")
        members = _members(source, met.select("row_key").distinct(), width)
        found = met.join(members, "row_key").groupBy("place", "low", "high").applyInPandas(link, "digest bigint, root bigint")
        with small_transfers(docs.sparkSession):
            return staged(found.where("digest != root").distinct(), name)

    tied = linked(_dealt(holders.select("digest", "place", (F.col("digest") == F.col("place")).alias("inside")), classes), "first-links")
    roots = tied.groupBy("digest").agg(F.min("root").alias("root"))
    placed = holders.where("digest != place").select("digest", "key").join(roots, "digest", "left").select("digest", "key", F.coalesce("root", "digest").alias("root"))
    largest = (
        placed.groupBy("key", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("key", F.col("most.root").alias("place"))
    )
    unsettled = placed.join(largest, "key").select("digest", "place", (F.col("root") == F.col("place")).alias("inside"))
    met = linked(_dealt(unsettled, classes, outsiders_meet=True), "second-links")

    links = tied.union(met)
    ends = links.select(F.explode(F.array("digest", "root")).alias("node"), F.col("root").alias("key"))
    roots = connected_components(ends).select(F.col("node").alias("digest"), F.col("label").alias("root"))
    rooted = classes.select("digest", "first_id").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("digest", "component_id")
    return sets.select("doc_id", "n_shingles", "digest").join(components, "digest", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
