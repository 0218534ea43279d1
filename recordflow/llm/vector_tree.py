"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then sent down to its
leaf. A query takes the branches in the order of how near their centres are,
from one priority queue over the whole tree, and so reaches the likeliest leaves
first. How many leaves it visits is calibrated on the sample, widening until
the neighbours found there reach the wanted recall. A query whose leaves hold too
few vectors goes on to further ones.

Leaves and their visitors are dealt out in blocks of bounded size, and a block of
queries meets a block of vectors as two matrices.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.plans.files import staged

SAMPLE = 20_000  # vectors that the tree is fitted and calibrated on
BRANCHES = 8
LEAF_ROWS = 2_000  # a leaf that would hold more vectors of the whole table is split; each visit copies a query
BLOCK_ROWS = 4_000
CALIBRATION_QUERIES = 200
HELD_ROWS = 500_000  # neighbours that a task holds to merge before it passes them on


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, summed in the order of the components, so that equal vectors tie exactly."""
    out = np.zeros((len(queries), len(vectors)))
    for d in range(queries.shape[1]):
        out += queries[:, d, None] * vectors[None, :, d]
    return out


def merged(found: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of each query among what one task found, in tables of bounded size.

    A query visits many leaves, and most of what it finds in one is beaten in another.
    """
    held, rows = [], 0
    for part in found:
        held.append(part)
        rows += len(part)
        if rows > HELD_ROWS:
            best = _nearest(held, k)
            held, rows = [best], len(best)
            if rows > HELD_ROWS // 2:
                yield best
                held, rows = [], 0
    if held:
        yield _nearest(held, k)


def _nearest(parts: list[pd.DataFrame], k: int) -> pd.DataFrame:
    rows = pd.concat(parts).sort_values(["score", "vec_id"], ascending=[False, True])
    return rows.groupby("query_id", sort=False).head(k)


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors of one length as the rows of a matrix."""
    components = rows.field("vector").flatten().to_numpy(zero_copy_only=False)
    return rows.field("id").to_numpy(zero_copy_only=False), components.reshape(len(rows), -1)


class VectorTree:
    """Centres of the branches, and for each node its children or its leaf number."""

    def __init__(self, sample: np.ndarray, rows: int, seed: int = 7):
        self.centres, self.children, self.leaf_of = [sample.mean(axis=0)], [[]], [-1]
        self.leaves = 0
        rng, weight = np.random.default_rng(seed), rows / max(1, len(sample))
        waiting = [(0, np.arange(len(sample)))]
        while waiting:
            node, own = waiting.pop()
            parts = self._split(sample[own], rng) if len(own) * weight > LEAF_ROWS and len(own) > BRANCHES else []
            if len(parts) < 2:
                self.leaf_of[node] = self.leaves
                self.leaves += 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                self.centres.append(sample[own[part]].mean(axis=0))
                self.children.append([])
                self.leaf_of.append(-1)
                waiting.append((len(self.centres) - 1, own[part]))
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(points: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        different = np.unique(points, axis=0)
        centres = different[rng.permutation(len(different))[:BRANCHES]]
        for _ in range(10):
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
            centres = np.array([points[nearest == c].mean(axis=0) for c in np.unique(nearest)])
        return [np.flatnonzero(nearest == c) for c in np.unique(nearest)]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, own = waiting.pop()
            below = self.children[node]
            if not below:
                out[own] = self.leaf_of[node]
            elif len(own):
                centres = self.centres[below]
                nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors[own] @ centres.T, axis=1)
                waiting += [(child, own[nearest == c]) for c, child in enumerate(below)]
        return out

    def visit(self, query: np.ndarray, leaves: int, held: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first leaves that a query reaches, best branch first.

        With ``held``, the vectors in each leaf, more are visited until they hold ``rows``.
        """
        near, queue, found, reached = self.centres @ query, [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or reached < rows):
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-near[child], child))
            else:
                found.append(self.leaf_of[node])
                reached += 0 if held is None else held[found[-1]]
        return found

    def calibrate(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit until the sample's own neighbours are found with this recall."""
        queries, leaf = sample[:CALIBRATION_QUERIES], self.assign(sample)
        scores = inner_products(queries, sample)
        needed = []
        for i, query in enumerate(queries):
            place = np.empty(self.leaves, np.int64)
            place[self.visit(query, self.leaves)] = np.arange(self.leaves)
            others = np.delete(np.argsort(-scores[i], kind="stable")[: k + 1], 0)
            needed.append(place[leaf[others]])
        needed = np.sort(np.concatenate(needed)) if needed else np.zeros(0, np.int64)
        return int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else 1


def _usable(table: DataFrame, vector_id: str, vector: str) -> DataFrame:
    cast = F.col(vector).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(vector_id).alias("id"), cast.alias("vector"))
    return rows.where("id is not null and vector is not null").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest_vectors(
    table: DataFrame, is_query, *, vector_id: str = "vec_id", vector: str = "embedding", k: int = 20, recall: float = 0.97
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by largest inner product.

    ``is_query`` is a condition on ``vector_id`` that names the queries; candidates
    are all rows with another id. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and fewer candidates give fewer rows.
    Rows without an id, and vectors that are null, zero, of another length than
    most, or hold null or non-finite components, take no part. Repeated candidates
    count each; of queries that repeat an id the smallest vector asks.
    """
    spark = table.sparkSession
    rows = _usable(table, vector_id, vector)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    length, n = (size["size"], size["count"]) if size else (0, 0)
    rows = rows.where(F.size("vector") == length)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"]
    sample = np.array(sample.tolist()).reshape(len(sample), length)
    tree = VectorTree(sample, n) if n else None
    visits = tree.calibrate(sample, k, recall) if n else 0
    shared = spark.sparkContext.broadcast(tree)  # centres of SAMPLE / BRANCHES leaves at most, and of their parents

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["leaf"] = shared.value.assign(np.array(frame["vector"].tolist())) if len(frame) else []
            yield frame

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            asked = zip(frame["vector"], frame.pop("own"), strict=True)
            frame["leaf"] = [shared.value.visit(np.asarray(v), visits, in_leaf, k + own) for v, own in asked]
            yield frame

    def blocks(placed: DataFrame, name: str) -> DataFrame:
        parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
        part = F.pmod(F.xxhash64("id", "vector"), "parts")
        return placed.join(parts, "leaf").groupBy("leaf", part.alias("part")).agg(
            F.collect_list(F.struct("id", "vector")).alias(name)
        ).drop("part")

    kind = rows.schema["id"].dataType.simpleString()
    placed = staged(rows.mapInPandas(place, f"id {kind}, vector array<double>, leaf bigint"), "placed-vectors")
    in_leaf = np.zeros(tree.leaves if tree else 0, np.int64)
    for leaf in placed.groupBy("leaf").count().collect():  # as many as the tree has leaves
        in_leaf[leaf["leaf"]] = leaf["count"]
    # The rows with a query's own id are no candidates.
    asking = rows.withColumnRenamed("id", vector_id).where(is_query).groupBy(F.col(vector_id).alias("id")).agg(
        F.min("vector").alias("vector"), F.count("*").alias("own")
    )
    routed = asking.mapInPandas(route, f"id {kind}, vector array<double>, leaf array<bigint>")
    routed = staged(routed.withColumn("leaf", F.explode("leaf")), "routed-queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, held in zip(batch["queries"], batch["vectors"], strict=True):
                own, queries = _matrix(asked.values)
                ids, vectors = _matrix(held.values)
                order = np.argsort(ids, kind="stable")
                ids, vectors = ids[order], vectors[order]
                for at in range(0, len(own), 256):
                    part = own[at : at + 256]
                    scores = inner_products(queries[at : at + 256], vectors)
                    scores[part[:, None] == ids[None, :]] = -np.inf
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    found = pd.DataFrame(
                        {
                            "query_id": np.repeat(part, best.shape[1]),
                            "vec_id": ids[best].ravel(),
                            "score": np.take_along_axis(scores, best, axis=1).ravel(),
                        }
                    )
                    yield found[found["score"] > -np.inf]

    def nearest_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in merged(search(batches), k):
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    met = blocks(routed, "queries").join(blocks(placed, "vectors"), "leaf").select("queries", "vectors")
    found = met.mapInArrow(nearest_found, f"query_id {kind}, vec_id {kind}, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
