"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are first rounded to whole steps, which makes the scatter matrix a
matrix of integers. It is summed exactly, so neither the order of the rows nor
their number costs precision, and its spectrum follows from its exact
characteristic polynomial (``exact_spectrum``). The rows are read three times:
for the scatter, for the covariance that the whitened rows really have, and to
whiten them. The polynomial's primes and then the components are dealt out over
tasks; the driver holds only what the length of a vector bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import exact_spectrum
from recordflow.plans.files import staged

LIMB = 20  # bits of a part of an entry; products of BATCH such parts add up exactly in doubles
BATCH = 1 << 12
LARGEST = float(1 << 62)


def _whole_vectors(column: pa.Array, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a batch, by length: their rows, and their entries in whole steps."""
    values, offsets = column.flatten(), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
    entries = values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * steps
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        found = entries[offsets[rows][:, None] + np.arange(length)]
        usable = (np.abs(found) < LARGEST).all(1)
        if usable.any():
            yield rows[usable], np.floor(found[usable]).astype(np.int64)


def _products(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Sums of products of every two entries, exactly: parts to be shifted by so many bits and added."""
    parts = []
    while not len(parts) or vectors.any():
        small = np.abs(vectors).max(initial=0) < 1 << LIMB
        parts.append((vectors if small else vectors & ((1 << LIMB) - 1)).astype(float))
        vectors = np.zeros_like(vectors) if small else vectors >> LIMB
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            yield LIMB * (i + j), (a.T @ b).astype(np.int64)


def _moments(vectors: DataFrame, steps: int) -> DataFrame:
    """Exact sums of products by vector length, with a leading 1 in each vector: count and sums are among them."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                for _, found in _whole_vectors(batch.column(0).slice(at, BATCH), steps):
                    for shift, part in _products(np.insert(found, 0, 1, axis=1)):
                        part = part[np.triu_indices(len(part))]
                        for place, half in ((shift, part & 0xFFFFFFFF), (shift + 32, part >> 32)):
                            key = (found.shape[1], place)
                            sums[key] = sums.get(key, 0) + half
        for (length, place), values in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"length": [length], "place": [place], "sums": [values]},
                pa.schema([("length", pa.int32()), ("place", pa.int32()), ("sums", pa.list_(pa.int64()))]),
            )

    return (
        vectors.mapInArrow(sum_up, "length int, place int, sums array<bigint>")
        .select("length", "place", F.posexplode("sums").alias("at", "value"))
        .groupBy("length", "place", "at")
        .agg(F.sum("value").alias("value"))
    )


@dataclass
class Whitening:
    """A fitted whitening; whole numbers are Python integers of any size."""

    n: int
    sums: list[int]  # per dimension, in whole steps
    trace: int  # of the scatter, which is n * n times the covariance
    roots: np.ndarray  # eigenvalues of the scatter, falling
    directions: np.ndarray  # a unit eigenvector in each row
    steps: int

    @property
    def explained(self) -> list[float]:
        """The share of the whole variance that lies along each component."""
        return [r / self.trace for r in self.roots.tolist()]

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the vectors less their sums, exactly."""
        largest = int(np.abs(vectors).max(initial=0)) * self.n + max(map(abs, self.sums))
        kind = np.int64 if largest < 1 << 62 else object
        return vectors.astype(kind) * self.n - np.array(self.sums, kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(float) @ (self.directions / np.sqrt(self.roots)[:, None]).T


def _spectrum(spark: SparkSession, scatter: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues and their vectors; primes and components are dealt out over tasks."""
    size, trace = len(scatter), int(np.trace(scatter))
    primes = exact_spectrum.primes_for(trace, size)

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [exact_spectrum.polynomial_modulo(scatter, primes[i]).tolist() for i in frame["id"]]
            yield pd.DataFrame({"id": frame["id"], "found": found})

    dealt = lambda count: spark.range(0, count, 1, min(count, spark.sparkContext.defaultParallelism))
    rows = dealt(len(primes)).mapInPandas(residues, "id long, found array<long>").collect()
    polynomial = exact_spectrum.combine(primes, np.array([r["found"] for r in sorted(rows)], np.int64))
    wanted = min(components, exact_spectrum.roots_above(polynomial, 0, 0))
    if not wanted:
        return np.zeros(0), np.zeros((0, size))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for i in frame["id"].tolist():
                value, alike, index = exact_spectrum.root(polynomial, i + 1)
                vector = exact_spectrum.null_vector(scatter, value, alike, index)
                found.append((i, value / (1 << exact_spectrum.EXTRA_BITS), vector.tolist()))
            yield pd.DataFrame(found, columns=["id", "root", "vector"])

    rows = sorted(dealt(wanted).mapInPandas(solve, "id long, root double, vector array<double>").collect())
    return np.array([r["root"] for r in rows]), np.array([r["vector"] for r in rows])


def fit(rows: DataFrame, column: str, components: int = 32, steps: int = 64) -> Whitening | None:
    """Learn a whitening from all vectors of a column; None if there is no usable one.

    Entries are rounded down to multiples of ``1 / steps``. Vectors that are null,
    empty or hold null, non-finite or absurdly large entries (2**62 steps) take no part. If lengths
    differ, only vectors of the most frequent length do (the longer one, if tied).
    Directions without any variance give no component.
    """
    moments = staged(_moments(rows.select(column), steps), "moments")
    counts = moments.where("at = 0").groupBy("length").agg(F.sum(F.col("value") * F.pow(F.lit(2.0), "place")).alias("n"))
    most = counts.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return None
    length = most["length"]
    upper = [0] * ((length + 1) * (length + 2) // 2)
    for r in moments.where(F.col("length") == length).collect():  # bounded by the length of a vector
        upper[r["at"]] += r["value"] << r["place"]
    gram = np.zeros((length + 1, length + 1), object)
    gram[np.triu_indices(length + 1)] = upper
    gram += np.triu(gram, 1).T
    n, sums = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - sums[:, None] * sums
    roots, directions = _spectrum(rows.sparkSession, scatter, components)
    return Whitening(n, sums.tolist(), int(np.trace(scatter)), roots, directions, steps)


def identity_error(rows: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    size = len(model.roots)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for _, found in _whole_vectors(batch.column(0), model.steps):
                if found.shape[1] == len(model.sums):
                    white = np.insert(model.whiten(model.centred(found)), 0, 1, axis=1)
                    total += white.T @ white
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    sums = rows.select(column).mapInArrow(sum_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for r in sums.collect():  # bounded by the number of components
        total[r["at"]] = r["value"]
    total = total.reshape(size + 1, size + 1) / model.n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, key: str, column: str, model: Whitening) -> DataFrame:
    """Each usable vector's key, ``deviation`` and ``whitened`` components.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)**2`` in whole
    steps, or null where that exceeds 64 bits. Repeated rows give repeated results.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in _whole_vectors(batch.column(1), model.steps):
                if found.shape[1] != len(model.sums):
                    continue
                centred = model.centred(found)
                if int(np.abs(centred).max()) ** 2 * len(model.sums) >= 1 << 63:
                    centred = centred.astype(object)
                deviation = [d if d < 1 << 63 else None for d in (centred * centred).sum(1).tolist()]
                white = model.whiten(centred)
                ends = np.arange(len(at) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, white.ravel())],
                    [key, "deviation", "whitened"],
                )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, column).mapInArrow(work, f"`{key}` {kind}, deviation bigint, whitened array<double>")
