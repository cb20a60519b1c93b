"""Whiten embeddings: project them on their principal components, each scaled to variance one.

The components are found by Chebyshev-filtered subspace iteration. The covariance
V is never formed: one pass over the vectors multiplies it with a block of
directions, as the sum of Xᵀ(XQ) over tasks, where X holds centred vectors. A Chebyshev polynomial
of V, one pass for each degree, damps the part of the spectrum that is not wanted. The
block is then made orthonormal, and Rayleigh-Ritz gives estimates of the
eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import read_table, stored

COMPONENTS = 32
#: Directions in the block beyond those wanted; they speed up convergence.
SPARE = 16
#: Entries c become whole numbers floor(SCALE * c) + SHIFT, which sum without error.
SCALE, SHIFT = 64, 1_000_000
#: Residuals of eigenvectors, relative to the largest eigenvalue, at which they count as found.
TOLERANCE = 1e-13
#: Where rounding keeps residuals from falling further, they must be below this.
ROUNDING = 1e-10
#: How much more the filter may amplify the first direction than the last one wanted.
MOST_SPREAD = 1e9
LANCZOS_STEPS = 10
BLOCK_BYTES = 4 << 20


class Vectors(NamedTuple):
    """Whole-number vectors in ``blocks`` of many rows, with their count and sums by dimension."""

    blocks: DataFrame  #: ``ids`` (array) and ``x`` (64-bit integers, row by row)
    count: int
    sums: np.ndarray

    def from_mean(self) -> Callable[[bytes], np.ndarray]:
        """A function for tasks that reads a block as ``count`` times the vectors' distance from the mean, exactly."""
        count, sums = self.count, self.sums
        return lambda x: count * np.frombuffer(x, np.int64).reshape(-1, len(sums)) - sums


class Components(NamedTuple):
    directions: np.ndarray  #: unit eigenvectors as columns, by falling eigenvalue
    values: np.ndarray
    trace: float


def whole_numbers(rows: DataFrame, id_column: str, vector_column: str) -> Vectors:
    """The usable vectors of ``rows``: not null, without null or non-finite entries, of the most frequent length (of equally frequent ones the greatest)."""
    usable = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(
        "v is not null and forall(v, c -> c is not null and abs(c) < double('infinity') and not isnan(c)) and size(v) > 0"
    )
    size = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dims = size["size"] if size else 0
    step = max(1, BLOCK_BYTES // (8 * max(dims, 1)))
    schema = T.StructType([T.StructField("ids", T.ArrayType(rows.schema[id_column].dataType)), T.StructField("x", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                x = np.floor(SCALE * part.column("v").flatten().to_numpy()).astype(np.int64) + SHIFT
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()])], ["ids", "x"])

    blocks = stored(usable.where(F.size("v") == dims).mapInArrow(pack, schema), "whole_vectors")

    def total(parts: Iterator[np.ndarray]) -> np.ndarray:
        return sum((np.append(x.sum(axis=0), len(x)) for x in parts), np.zeros(dims + 1, np.int64))

    found = summed(blocks, lambda x: np.frombuffer(x, np.int64).reshape(-1, dims), total, "bigint") if dims else np.zeros(1, np.int64)
    return Vectors(blocks, int(found[-1]), found[:-1])


def summed(blocks: DataFrame, read: Callable[[bytes], np.ndarray], total: Callable[[Iterator[np.ndarray]], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all tasks of ``total``, a flat array of one size, of what ``read`` makes of a task's blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = total(read(x.as_py()) for batch in batches for x in batch.column("x"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    parts = blocks.select("x").mapInArrow(add, f"cell bigint, value {kind}")
    table = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    return table.column("value").to_numpy()


def times_covariance(vectors: Vectors, q: np.ndarray) -> np.ndarray:
    """The covariance of all vectors times the columns of ``q``, in one pass."""

    read, count = vectors.from_mean(), vectors.count

    def product(parts: Iterator[np.ndarray]) -> np.ndarray:
        return sum((x.T @ (x @ q) for x in parts), np.zeros_like(q)).ravel()

    return summed(vectors.blocks, lambda x: read(x) / count, product).reshape(q.shape) / vectors.count


def least_eigenvalue(multiply: Callable[[np.ndarray], np.ndarray], dims: int) -> float:
    """A lower bound of the spectrum, from some steps of the Lanczos method."""
    q = np.random.default_rng(1).standard_normal(dims)
    basis, alphas, betas = [q / np.linalg.norm(q)], [], []
    for _ in range(min(LANCZOS_STEPS, dims)):
        w = multiply(basis[-1][:, None])[:, 0]
        alphas.append(basis[-1] @ w)
        for _ in range(2):
            w -= np.array(basis).T @ (np.array(basis) @ w)
        betas.append(np.linalg.norm(w))
        if betas[-1] <= 1e-12 * abs(alphas[0]):
            break
        basis.append(w / betas[-1])
    small = np.diag(alphas) + np.diag(betas[: len(alphas) - 1], 1) + np.diag(betas[: len(alphas) - 1], -1)
    values, vectors = np.linalg.eigh(small)
    return max(0.0, values[0] - betas[len(alphas) - 1] * abs(vectors[-1, 0]))


def filtered(multiply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """``q`` times the Chebyshev polynomial of ``degree`` that is at most 1 for eigenvalues from ``low`` to ``high`` and grows fast above."""
    middle, width = (high + low) / 2, (high - low) / 2
    before, now = q, (vq - middle * q) / width
    for _ in range(degree - 1):
        before, now = now, 2 / width * (multiply(now) - middle * now) - before
        scale = np.linalg.norm(now, axis=0)
        before, now = before / scale, now / scale
    return now


def principal_components(vectors: Vectors, wanted: int = COMPONENTS) -> Components:
    """The leading eigenvectors of the covariance, at most ``wanted``, without those of eigenvalue 0."""
    dims, multiply = len(vectors.sums), lambda q: times_covariance(vectors, q)
    if not vectors.count:
        return Components(np.zeros((dims, 0)), np.zeros(0), 0.0)
    read, count = vectors.from_mean(), vectors.count
    squares = summed(vectors.blocks, lambda x: (read(x) / count) ** 2, lambda parts: np.array([sum((float(x.sum()) for x in parts), 0.0)]))
    trace = float(squares[0]) / count
    if trace == 0:
        return Components(np.zeros((dims, 0)), np.zeros(0), 0.0)
    size = min(dims, wanted + SPARE)
    least = least_eigenvalue(multiply, dims)
    q = np.linalg.qr(multiply(np.random.default_rng(0).standard_normal((dims, size))))[0]
    before = math.inf
    while True:
        vq = multiply(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        found = min(wanted, int((values > 1e-12 * values[0]).sum()))
        worst = np.linalg.norm(vq - q * values, axis=0)[:found].max() / values[0]
        if worst <= TOLERANCE or (worst <= ROUNDING and worst > before / 2):
            return Components(q[:, :found], values[:found], trace)
        before = worst
        high = max(values[-1], 1e-9 * values[0])
        low = min(least, high * (1 - 1e-6))
        at = (2 * values[[0, found - 1]] - high - low) / (high - low)
        first, last = np.arccosh(np.maximum(at, 1 + 1e-12))
        degree = int(np.clip(math.log(MOST_SPREAD) / max(first - last, 1e-9), 2, 12))
        q = np.linalg.qr(filtered(multiply, q, vq, low, high, degree))[0]


def whiten(rows: DataFrame, id_column: str, vector_column: str, wanted: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of ``rows`` and component, numbered from 1.

    Holds the id, ``n`` (usable vectors), ``deviation`` (the vector's squared distance from the sums, times
    ``n`` squared), ``whitened`` (its place on the component, with mean 0 and variance 1 over all
    vectors), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity, at most).
    Other columns play no part. Null vectors, and those with null or
    non-finite entries or of an unusual length, have no rows. There are no
    more components than independent dimensions, so equal vectors alone give no rows.
    """
    vectors = whole_numbers(rows, id_column, vector_column)
    found = principal_components(vectors, wanted)
    count, n, read = len(found.values), vectors.count, vectors.from_mean()
    project = lambda x: read(x) / n @ (found.directions / np.sqrt(found.values))

    def moments(parts: Iterator[np.ndarray]) -> np.ndarray:
        return sum((np.vstack([w.T @ w, w.sum(axis=0)]) for w in parts), np.zeros((count + 1, count))).ravel()

    error = 0.0
    if count:
        sums = summed(vectors.blocks, project, moments).reshape(count + 1, count) / n
        error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(count)).max())
    fields = T.StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double").fields
    schema = T.StructType([T.StructField(id_column, rows.schema[id_column].dataType), *fields])
    names = schema.names

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), batch.column("x")):
                x = x.as_py()
                each = np.repeat(np.arange(len(ids)), count)
                columns = [
                    np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids)),
                    np.full(len(each), n),
                    (read(x) ** 2).sum(axis=1)[each],
                    project(x).ravel(),
                    np.tile(found.values / (found.trace or 1), len(ids)),
                    np.full(len(each), error),
                ]
                yield pa.RecordBatch.from_arrays([ids.values.take(pa.array(each)), *map(pa.array, columns)], names)

    return vectors.blocks.mapInArrow(spread_out, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 principal components, scaled to variance one."""
    return whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
