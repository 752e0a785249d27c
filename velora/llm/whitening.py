"""Whitening of embeddings from an exact covariance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.vectors import lists, matrix, usable_vectors

SCALE, OFFSET = 1024, 100_000
# Components from here on cannot be summed exactly.
LARGEST = float(1 << 40)
# Rows whose pair sums are squared at once.
CHUNK_ROWS = 4096


class Whitening(NamedTuple):
    """The exact moments of ``n`` integer vectors and the main axes of their covariance.

    ``sums`` are the components' sums, ``axes`` has a unit eigenvector per row and
    ``variances`` its eigenvalue, the largest first; ``trace`` is the sum of all.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def _integers(batch: pa.RecordBatch, centre: list[int]) -> np.ndarray:
    """Scaled components less ``centre``; as Python integers where squares may pass 64 bits."""
    values = np.floor(matrix(batch.column("vector")) * SCALE).astype(np.int64) + OFFSET - np.array(centre, np.int64)
    return values.astype(object) if np.abs(values).max(initial=0) >= 1 << 20 else values


def _totals(rows: DataFrame, table_of) -> list:
    """Sums ``total`` by ``a`` and ``b`` over what ``table_of`` gives for each batch; as many rows as there are pairs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if len(batch):
                a, b, total = table_of(batch)
                kept = total.astype(object) if kept is None else kept + total
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([int(t) for t in kept], pa.decimal128(38))], names=["a", "b", "total"])

    return rows.mapInArrow(add, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total")).collect()


def covariance(rows: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, their sums, and their covariance (divisor n), which is rounded only at the end.

    Half the difference between the variance of a sum of two dimensions and
    their own variances is their covariance. So tasks add up squares alone, of
    each dimension and of every two dimensions' sum. Values are centred
    at the whole number nearest to the mean; integers correct what that leaves.
    """
    def sums(batch: pa.RecordBatch) -> tuple:
        values = _integers(batch, [0])
        size = values.shape[1]
        return np.arange(-1, size), np.arange(-1, size), np.append(len(values), values.sum(axis=0))

    found = {r["a"]: int(r["total"]) for r in _totals(rows, sums)}
    n, size = found.pop(-1, 0), len(found)
    total = [found[i] for i in range(size)]
    if not n:
        return 0, [], np.zeros((0, 0))
    centre = [round(s / n) for s in total]

    def squares(batch: pa.RecordBatch) -> tuple:
        values, sums = _integers(batch, centre), 0
        for start in range(0, len(values), CHUNK_ROWS):
            part = values[start : start + CHUNK_ROWS].T
            single = (part**2).sum(axis=1)
            sums = sums + np.concatenate([single, *(((part[i] + part[i + 1 :]) ** 2).sum(axis=1) for i in range(size))]).astype(object)
        first, second = np.triu_indices(size, 1)
        return np.append(np.arange(size), first), np.append(np.full(size, -1), second), sums

    rest = [s - n * c for s, c in zip(total, centre)]
    # Variances times n squared, as whole numbers.
    variance = {(r["a"], r["b"]): n * int(r["total"]) - (rest[r["a"]] + (rest[r["b"]] if r["b"] >= 0 else 0)) ** 2 for r in _totals(rows, squares)}
    result = np.diag([variance[i, -1] / n**2 for i in range(size)])
    for i, j in zip(*np.triu_indices(size, 1)):
        result[i, j] = result[j, i] = (variance[i, j] - variance[i, -1] - variance[j, -1]) / (2 * n**2)
    return n, total, result


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening:
    """Finds up to ``components`` main axes; those without variance are left out."""
    n, sums, spread = covariance(rows)
    values, axes = np.linalg.eigh(spread) if n else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1][:components], axes.T[::-1][:components]
    real = values > 1e-12 * max(np.trace(spread), 1e-300)
    signs = np.array([a[np.abs(a).argmax()] < 0 for a in axes[real]], bool)
    return Whitening(n, sums, np.where(signs[:, None], -axes[real], axes[real]), values[real], float(np.trace(spread)))


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> tuple[DataFrame, Whitening]:
    """Turns vectors into uncorrelated components of variance 1.

    A component c counts as the whole number floor(1024 c) + 100000. The
    covariance is exact over all usable rows; only its eigenvectors are
    computed on the driver, from one number per pair of dimensions.

    Returns a row per usable vector: ``key``, ``whitened`` (an entry per main axis) and
    ``deviation``, the exact squared length of n times the vector less the sums. Null
    vectors, those with null or non-finite components, or with some of 2^40 or more,
    and those of an unusual length take no part. Repeated rows count one by one. An
    empty table, or one whose vectors are all equal, has no axes.
    """
    spark = embeddings.sparkSession
    rows = usable_vectors(embeddings, key, vector, LARGEST)
    fitted = fit_whitening(rows.select("vector"), components)
    n, centre = fitted.n, [round(s / fitted.n) for s in fitted.sums]
    rest = [s - n * c for s, c in zip(fitted.sums, centre)]
    sent = spark.sparkContext.broadcast((fitted.axes / np.sqrt(fitted.variances)[:, None], centre, rest))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, centre, rest = sent.value
        for batch in batches:
            if len(batch):
                values = _integers(batch, centre)
                squares, along = (values**2).sum(axis=1), (values.astype(object) if n >= 1 << 36 else values) @ np.array(rest, values.dtype)
                deviation = [n * n * int(s) - 2 * n * int(a) + sum(r * r for r in rest) for s, a in zip(squares, along)]
                whitened = (values.astype(float) - np.array([r / n for r in rest])) @ axes.T
                yield pa.RecordBatch.from_arrays([batch.column(0), lists(whitened), pa.array(deviation, pa.decimal128(38))], names=[key, "whitened", "deviation"])

    kind = embeddings.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"`{key}` {kind}, whitened array<double>, deviation decimal(38,0)"), fitted


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity, by its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found))
