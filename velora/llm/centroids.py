"""Centroid clustering of embeddings in exact integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.tables import stored
from velora.llm.vectors import lists, matrix, usable_vectors

SCALE = 64
# Scaled components stay below 2^27, so that squared distances fit 64 bits.
LARGEST = float(1 << 21)


def _moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Brings dot products up to date with the centroids' changes, and assigns each vector anew.

    ``products`` holds a vector's dot product with every centroid. A centroid
    that moved in some components changes it by those components alone.
    """
    steps = [(k, np.flatnonzero(change), change[change != 0]) for k, change in enumerate(new - old) if change.any()]
    lengths = (new * new).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors, products = matrix(batch.column("vector")).astype(np.int64), matrix(batch.column("products")).copy()
                for k, where, change in steps:
                    products[:, k] += vectors[:, where] @ change
                # Without the vector's own length, which is the same for all centroids.
                apart = lengths - 2 * products
                cluster = apart.argmin(axis=1)
                distance = apart[np.arange(len(apart)), cluster] + (vectors * vectors).sum(axis=1)
                columns = [batch.column("key"), batch.column("vector"), lists(products), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "vector", "products", "cluster", "distance"])

    kind = state.schema["key"].dataType.simpleString()
    moved = state.select("key", "vector", "products").mapInArrow(update, f"key {kind}, vector array<int>, products array<long>, cluster int, distance long")
    return stored(moved, "cluster-distances")


def _means(state: DataFrame, old: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a centroid without vectors stays."""
    clusters, size = old.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            vectors, cluster = matrix(batch.column("vector")) if len(batch) else np.empty((0, size), np.int32), batch.column("cluster").to_numpy()
            for k in np.unique(cluster):
                mine = vectors[cluster == k]
                sums[k] += np.append(mine.sum(axis=0, dtype=np.int64), len(mine))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[cluster, place])], names=["cluster", "place", "total"])

    sums = [[0] * (size + 1) for _ in range(clusters)]
    totals = state.select("vector", "cluster").mapInArrow(add, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for row in totals.collect():
        sums[row["cluster"]][row["place"]] = int(row["total"])
    return np.array([[s // own[size] for s in own[:size]] if own[size] else before for own, before in zip(sums, old.tolist())], np.int64)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, key: str = "vec_id", vector: str = "embedding", size: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Groups vectors of ``size`` components around ``clusters`` centroids.

    A component x counts as the whole number floor(64 x). The centroids start as the
    vectors whose keys, after ``seed`` and a colon, have the smallest SHA-256. Each
    round assigns every vector to the nearest centroid (the first of equally near ones)
    and moves the centroids to their vectors' means, rounded down. Each round is
    written to the shared folder, with the dot products that the next one builds on;
    the driver holds the centroids alone.

    Returns ``key``, ``cluster`` and ``distance`` (squared) for each vector, and the final
    centroids, a row each. Null vectors, those of another length, with null or non-finite
    components, or with some of 2^21 or more are left out. Repeated rows count one by
    one. With fewer vectors than ``clusters`` each starts a cluster; an empty table has none.
    """
    usable = usable_vectors(embeddings, key, vector, LARGEST, size)
    whole = usable.select("key", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("null"))).cast("binary"), 256)
    first = whole.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    new = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    if not len(new):
        return whole.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), new
    state = _moved(whole.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(new))), np.zeros_like(new), new)
    for _ in range(rounds):
        old, new = new, _means(state, new)
        state = _moved(state, old, new)
    return state.select(F.col("key").alias(key), "cluster", "distance"), new
