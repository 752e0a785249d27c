"""Vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str, below: float, size: int | None = None) -> DataFrame:
    """``key`` and ``vector`` (as doubles) of the rows whose components all lie between -``below`` and ``below``.

    Null vectors and those with null or non-finite components are left out. So are
    those of another length than ``size``, by default the most frequent one.
    """
    doubles = rows.select(rows[key].alias("key"), rows[vector].cast("array<double>").alias("vector"))
    kept = doubles.where(f"vector is not null and not exists(vector, c -> c is null or isnan(c) or abs(c) >= double('{below!r}'))")
    if size is None:
        most = kept.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
        size = most["size"] if most else 0
    return kept.where(F.size("vector") == size)


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
