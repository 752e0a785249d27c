"""Nearest neighbours by learned binary codes, indexed in several substrings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
CODE_BITS = 256
BLOCK_ROWS, QUERY_ROWS = 4096, 32_768


class Coder(NamedTuple):
    """Rotations that turn a vector into ``CODE_BITS`` signs, and the radius that holds its neighbours."""

    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector."""
        return np.packbits(vectors @ self.rotation > 0, axis=1)


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """How many bits of each code differ from ``code``."""
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)


def fit_coder(vectors: np.ndarray, k: int, found: float = 0.98, seed: int = 5) -> Coder:
    """Learns rotations whose signs lose little of the vectors, and a search radius.

    Each rotation starts at random and alternates between taking signs and
    turning towards them. The radius holds the share ``found`` of the ``k``
    nearest neighbours within the sample.
    """
    draw, size = np.random.default_rng(seed), vectors.shape[1]
    data = normalised(vectors)
    parts = []
    main = np.linalg.svd(data.T @ data)[0][:, : min(size, CODE_BITS)]
    while sum(p.shape[1] for p in parts) < CODE_BITS:
        low = data @ main
        turn = np.linalg.qr(draw.normal(size=(low.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(low.T @ np.where(low @ turn > 0, 1.0, -1.0))
            turn = left @ right
        parts.append(main @ turn)
    coder = Coder(np.concatenate(parts, axis=1)[:, :CODE_BITS], 0)
    codes, far = coder.encode(data), []
    for i in range(0, len(data), max(1, len(data) // 500)):
        near = data @ data[i]
        near[i] = -2
        best = np.argsort(-near)[: min(k, len(data) - 1)]
        far.extend(distances(codes[best], codes[i]))
    return coder._replace(radius=int(np.quantile(far, found, method="higher")) if far else CODE_BITS)


class SubstringIndex:
    """Codes filed under each of their bytes.

    Two codes within ``radius`` bits must agree in some byte up to the radius
    shared out over the bytes, so probing all values that near to a query's
    bytes finds every code within the radius.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        tables = codes.shape[1]
        self.orders = [np.argsort(codes[:, j], kind="stable") for j in range(tables)]
        self.starts = [np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.orders)]
        each, more = divmod(radius, tables)
        apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
        near = {r: [np.flatnonzero(row <= r) for row in apart] for r in (each, each - 1)}
        # The first tables take one bit more each, as the shares must add up to the radius.
        self.near = [near[each if j <= more else each - 1] for j in range(tables)]

    def within(self, code: np.ndarray) -> np.ndarray:
        """The places of all codes within the radius of ``code``."""
        found = np.zeros(len(self.codes), bool)
        for order, starts, near, byte in zip(self.orders, self.starts, self.near, code):
            values = near[byte]
            if len(values):
                begin, many = starts[values], starts[values + 1] - starts[values]
                found[order[np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())]] = True
        rows = np.flatnonzero(found)
        return rows[distances(self.codes[rows], code) <= self.radius]


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """Finds the ``k`` nearest rows of ``vectors`` by cosine for every row of ``queries``.

    The coder is fitted to at most ``SAMPLE_ROWS`` vectors, those whose keys hash
    lowest; all rows are indexed. Rows and queries are dealt into blocks of
    bounded size, and each pair of blocks is one task: it indexes its rows'
    codes, retrieves all within the radius of a query, and ranks these by the
    original vectors in double precision. A block with fewer than ``k`` codes
    within the radius is ranked whole.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; equal scores
    are ranked by key. A row with the query's own key is no candidate. Vectors
    that are null or zero, hold null or non-finite components, or differ in
    length from most take no part. Repeated rows count one by one, but a query
    that occurs again with the same key and vector is answered once; queries that
    share only the key are ranked apart.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        doubles = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return doubles.where("vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(vector, x -> x <> 0)")

    base, asked = usable(vectors), usable(queries).dropDuplicates().withColumn("which", F.xxhash64("vector"))
    empty = f"query_id {kind}, rank int, `{key}` {kind}, score double"
    lengths = base.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], empty)
    size = lengths["size"]
    base, asked = base.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    sample = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    coder = spark.sparkContext.broadcast(fit_coder(_matrix(sample, size), k))
    blocks, groups = -(-lengths["n"] // BLOCK_ROWS), max(1, -(-asked.count() // QUERY_ROWS))
    dealt = lambda rows, own, n, other, m: rows.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if len(rows) and len(queries):
            ids, data = rows["id"].to_numpy(zero_copy_only=False), _matrix(rows["vector"], size)
            lengths_, codes = np.sqrt((data * data).sum(axis=1)), coder.value.encode(normalised(data))
            index = SubstringIndex(codes, coder.value.radius)
            wanted = _matrix(queries["vector"], size)
            for query, which, one, code in zip(queries["id"].to_pylist(), queries["which"].to_pylist(), wanted, coder.value.encode(normalised(wanted))):
                for places in (index.within(code), np.arange(len(ids))):
                    places = places[ids[places] != query]
                    if len(places) >= k:
                        break
                score = (data[places] * one).sum(axis=1) / (lengths_[places] * np.sqrt((one * one).sum()))
                best = np.lexsort((ids[places], -score))[:k]
                out[0] += [query] * len(best)
                out[1] += ids[places[best]].tolist()
                out[2] += score[best].tolist()
                out[3] += [which] * len(best)
        return pa.table([pa.array(out[0], rows.schema.field("id").type), pa.array(out[1], rows.schema.field("id").type), pa.array(out[2], pa.float64()), pa.array(out[3], pa.int64())], names=["query_id", "id", "score", "which"])

    pairs = dealt(base, "block", blocks, "part", groups).groupBy("block", "part").cogroup(dealt(asked, "part", groups, "block", blocks).groupBy("block", "part"))
    found = pairs.applyInArrow(search, f"query_id {kind}, id {kind}, score double, which long")
    rank = F.row_number().over(Window.partitionBy("query_id", "which").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.empty(0)]).reshape(-1, size)
