"""Mixing sources to target weights, block by block, on a low-discrepancy schedule."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velora.llm.tables import stored

BLOCK_WORDS = 1024
BUCKETS = 4096


class Quota(NamedTuple):
    """What a source has and what the mix is to take from it, in words."""

    source: str | None
    size: int
    target: float


class Mix(NamedTuple):
    """A mixed corpus.

    ``documents`` has a row per document: ``key``, ``source_no`` (its quota's place in
    ``quotas``), ``size`` and ``start``, the words of its source that stand before it.
    ``pieces`` has a row per stretch of a document: ``slot`` (its place in the mix;
    pieces of one slot follow each other by ``at``), ``source_no``, ``start``,
    ``key``, ``first`` (words of the document before the stretch) and ``length``.
    """

    quotas: list[Quota]
    documents: DataFrame
    pieces: DataFrame


def count_words(text: Column) -> Column:
    """How many runs without ASCII white space a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, repeats: int) -> list[Quota]:
    """Shares ``total`` words among sources by weight, none above ``repeats`` times its size.

    What a source at its limit cannot take is shared among the others, again by weight.
    """
    targets, left, rest = dict.fromkeys(sizes, 0.0), total, {s for s in sizes if weights.get(s, 0) > 0}
    while rest:
        level = left / sum(weights[s] for s in rest)
        full = {s for s in rest if level * weights[s] >= repeats * sizes[s]}
        for s in full or rest:
            targets[s] = float(repeats * sizes[s]) if full else level * weights[s]
        left -= sum(repeats * sizes[s] for s in full)
        rest = rest - full if full else set()
    return [Quota(s, sizes[s], targets[s]) for s in sorted(sizes, key=lambda s: (s is None, s or ""))]


def quota_table(spark: SparkSession, quotas: list[Quota]) -> DataFrame:
    """``source_no``, ``source``, ``source_size`` and ``target`` of each quota; Spark knows its size and chooses the joins by it."""
    names, sizes, targets = zip(*quotas) if quotas else ((), (), ())
    numbers = pa.array(range(len(quotas)), pa.int32())
    return spark.createDataFrame(pa.table([numbers, pa.array(names, pa.string()), pa.array(sizes, pa.int64()), pa.array(targets, pa.float64())], ["source_no", "source", "source_size", "target"]))


def reversed_bits(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The van der Corput point of each number, as a multiple of 1 / 2^bits."""
    result = np.zeros_like(numbers)
    for b in range(bits):
        result |= (numbers >> b & 1) << (bits - 1 - b)
    return result


def points_before(numbers: np.ndarray, below: np.ndarray, bits: int) -> np.ndarray:
    """For each number, how many smaller ones have their point below a bound.

    The numbers before n fall into one run for each bit that is set in n, and
    the points of such a run are evenly spaced, so none has to be listed.
    """
    own, total = reversed_bits(numbers, bits), np.zeros_like(numbers)
    for b in range(bits):
        lowest, apart = own & ((1 << (bits - 1 - b)) - 1), bits - b
        total += np.where(numbers >> b & 1, np.clip(-((lowest - below) >> apart), 0, 1 << b), 0)
    return total


def schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Deals slots to sources so that every stretch of slots holds them in proportion.

    Source i gets exactly ``blocks[i]`` slots. A slot's van der Corput point falls into
    one source's stretch of the cumulative counts, or beyond all; such slots stay out.
    Returns ``slot``, ``source_no`` and ``block``, the slot's rank (from 0) among its source's.
    """
    ends = np.cumsum([0, *blocks])
    bits = max(int(ends[-1]) - 1, 1).bit_length()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).to_numpy()
            points = reversed_bits(slots, bits)
            slots, points = slots[points < ends[-1]], points[points < ends[-1]]
            source = np.searchsorted(ends, points, "right") - 1
            rank = points_before(slots, ends[source + 1], bits) - points_before(slots, ends[source], bits)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(source.astype(np.int32)), pa.array(rank)], names=["slot", "source_no", "block"])

    return spark.range(1 << bits).mapInArrow(deal, "slot long, source_no int, block long")


def _laid_out(sized: DataFrame, seed: int) -> DataFrame:
    """Shuffles each source's documents and adds ``start``, the words before each.

    Sums run within a bucket of hashes only; what stands before a bucket comes from
    the buckets' totals, of which a source has at most ``BUCKETS``.
    """
    hashed = sized.withColumn("mixed", F.xxhash64(F.lit(seed), "key")).withColumn("bucket", F.shiftrightunsigned("mixed", 52))
    totals = hashed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    # Unsigned order within a bucket is plain order, since its hashes share their leading bits.
    within = Window.partitionBy("source_no", "bucket").orderBy("mixed", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(before, ["source_no", "bucket"])
    return placed.select("key", "source_no", "size", (F.col("before") + F.col("within")).alias("start"))


def mix_sources(documents: DataFrame, weights: dict[str | None, float], share: float = 1.5, repeats: int = 2, key: str = "doc_id", source: str = "source", text: str = "text", block_words: int = BLOCK_WORDS, seed: int = 13) -> Mix:
    """Mixes documents so that each source has its weight's part of the words.

    The mix holds ``share`` times the words of all documents, and no document more
    than ``repeats`` times. Each source's shuffled documents are one line of words,
    cut into blocks of ``block_words``. A low-discrepancy schedule says which source
    comes next, and a source's n-th slot takes its n-th block; the line starts again
    at its end. The last block is cut so that a source gives its target to the word.

    ``weights`` names each source to take from; null is a source of its own, and those
    that are not named give nothing. One number per source reaches the driver.
    Null and empty texts have no words and no pieces. Repeated rows are laid out one by
    one. The result depends on keys, sizes and ``seed``, not on Spark's partitions.
    An empty table gives an empty mix, and other columns take no part.
    """
    spark = documents.sparkSession
    rows = documents.select(documents[key].alias("key"), documents[source].cast("string").alias("source"), count_words(documents[text]).alias("size"))
    sized = stored(rows, "document-sizes")
    sizes = {r["source"]: int(r["words"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    quotas = share_out(sizes, weights, share * sum(sizes.values()), repeats)
    table = quota_table(spark, quotas).select("source_no", F.col("source").alias("named"), F.col("source_size").alias("line"), F.rint("target").cast("long").alias("taken"))
    numbered = sized.join(table.select("source_no", "named"), F.col("source").eqNullSafe(F.col("named"))).select("key", "source_no", "size")
    placed = stored(_laid_out(numbered, seed), "source-lines")

    block = F.lit(block_words)
    passes = placed.where("size > 0").join(table, "source_no").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    spans = passes.withColumn("low", F.col("start") + F.col("pass") * F.col("line")).withColumn("high", F.least(F.col("low") + F.col("size"), "taken")).where("low < high")
    cut = spans.withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / block), F.floor((F.col("high") - 1) / block))))
    at, end = F.greatest("low", F.col("block") * block), F.least("high", (F.col("block") + 1) * block)
    stretches = cut.select("source_no", "block", "start", "key", (at - F.col("low")).alias("first"), (end - at).alias("length"), (at - F.col("block") * block).alias("at"))
    slots = schedule(spark, [-(-round(q.target) // block_words) for q in quotas])
    return Mix(quotas, placed, stretches.join(slots, ["source_no", "block"]).select("slot", "at", "source_no", "start", "key", "first", "length"))


def words_taken(mix: Mix) -> DataFrame:
    """The documents of a mix with ``taken``, how many of their words it holds, repeats counted."""
    sums = mix.pieces.groupBy("source_no", "start").agg(F.sum("length").alias("words"))
    # Documents without words share their start with the next one.
    taken = F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0)
    return mix.documents.join(sums, ["source_no", "start"], "left").select("key", "source_no", "size", taken.cast("long").alias("taken"))
