"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def _place_in_order(rows: DataFrame, group: list[str], bucket: str, order: list[str], place: str, size: str) -> DataFrame:
    """Adds each row's place (from 0) within ``group``, by bucket and then by ``order``, and the group's size.

    Rows are ranked within a bucket only; what stands before a bucket comes
    from the buckets' counts, of which a group has at most ``BUCKETS``.
    """
    counts = rows.groupBy(*group, bucket).agg(F.count("*").alias("_shard_n"))
    everything, before = Window.partitionBy(*group), Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *group, bucket, F.coalesce(F.sum("_shard_n").over(before), F.lit(0)).alias("_shard_before"), F.sum("_shard_n").over(everything).alias(size)
    )
    within = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    ranked = rows.withColumn("_shard_within", within).join(starts, [*group, bucket])
    return ranked.withColumn(place, F.col("_shard_before") + F.col("_shard_within")).drop("_shard_before", "_shard_within", bucket)


def _fraction(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 to below 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def assign_shards(rows: DataFrame, source: str, shards: int, seed: int = 7) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place within its shard, from 0.

    Rows are shuffled within each source by a seeded hash. A row's rank, as a
    fraction of its source's size, is its place on a line from 0 to 1 that all
    sources share, so any stretch of the line holds every source in proportion.
    The line is cut into stretches whose row counts differ by one at most. A
    source's ranks start at a hashed offset, so that many tiny sources spread
    over the line as well.

    Null is a source of its own. Repeated rows are placed one by one. The
    result does not depend on how Spark partitions the rows; an empty table
    gives an empty table. Columns of ``rows`` keep their names and values; those
    whose names start with ``_shard_`` are reserved.
    """
    stratum, cell, mixed, tie = "_shard_source", "_shard_cell", "_shard_hash", "_shard_tie"
    hashable = [F.col(f"`{f.name}`") for f in rows.schema.fields if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    own = rows.columns
    keyed = (
        rows.withColumn(stratum, F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")))
        .withColumn(mixed, _fraction(F.xxhash64(F.lit(seed), *hashable)))
        .withColumn(tie, F.xxhash64(F.lit(seed + 1), *hashable))
        .withColumn(cell, F.floor(F.col(mixed) * BUCKETS))
    )
    # The cell is the leading part of the fraction that orders the rows within it.
    in_source = _place_in_order(keyed, [stratum], cell, [mixed, tie], "_shard_rank", "_shard_size")
    offset = _fraction(F.xxhash64(F.lit(seed), F.col(stratum)))
    on_line = in_source.withColumn("_shard_line", (F.col("_shard_rank") + offset) / F.col("_shard_size"))
    on_line = on_line.withColumn(cell, F.floor(F.col("_shard_line") * BUCKETS)).withColumn("_shard_all", F.lit(0))
    placed = _place_in_order(on_line, ["_shard_all"], cell, ["_shard_line", stratum, mixed, tie], "_shard_place", "_shard_total")
    # The first `more` shards hold one row more than the others.
    place, size, more = F.col("_shard_place"), F.expr(f"_shard_total div {shards}"), F.col("_shard_total") % shards
    wide = more * (size + 1)
    cut = (
        placed.withColumn("_shard_no", F.when(place < wide, F.expr(f"_shard_place div (_shard_total div {shards} + 1)"))
                    .otherwise(more + F.floor((place - wide) / F.greatest(size, F.lit(1)))))
        .withColumn("_shard_slot", F.when(place < wide, place % (size + 1)).otherwise((place - wide) % F.greatest(size, F.lit(1))))
    )
    return cut.select(*[F.col(f"`{c}`") for c in own if c not in ("shard", "slot")], F.col("_shard_no").cast("int").alias("shard"), F.col("_shard_slot").cast("long").alias("slot"))
