"""Global running sums and positions without a single-task window.

An unpartitioned window sorts every row in one task. Here rows are first
cut into order-preserving buckets; each bucket is summed on its own, the
bucket totals (one row per bucket, a bounded table) give each bucket's
offset, and a window inside each bucket finishes the job. Buckets only
affect balance, so results are exact for any bucket choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Coarse buckets for scores in [0, 1]; values outside fall in the end buckets.
SCORE_BUCKETS = 4096
# Leading characters of a text key that form its bucket.
TEXT_PREFIX = 4


def score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    """Monotone bucket of a score: ``floor(score * buckets)`` clamped to ``[-1, buckets]``."""
    b = F.floor(score.cast("double") * F.lit(buckets))
    return F.least(F.greatest(b, F.lit(-1)), F.lit(buckets)).cast("int")


def cumulative_from_top(
    df: DataFrame,
    score_col: str,
    value_cols: list[str],
    group_cols: list[str] | None = None,
    buckets: int = SCORE_BUCKETS,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group with score >= this row's.

    ``df`` should hold one row per (group, distinct score), as produced by an
    aggregation; the sum then runs over distinct scores, highest first.
    """
    groups = list(group_cols or [])
    d = df.withColumn("_cb", score_bucket(F.col(score_col), buckets))
    totals = d.groupBy(*groups, "_cb").agg(*[F.sum(v).alias(v) for v in value_cols])
    higher = Window.partitionBy(*groups).orderBy(F.desc("_cb")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_cb", *[F.coalesce(F.sum(v).over(higher), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    # Offsets hold one row per group and bucket: bounded, so broadcast.
    d = d.join(F.broadcast(offsets), [*groups, "_cb"])
    within = Window.partitionBy(*groups, "_cb").orderBy(F.desc(score_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return d.withColumns(
        {f"cum_{v}": F.sum(v).over(within) + F.col(f"_off_{v}") for v in value_cols}
    ).drop("_cb", *[f"_off_{v}" for v in value_cols])


def ascending_position(df: DataFrame, order_cols: list[str], prefix: int = TEXT_PREFIX) -> DataFrame:
    """Add ``position``: 1-based rank of each row in ascending order of ``order_cols``.

    The first order column is text; its leading ``prefix`` characters form
    the buckets, which keep text order. Balance depends on how the keys
    spread over their prefixes (even for hex ids); results never do.
    """
    d = df.withColumn("_pb", F.substring(F.col(order_cols[0]).cast("string"), 1, prefix))
    totals = d.groupBy("_pb").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy(F.asc_nulls_first("_pb")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pb", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    d = d.join(offsets, d["_pb"].eqNullSafe(offsets["_pb"])).drop(offsets["_pb"])
    within = Window.partitionBy("_pb").orderBy(*[F.asc_nulls_first(c) for c in order_cols])
    return d.withColumn("position", F.row_number().over(within) + F.col("_off")).drop("_pb", "_off")


# Buckets per group for ascending cumulative counts of arbitrary values.
VALUE_BUCKETS = 64


def running_counts(
    df: DataFrame,
    value_col: str,
    count_cols: list[str],
    group_cols: list[str],
    buckets: int = VALUE_BUCKETS,
) -> DataFrame:
    """Add ``cum_<c>`` for each count column: its sum over rows of the group with value <= this row's.

    ``df`` holds one row per (group, distinct value). Bucket edges are
    approximate quantiles of each group's values (a bounded table of
    ``buckets`` edges per group), so buckets are balanced whatever the
    value range.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*group_cols).agg(F.percentile_approx(value_col, probs, 1000).alias("_edges"))
    d = df.join(edges, group_cols)
    d = d.withColumn("_cb", F.size(F.filter("_edges", lambda e: e < F.col(value_col)))).drop("_edges")
    totals = d.groupBy(*group_cols, "_cb").agg(*[F.sum(c).alias(c) for c in count_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_cb", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_off_{c}") for c in count_cols])
    within = Window.partitionBy(*group_cols, "_cb").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        d.join(offsets, [*group_cols, "_cb"])
        .withColumns({f"cum_{c}": F.sum(c).over(within) + F.col(f"_off_{c}") for c in count_cols})
        .drop("_cb", *[f"_off_{c}" for c in count_cols])
    )


def cumulative_ascending(df: DataFrame, value_col: str, count_col: str, group_cols: list[str], buckets: int = VALUE_BUCKETS) -> DataFrame:
    """Add ``cum``: the sum of ``count_col`` over rows of the group with value <= this row's."""
    return running_counts(df, value_col, [count_col], group_cols, buckets).withColumnRenamed(f"cum_{count_col}", "cum")


# Rank accuracy of the brackets around a quantile: they hold about one value in 25,000.
BRACKET_ACCURACY = 100_000


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float], more: list[Column] | None = None) -> DataFrame:
    """Quantiles by linear interpolation at position ``(n - 1) q`` of the sorted values.

    ``long_df`` has one row per value (NULLs already removed). A first pass finds,
    for each quantile, two values that are sure to enclose it; a second one counts
    the values below them as one and those between them one by one. So only a small
    part of a large group is ever put in order. Returns one row per group with a column
    per entry of ``probs`` and the named aggregates ``more``, taken in the first pass.
    """
    slack = 3 / BRACKET_ACCURACY  # the approximation may be off by one part, and one value by another
    edges = [min(max(q + side, 0.0), 1.0) for q in probs.values() for side in (-slack, slack)]
    groups = long_df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, edges, BRACKET_ACCURACY).alias("_edges"), F.count("*").alias("_n"), *(more or []))
    small, end = F.col("_n") <= BRACKET_ACCURACY, F.lit(float("inf"))
    brackets = [F.struct(F.lit(name).alias("_q"), F.when(small, -end).otherwise(F.col("_edges")[2 * i]).alias("_low"), F.when(small, end).otherwise(F.col("_edges")[2 * i + 1]).alias("_high"))
                for i, name in enumerate(probs)]
    value = F.col(value_col)
    # One row per group, whose size Spark knows before it chooses the join.
    near = long_df.join(groups.select(*group_cols, F.array(*brackets).alias("_brackets")), group_cols).select(
        *group_cols, value_col, F.inline(F.filter("_brackets", lambda b: value <= b["_high"])))
    counts = near.groupBy(*group_cols, "_q", F.when(value >= F.col("_low"), value).alias("_v")).agg(F.count("*").alias("_c"))
    in_order = Window.partitionBy(*group_cols, "_q").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_upto", F.sum("_c").over(in_order)).join(groups.select(*group_cols, "_n"), group_cols)
    place = (F.col("_n") - 1) * F.element_at(F.create_map(*[F.lit(x) for pair in probs.items() for x in pair]), F.col("_q"))
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_v")))
    picked = ranked.withColumn("_place", place).groupBy(*group_cols, "_q").agg(at(F.floor("_place")).alias("_lo"), at(F.ceil("_place")).alias("_hi"), F.max("_place").alias("_place"))
    interpolated = picked.withColumn("_at", F.col("_lo") + (F.col("_place") - F.floor("_place")) * (F.col("_hi") - F.col("_lo")))
    wide = interpolated.groupBy(*group_cols).agg(*[F.max(F.when(F.col("_q") == name, F.col("_at"))).alias(name) for name in probs])
    return wide.join(groups.drop("_edges", "_n"), group_cols) if more else wide
