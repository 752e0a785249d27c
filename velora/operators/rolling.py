"""Per-key time-window features that stay balanced when one key is hot.

A plain ``Window.partitionBy(user)`` sends every row of a user to one task,
and a single account may hold a third of all rows. Every feature here is
instead a running sum over a narrow stream of events in time order:

* a trailing count or sum over ``(t - L, t]`` adds the row's value at ``t``
  and subtracts it again at ``t + L``;
* a distinct count over ``[t - L, t]`` merges each (key, value) pair's
  coverage ``[s, s + L]`` into segments and adds 1 where a segment starts
  and subtracts 1 just after it ends;
* a running position counts the rows of earlier instants, then ranks the rows
  of one instant.

A running sum splits exactly across time buckets: each (key, bucket)
partition sums its own events and adds the totals of the key's earlier
buckets, which come from a small per-bucket aggregate. Tasks therefore
hold one bucket of one key, not a whole key. Events of one instant share
their sums, however many rows tie. Events carry no other columns: each row
picks up the sums of its key and instant at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.config import DEFAULT_BUCKET_MICROS, HOUR
from velora.functions.timecols import bucket_of

_T = "_ev_t"        # event time, microseconds
_B = "_ev_b"        # time bucket of the event
_ROW = "_ev_row"    # 1 for the row itself, 0 for helper events


@dataclass
class RollingSpec:
    """What to compute per row, keyed by output column name.

    ``counts``: name -> L, rows of the key with time in ``(t - L, t]``.
    ``sums``: name -> (value expression, L), sum of the value over ``(t - L, t]``.
    ``distincts``: name -> (column, L), distinct non-null values over ``[t - L, t]``.
    ``ahead``: name -> A, for distinct counts that also look ahead, over ``[t - L, t + A]``.
    ``positions``: name -> tie-break columns; 1-based position of the row in
    its key's order by time, then those columns.
    """

    counts: dict[str, int] = field(default_factory=dict)
    sums: dict[str, tuple[Column, int]] = field(default_factory=dict)
    distincts: dict[str, tuple[str, int]] = field(default_factory=dict)
    ahead: dict[str, int] = field(default_factory=dict)
    positions: dict[str, list[str]] = field(default_factory=dict)


def _segment_events(rows: DataFrame, key: str, value: str, length: int, name: str) -> DataFrame:
    """+1 where a (key, value) coverage segment starts, -1 one microsecond after it ends.

    Times in one stretch of ``length`` never leave a gap, so a pair's first and
    last time in each stretch say where its segments break. These few rows are all
    that is shuffled, however busy the pair.
    """
    stretches = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(key, value, bucket_of(_T, length).alias("_stretch"))
        .agg(F.min(_T).alias("_first"), F.max(_T).alias("_last"))
    )
    by_pair = Window.partitionBy(key, value).orderBy("_stretch")
    before, after = F.lag("_last").over(by_pair), F.lead("_first").over(by_pair)
    edges = stretches.select(
        key,
        F.when(before.isNull() | (F.col("_first") - before > length), F.struct(F.col("_first").alias(_T), F.lit(1).cast("long").alias(name))).alias("_start"),
        F.when(after.isNull() | (after - F.col("_last") > length), F.struct((F.col("_last") + (length + 1)).alias(_T), F.lit(-1).cast("long").alias(name))).alias("_end"),
    )
    return edges.select(key, F.inline(F.array_compact(F.array("_start", "_end"))))


# Rows the busiest (key, bucket) should hold when the width is chosen from the data.
TARGET_BUCKET_ROWS = 2_000_000
# Narrowest bucket chosen automatically: one second.
MIN_BUCKET_MICROS = 1_000_000


def choose_bucket_width(df: DataFrame, key: str, time_micros: Column, target_rows: int = TARGET_BUCKET_ROWS,
                        widest: int = HOUR) -> int:
    """The widest bucket, at most ``widest``, whose busiest (key, bucket) holds about ``target_rows``.

    One partial-aggregated count per (key, bucket) finds the busiest
    bucket at the widest width; the width shrinks in proportion. Rows at
    the same instant always share a bucket, so ties are never split.
    """
    busiest = (
        df.filter(F.col(key).isNotNull())
        .select(F.col(key), bucket_of(time_micros, widest).alias("_b"))
        .groupBy(key, "_b").count()
        .agg(F.max("count").alias("m"))
        .first()["m"]
    ) or 0
    if busiest <= target_rows:
        return widest
    return max(MIN_BUCKET_MICROS, widest * target_rows // busiest)


# Rows for each task that sorts a history.
TASK_ROWS = 250_000


def _partitions(df: DataFrame) -> list[int]:
    """How many partitions to deal ``df`` to, or nothing where the session's own number is enough.

    That number does not grow with the rows, so each task would have to hold ever more of them.
    """
    needed = -(-df.count() // TASK_ROWS)
    return [needed] if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def rolling_features(
    df: DataFrame,
    key: str,
    time_micros: Column,
    spec: RollingSpec,
    bucket_micros: int | str = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add the columns of ``spec`` to every row of ``df``.

    Rows whose key or time is NULL belong to no history: their counts and
    distinct counts are 0, sums and positions NULL. Output rows are the
    input rows, one for one, with the input columns unchanged.
    ``bucket_micros="auto"`` picks the width from the data (see
    ``choose_bucket_width``); any width gives the same result.
    """
    if bucket_micros == "auto":
        bucket_micros = choose_bucket_width(df, key, time_micros)
    columns = [F.col(f"`{c}`") for c in df.columns]
    count_names = list(spec.counts)
    sum_names = list(spec.sums)
    distinct_names = list(spec.distincts)
    deltas = count_names + sum_names + distinct_names

    partitions = _partitions(df)
    base = df.withColumn(_T, time_micros)
    keyed = base.filter(F.col(key).isNotNull() & F.col(_T).isNotNull())

    # One narrow pass gives every row's own event and one expiry for each window length.
    one = F.lit(1).cast("long")
    lengths = {**spec.counts, **{n: length for n, (_, length) in spec.sums.items()}}
    own = {**dict.fromkeys(count_names, one), **{n: spec.sums[n][0] for n in sum_names}}
    none = {n: F.lit(None).cast(t) for n, t in keyed.select(*[c.alias(n) for n, c in own.items()]).dtypes}

    def event(shift: int, values: dict[str, Column], rows: Column) -> Column:
        return F.struct((F.col(_T) + F.lit(shift)).alias(_T), *[values.get(n, none[n]).alias(n) for n in own], rows.alias(_ROW))

    expiries = [event(length, {n: -c for n, c in own.items() if lengths[n] == length}, F.lit(0).cast("long")) for length in sorted(set(lengths.values()))]
    events = keyed.select(key, F.inline(F.array(event(0, own, one), *expiries)))
    for name in distinct_names:
        value, length = spec.distincts[name]
        ahead = spec.ahead.get(name, 0)
        # A value counts from so much earlier on.
        segments = _segment_events(keyed, key, value, length + ahead, name).withColumn(_T, F.col(_T) - ahead)
        events = events.unionByName(segments, allowMissingColumns=True)

    # The only shuffle of the events. Bucket totals and running sums both read it; without the filter,
    # which always holds, Spark would add one on the side of the sums alone and shuffle twice.
    totals = [*deltas, _ROW]
    dealt = events.withColumn(_B, bucket_of(_T, bucket_micros)).filter(F.col(_B).isNotNull()).repartition(*partitions, key, _B)
    # Totals of each key's earlier buckets: one row per (key, bucket). The last filter always holds too: it keeps
    # times and row counts in use, so that columns nobody asks for are left out of both sides alike.
    per_bucket = dealt.groupBy(key, _B).agg(F.max(_T).alias("_last"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, _B, "_last", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_off_{c}") for c in totals])
    offsets = offsets.filter(F.col("_last").isNotNull() & (F.col(f"_off_{_ROW}") >= 0))
    # Events are sorted once, and none is kept in a hash table. The last event of an instant stands for all.
    in_time = Window.partitionBy(key, _B).orderBy(_T)
    upto_now, now = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow), in_time.rangeBetween(Window.currentRow, Window.currentRow)
    running = dealt.select(
        key, _B, _T, F.lead(_T).over(in_time).alias("_next"), F.sum(_ROW).over(now).alias("_tied"),
        *[F.coalesce(F.sum(c).over(upto_now), F.lit(0)).alias(f"_in_{c}") for c in totals],
    ).filter((F.col("_tied") > 0) & (F.col("_next").isNull() | (F.col("_next") > F.col(_T))))
    sums = running.join(offsets, [key, _B]).select(
        key, _T, "_tied", *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"_sum_{c}") for c in totals],
    ).withColumn("_before", F.col(f"_sum_{_ROW}") - F.col("_tied"))

    out = {n: F.coalesce(F.col(f"_sum_{n}"), F.lit(0)) for n in count_names + distinct_names}
    out.update({n: F.col(f"_sum_{n}") for n in sum_names})
    # Rows are ranked within their instant before the join, which then takes them in the order they are in.
    ranked = base.repartition(*partitions, key, _T) if partitions else base
    for name, ties in spec.positions.items():
        in_order = Window.partitionBy(key, _T).orderBy(*[F.col(c).asc_nulls_first() for c in ties] or [F.col(_T)])
        ranked = ranked.withColumn(f"_rank_{name}", F.row_number().over(in_order))
        out[name] = F.col("_before") + F.col(f"_rank_{name}")
    return ranked.join(sums, [key, _T], "left").select(*columns, *[c.alias(n) for n, c in out.items()])
