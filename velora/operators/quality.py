"""Data-quality checks: summaries, repeated keys, ranges and deduplicated deliveries."""

from __future__ import annotations

import re
import unicodedata
import warnings

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.functions import rules
from velora.functions.timecols import epoch_micros
from velora.operators.ranking import cumulative_ascending
from velora.operators.rolling import RollingSpec, rolling_features


def quality_summary(df: DataFrame, approx: bool = False, rsd: float = 0.005) -> DataFrame:
    """Rows, null cells, columns with nulls, repeated ids, distinct users and
    devices, fraud rate; one row.

    Repeated ids are the occurrences after the first of each id, with NULL
    counting as one id. With ``approx=True`` the distinct user and device
    counts come from HyperLogLog sketches (relative error ``rsd``). These are
    aggregated apart: beside the distinct ids, each id would have sketches of its own.
    """
    nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
    missing = nulls[0]
    for n in nulls[1:]:
        missing = missing + n
    with_nulls = sum((F.when(n > 0, 1).otherwise(0) for n in nulls[1:]), F.when(nulls[0] > 0, 1).otherwise(0))
    count = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    distinct = [count("user_id").cast("long").alias("unique_users"), count("device_id").cast("long").alias("unique_devices")]
    ids = F.count_distinct("transaction_id") + F.when(F.count_if(F.col("transaction_id").isNull()) > 0, 1).otherwise(0)
    summary = df.agg(
        F.count("*").cast("long").alias("total_records"),
        missing.cast("long").alias("missing_values"),
        with_nulls.cast("long").alias("missing_columns"),
        (F.count("*") - ids).cast("long").alias("duplicate_transactions"),
        *([] if approx else distinct),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    )
    if approx:
        summary = summary.crossJoin(df.agg(*distinct))
    return summary.select(
        "total_records", "missing_values", "missing_columns", "duplicate_transactions", "unique_users", "unique_devices", "fraud_rate")


def feature_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Minimum, maximum and mean of each column, in one pass."""
    stats = [
        F.struct(F.lit(c).alias("feature"), F.min(c).cast("double").alias("min_value"),
                 F.max(c).cast("double").alias("max_value"), F.avg(c).cast("double").alias("mean_value"))
        for c in columns
    ]
    return df.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))


def duplicate_transaction_ids(df: DataFrame) -> DataFrame:
    """Every transaction id held by two or more rows, with its delivery history.

    ``amounts`` counts distinct amounts, NULL and NaN each counting once
    when present.
    """
    amount_nulls = F.when(F.count_if(F.col("amount").isNull()) > 0, 1).otherwise(0)
    return (
        df.groupBy("transaction_id")
        .agg(
            F.count("*").cast("long").alias("rows"),
            F.count_distinct("received_at").cast("long").alias("deliveries"),
            (F.count_distinct("amount") + amount_nulls).cast("long").alias("amounts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("rows") >= 2)
    )


def duplicate_keys(df: DataFrame, keys: list[str] = ("user_id", "event_time")) -> DataFrame:
    """Every key held by two or more rows (NULL keys left out), with its row count."""
    keys = list(keys)
    known = df
    for k in keys:
        known = known.filter(F.col(k).isNotNull())
    return known.groupBy(*keys).agg(F.count("*").cast("long").alias("rows")).filter(F.col("rows") >= 2)


def collapse_duplicates(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key holding each column's mean truncated toward zero, and the row count."""
    known = df
    for k in keys:
        known = known.filter(F.col(k).isNotNull())
    return known.groupBy(*keys).agg(
        *[F.avg(c).cast("long").alias(c) for c in columns], F.count("*").cast("long").alias("rows"))


def latest_deliveries(df: DataFrame, key: str = "transaction_id", order_col: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A max over a struct led by ``order_col``, so partial aggregation runs
    before the shuffle and a key delivered many times stays cheap.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    latest = F.max(F.struct(F.col(order_col), *[F.col(f"`{c}`") for c in rest])).alias("_l")
    picked = df.groupBy(key).agg(latest)
    return picked.select(*[F.col(key) if c == key else F.col(f"_l.`{c}`").alias(c) for c in df.columns])


def merge_deliveries(table: DataFrame, batch: DataFrame, key: str = "transaction_id",
                     order_col: str = "received_at") -> DataFrame:
    """Upsert a batch into a table keyed by ``key``: a later ``order_col`` replaces,
    an earlier one is ignored. Order and batching of the inputs do not matter."""
    return latest_deliveries(table.unionByName(batch), key, order_col)


def score_distribution(df: DataFrame, score_col: str = "fraud_risk_score_weighted", label_col: str = "is_fraud") -> DataFrame:
    """Rows, frauds and fraud rate per rule score."""
    return (
        df.groupBy(F.col(score_col).alias("risk_score"))
        .agg(F.count("*").cast("long").alias("rows"), F.count_if(F.col(label_col) == 1).cast("long").alias("frauds"))
        .withColumn("fraud_rate", (F.col("frauds") / F.col("rows")).cast("double"))
    )


def rule_band_counts(df: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Rows, frauds and fraud rate per rule and points awarded, in one pass."""
    bands = [F.struct(F.lit(name).alias("rule"), expr.alias("points"))
             for name, expr in ((n[: -len("_points")], e) for n, e in rules.rule_points().items())]
    return (
        df.select(F.col(label_col), F.inline(F.array(*bands)))
        .groupBy("rule", "points")
        .agg(F.count("*").cast("long").alias("rows"), F.count_if(F.col(label_col) == 1).cast("long").alias("frauds"))
        .withColumn("fraud_rate", (F.col("frauds") / F.col("rows")).cast("double"))
    )


def attach_features(df: DataFrame, features: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Each row with ``columns`` of the feature row that has its keys, or 0 where there is none.

    Repeated keys of the feature table are reported as a warning and collapsed to
    their truncated mean first, so the row count stays that of ``df``. A null key
    matches nothing. Columns of ``df`` with an attached name are replaced.
    """
    repeated = duplicate_keys(features, keys)
    if not repeated.isEmpty():
        warnings.warn("the feature table repeats keys; their values are averaged", stacklevel=2)
        features = collapse_duplicates(features, keys, [c for c in columns if c != "rows"]).select(*keys, *columns)
    own = [c for c in df.columns if c not in columns]
    joined = df.select(*own).join(features.select(*keys, *columns), keys, "left")
    return joined.select(*own, *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])


def arrival_delays(df: DataFrame, quantiles: dict[str, float], channel: str = "channel") -> DataFrame:
    """Seconds from event to arrival per channel: count, extremes and the given quantiles.

    A quantile is the smallest delay that this share of delays does not exceed.
    Ranks run over distinct delays in buckets, so no channel gathers in one task.
    """
    delay = epoch_micros("received_at") - epoch_micros("event_time")
    # Null is a channel of its own, and must survive the joins.
    known = df.select(F.struct(F.col(channel).isNull().alias("none"), F.coalesce(channel, F.lit("")).alias("name")).alias("_g"), delay.alias("_d")).where("_d is not null")
    counts = known.groupBy("_g", "_d").agg(F.count("*").alias("_c"))
    sizes = counts.groupBy("_g").agg(F.sum("_c").alias("rows"))
    ranked = cumulative_ascending(counts, "_d", "_c", ["_g"]).join(sizes, "_g")
    seconds = lambda c: c / F.lit(1e6)
    picks = [seconds(F.min(F.when(F.col("cum") >= F.col("rows") * F.lit(q), F.col("_d")))).alias(name) for name, q in quantiles.items()]
    out = ranked.groupBy("_g").agg(F.max("rows").alias("rows"), seconds(F.min("_d")).alias("min_delay"), *picks, seconds(F.max("_d")).alias("max_delay"))
    return out.select(F.when(~F.col("_g.none"), F.col("_g.name")).alias(channel), "rows", "min_delay", *quantiles, "max_delay")


def shared_devices(df: DataFrame, span_micros: int) -> DataFrame:
    """Devices that different accounts used within ``span_micros`` of each other.

    A row is shared if at least two accounts have rows on the device that near to it,
    its own among them. These are counted like the devices of a user, in time
    buckets, so a busy device is split over tasks.
    """
    rows = df.select("device_id", "user_id", epoch_micros("event_time").alias("t"), "is_fraud").dropna(subset=["device_id", "user_id", "t"])
    near = RollingSpec(distincts={"accounts_near": ("user_id", span_micros)}, ahead={"accounts_near": span_micros})
    shared = rolling_features(rows, "device_id", F.col("t"), near).where("accounts_near > 1")
    pairs = shared.groupBy("device_id", "user_id").agg(F.count("*").alias("account_rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    devices = pairs.groupBy("device_id").agg(F.count("*").alias("accounts"), F.sum("account_rows").alias("device_rows"), F.sum("frauds").alias("device_frauds"))
    return pairs.join(devices, "device_id").select("device_id", "user_id", "account_rows", "accounts", "device_rows", "device_frauds", (F.col("device_frauds") / F.col("device_rows")).alias("fraud_rate"))


def text_variants(df: DataFrame, column: str) -> DataFrame:
    """Values that equal another one but for case, white space or accents, with the group's most frequent form."""

    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        bare = lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").lower()
        # Python also splits at four control characters that Unicode does not count as white space.
        return values.map(lambda text: re.sub(r"[^\S\x1c-\x1f]+", "", bare(text)))

    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows")).withColumn("_plain", plain(column))
    common = counts.groupBy("_plain").agg(F.min(F.struct((-F.col("rows")).alias("order"), F.col(column).alias("form"))).alias("_first"))
    named = counts.join(common, "_plain").select(column, F.col("_first.form").alias("common_form"), "rows", (-F.col("_first.order")).alias("common_rows"))
    return named.where(F.col(column) != F.col("common_form"))
