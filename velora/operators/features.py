"""The scoring job's feature stage: time features, per-user history, risk rules.

``build_features`` turns a cleaned feed into the full feature table in one
pass over per-user history (see ``operators.rolling``); every other step is
a projection. Derived columns already present in the input are dropped and
recomputed, so running it on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.config import AMOUNT_RATIO_EPS, DAY, DEFAULT_BUCKET_MICROS, DERIVED_COLUMNS, HOUR, MODEL_FEATURES, NUMERIC_FEATURES
from velora.functions import rules
from velora.functions.parsing import exact_part, far_part, is_far, joined_mean
from velora.functions.timecols import day_of_week, epoch_micros, hour_of_day, weekend_flag
from velora.operators.rolling import RollingSpec, rolling_features

# Tie-break after event_time for the running position of a row.
_ORDER_TIES = ["transaction_id", "received_at"]


def time_features(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``hour`` 0 to 23, ``dayofweek`` Monday 0 to Sunday 6, ``is_weekend``."""
    dow = day_of_week(F.col(time_col))
    return df.withColumns({
        "hour": hour_of_day(F.col(time_col)),
        "dayofweek": dow,
        "is_weekend": weekend_flag(dow),
    })


def order_ties(df: DataFrame) -> list[str]:
    return [c for c in _ORDER_TIES if c in df.columns]


def user_history(
    df: DataFrame,
    spec: RollingSpec,
    user_col: str = "user_id",
    time_col: str = "event_time",
    bucket_micros: int | str = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Per-user window columns of ``spec`` for every row of a cleaned feed."""
    return rolling_features(df, user_col, epoch_micros(F.col(time_col)), spec, bucket_micros)


def running_tx_count(df: DataFrame, bucket_micros: int | str = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Lifetime position of each row in its user's time order, as ``tx_count_1d``
    and ``tx_count_7d`` (both lifetime counts). NULL for rows without a user."""
    spec = RollingSpec(positions={"tx_count_1d": order_ties(df)})
    return user_history(df, spec, bucket_micros=bucket_micros).withColumn("tx_count_7d", F.col("tx_count_1d"))


def rolling_tx_counts(df: DataFrame, bucket_micros: int | str = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Trailing 24-hour and 7-day counts of the user's rows, ``(t - L, t]``."""
    spec = RollingSpec(counts={"tx_count_1d_window": DAY, "tx_count_7d_window": 7 * DAY})
    return user_history(df, spec, bucket_micros=bucket_micros)


def transaction_velocity(df: DataFrame, bucket_micros: int | str = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """``velocity_1h`` and ``velocity_24h``: the user's rows in the trailing hour and day."""
    spec = RollingSpec(counts={"velocity_1h": HOUR, "velocity_24h": DAY})
    return user_history(df, spec, bucket_micros=bucket_micros)


def velocity_30d(df: DataFrame, bucket_micros: int | str = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """The user's rows in the trailing 30 days, ``(t - 30d, t]``."""
    spec = RollingSpec(counts={"velocity_30d": 30 * DAY})
    return user_history(df, spec, bucket_micros=bucket_micros)


def unique_devices_30d(df: DataFrame, device_col: str = "device_id", bucket_micros: int | str = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Distinct non-null devices of the user over ``[t - 30d, t]``, both edges in."""
    spec = RollingSpec(distincts={"unique_devices_30d": (device_col, 30 * DAY)})
    return user_history(df, spec, bucket_micros=bucket_micros)


def amount_sums(amount: Column | None = None) -> dict[str, tuple[Column, int]]:
    """30-day sums of the amount. Exact decimals cannot drift; amounts beyond them are summed apart."""
    amount = F.col("amount") if amount is None else amount
    return {"_s30": (exact_part(amount), 30 * DAY), "_far30": (far_part(amount), 30 * DAY), "_fars30": (is_far(amount), 30 * DAY)}


def average_amount() -> Column:
    """Mean of the 30-day window; 0 for rows without a user (no history)."""
    return F.coalesce(joined_mean(F.col("_s30"), F.col("_far30"), F.col("_fars30"), F.col("_n30")), F.lit(0.0))


def amount_ratio_columns(avg: Column, amount: Column | None = None) -> dict[str, Column]:
    """Ratio to the 30-day average, its log and the five-times spike flag."""
    amount = F.col("amount") if amount is None else amount
    ratio = F.try_divide(amount, avg + F.lit(AMOUNT_RATIO_EPS))
    return {
        "amount_over_user_avg": ratio,
        "amount_over_user_avg_log1p": F.when(ratio > -1, F.log1p(ratio)),
        "is_amount_5x_user_avg": F.when(ratio > 5, 1).otherwise(0).cast("int"),
    }


def amount_anomaly_features(df: DataFrame, bucket_micros: int | str = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """``avg_amount_30d`` over ``(t - 30d, t]`` and the features derived from it."""
    spec = RollingSpec(counts={"_n30": 30 * DAY}, sums=amount_sums())
    out = user_history(df, spec, bucket_micros=bucket_micros).withColumn("avg_amount_30d", average_amount())
    return out.withColumns(amount_ratio_columns(F.col("avg_amount_30d"))).drop("_n30", *spec.sums)


def log_amount(amount: Column | None = None) -> Column:
    """ln(1 + amount), NULL when amount is at most -1."""
    amount = F.col("amount") if amount is None else amount
    return F.when(amount > -1, F.log1p(amount))


def risk_rule_columns() -> dict[str, Column]:
    """Each rule's points and their plain sum, over the feature columns."""
    points = rules.rule_points()
    return {**points, "fraud_risk_score_weighted": rules.risk_score()}


def build_features(df: DataFrame, bucket_micros: int | str = DEFAULT_BUCKET_MICROS, device_col: str = "device_id") -> DataFrame:
    """The full feature table from a cleaned feed, one row per input row.

    One pass over per-user history computes the running position, the
    30-day amount mean, the 30-day distinct devices and both velocities.
    """
    base = df.drop(*[c for c in DERIVED_COLUMNS if c in df.columns])
    kept = base.columns
    spec = RollingSpec(
        counts={"velocity_1h": HOUR, "velocity_24h": DAY, "_n30": 30 * DAY},
        sums=amount_sums(),
        distincts={"unique_devices_30d": (device_col, 30 * DAY)},
        positions={"tx_count_1d": order_ties(base)},
    )
    return derived_features(user_history(time_features(base), spec, bucket_micros=bucket_micros), kept)


def derived_features(out: DataFrame, kept: list[str]) -> DataFrame:
    """The feature table from rows that have their time features and history; ``kept`` are the feed's own columns."""
    out = out.withColumns({"tx_count_7d": F.col("tx_count_1d"), "avg_amount_30d": average_amount()})
    out = out.withColumns(amount_ratio_columns(F.col("avg_amount_30d")))
    out = out.withColumns({
        "fraud_risk_score_weighted": rules.risk_score(),
        "log_amount": log_amount(),
    })
    return out.select(*[F.col(f"`{c}`") for c in kept], *[F.col(c) for c in DERIVED_COLUMNS])


def model_feature_matrix(features: DataFrame, id_cols: tuple[str, ...] = ("transaction_id", "received_at", "is_fraud")) -> DataFrame:
    """The seventeen model inputs in model order, after identifying columns.

    A NULL numeric input becomes 0; text inputs keep their exact value.
    """
    ids = [c for c in id_cols if c in features.columns]
    numeric = [F.coalesce(F.col(c), F.lit(0).cast(features.schema[c].dataType)).alias(c) for c in NUMERIC_FEATURES]
    text = [F.col(c) for c in MODEL_FEATURES if c not in NUMERIC_FEATURES]
    return features.select(*[F.col(c) for c in ids], *numeric, *text)
