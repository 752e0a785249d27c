"""Feature jobs over a data folder holding ``payments.parquet`` and friends.

Each function takes a session and the folder and returns a DataFrame; the
folder is the only input, so every job reads the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators import arrival, cleaning, features
from velora.sources.tables import read_table

# Fill time for unparseable event times in the scheduled jobs.
AS_OF = "2026-07-01 00:00:00"

_ROW_ID = ["transaction_id", "received_at"]


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, cleaned payments feed every scoring job starts from."""
    return cleaning.clean_payments(read_table(spark, data_dir, "payments"), as_of=AS_OF)


def profile_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments as the profiling notebook cleans them (times left missing)."""
    return cleaning.profile_input(read_table(spark, data_dir, "payments"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table of the payments feed, with the rule score."""
    return features.build_features(clean_payments(spark, data_dir))


def features_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as live scoring saw it: each payment with what had arrived by then."""
    return arrival.features_at_arrival(clean_payments(spark, data_dir))


def riskiest_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` payments with the highest rule score given each user's recent
    history; ties by transaction id, then arrival time. Needs no model."""
    return (
        build_features(spark, data_dir)
        .orderBy(F.desc("fraud_risk_score_weighted"), "transaction_id", "received_at")
        .limit(n)
        .select(
            "transaction_id", "received_at", "user_id", "event_time", "amount",
            "velocity_1h", "velocity_24h", "amount_over_user_avg", "fraud_risk_score_weighted",
        )
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, day of week (Monday 0) and weekend flag per payment."""
    return features.time_features(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "event_time", "hour", "dayofweek", "is_weekend")


def running_tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime running count of each user's payments."""
    return features.running_tx_count(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "user_id", "event_time", "tx_count_1d", "tx_count_7d")


def rolling_tx_counts_1d_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour and 7-day counts of each user's payments."""
    return features.rolling_tx_counts(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "user_id", "event_time", "tx_count_1d_window", "tx_count_7d_window")


def amount_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment against the user's 30-day average amount."""
    return features.amount_anomaly_features(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "user_id", "event_time", "amount", "avg_amount_30d", "amount_over_user_avg",
        "amount_over_user_avg_log1p", "is_amount_5x_user_avg")


def unique_devices_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices of the user in the 30 days up to each payment."""
    return features.unique_devices_30d(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "user_id", "event_time", "device_id", "unique_devices_30d")


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of the user in the last hour and the last 24 hours."""
    return features.transaction_velocity(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "user_id", "event_time", "velocity_1h", "velocity_24h")


def velocity_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of the user in the trailing 30 days."""
    return features.velocity_30d(clean_payments(spark, data_dir)).select(
        *_ROW_ID, "user_id", "event_time", "velocity_30d")


def risk_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six rule scores of each payment and their plain sum."""
    feats = build_features(spark, data_dir)
    return feats.withColumns(features.risk_rule_columns()).select(
        *_ROW_ID, "typing_points", "nav_points", "geo_points", "amount_points",
        "velocity_1h_points", "velocity_24h_points", "fraud_risk_score_weighted")


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen model inputs of each payment, labelled."""
    return features.model_feature_matrix(build_features(spark, data_dir))


def payments_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments sorted by event time, transaction id, arrival."""
    return clean_payments(spark, data_dir).orderBy("event_time", "transaction_id", "received_at")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned payments in time order."""
    return payments_in_time_order(spark, data_dir).limit(n)


def approx_unique_devices_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day distinct devices for very busy users.

    The segment-merge method of ``unique_devices_30d`` already splits a
    busy user across time buckets and keeps no per-user set, so the
    count is returned exactly, which is within any error bound.
    """
    return unique_devices_30d(spark, data_dir)
