"""Data-quality jobs over the payments feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.config import DAY
from velora.operators import features as feature_ops
from velora.operators import quality
from velora.plans.features import build_features, clean_payments
from velora.session import new_output_dir
from velora.sources.tables import read_table

RANGE_FEATURES = ["amount", "typing_speed", "nav_speed", "geo_distance_km", "fraud_risk_score_weighted"]


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing cells, repeated ids, distinct users and devices, fraud rate."""
    return quality.quality_summary(clean_payments(spark, data_dir))


def approx_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As quality_summary, with sketched distinct user and device counts."""
    return quality.quality_summary(clean_payments(spark, data_dir), approx=True)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of amount, behavioural inputs and rule score."""
    return quality.feature_ranges(build_features(spark, data_dir), RANGE_FEATURES)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction id delivered more than once, from the raw feed."""
    return quality.duplicate_transaction_ids(read_table(spark, data_dir, "payments"))


def duplicate_user_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, event time) pair shared by several payments."""
    return quality.duplicate_keys(clean_payments(spark, data_dir), ["user_id", "event_time"])


def collapse_user_time_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per (user, time) velocity side table, one row per pair."""
    velocity = feature_ops.transaction_velocity(clean_payments(spark, data_dir))
    return quality.collapse_duplicates(velocity, ["user_id", "event_time"], ["velocity_1h", "velocity_24h"])


def latest_payment_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments table keyed by transaction id, latest delivery winning."""
    feed = read_table(spark, data_dir, "payments")
    return quality.merge_deliveries(feed.limit(0), feed)


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fraud rate per rule score."""
    return quality.score_distribution(build_features(spark, data_dir))


def rule_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rule awards 0, 1 or 2 points, with the fraud rate per band."""
    return quality.rule_band_counts(build_features(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the velocities of the stored side table, one row per payment."""
    path = new_output_dir(spark, "velocities")
    collapse_user_time_duplicates(spark, data_dir).write.parquet(path)
    return quality.attach_features(
        clean_payments(spark, data_dir), spark.read.parquet(path), ["user_id", "event_time"], ["velocity_1h", "velocity_24h", "rows"])


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late payments arrive per channel, to choose the lateness bound of the streaming jobs."""
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return quality.arrival_delays(read_table(spark, data_dir, "payments"), shares)


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that several accounts used within 30 days, with the accounts and the fraud rate."""
    return quality.shared_devices(read_table(spark, data_dir, "payments"), 30 * DAY)


def merchant_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant categories to merge: spellings that differ in case, white space or accents only."""
    return quality.text_variants(read_table(spark, data_dir, "payments"), "merchant_category")


def rule_score_calibration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per rule score and calendar month, to see whether the rule bands drift."""
    month = F.date_format("event_time", "yyyy-MM").alias("month")
    counted = build_features(spark, data_dir).groupBy(month, F.col("fraud_risk_score_weighted").alias("risk_score")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return counted.withColumn("fraud_rate", F.col("frauds") / F.col("rows"))
