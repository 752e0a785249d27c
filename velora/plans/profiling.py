"""Profiling jobs over the payments feed, through the profiling view.

The profiling view zero-fills amounts, keeps missing times and casts the
label; each job returns the table behind one exploratory chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators import profiling
from velora.plans.features import build_features
from velora.plans.features import profile_input as _profile_view

VELOCITY_FEATURES = ["velocity_1h", "velocity_24h", "unique_devices_30d"]
DESCRIBED = ("user_id", "device_id", "amount", "typing_speed", "nav_speed", "geo_distance_km", "is_fraud")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the profiling view."""
    return profiling.null_counts(_profile_view(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, type and non-missing count."""
    return profiling.schema_profile(_profile_view(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fraud and non-fraud rows."""
    return profiling.class_balance(_profile_view(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, fraud rate and the columns with missing values."""
    return profiling.dataset_summary(_profile_view(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per hour of day."""
    return profiling.hourly_volume(_profile_view(spark, data_dir))


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and fraud rate per hour of day."""
    return profiling.hourly_fraud_rate(_profile_view(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of each velocity and device-count feature."""
    return profiling.histogram(build_features(spark, data_dir), VELOCITY_FEATURES, 30)


def amount_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty log-scale bins of positive amounts, and a count of the rest."""
    return profiling.log_histogram(_profile_view(spark, data_dir), "amount", 50)


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of amount and the behavioural inputs per class."""
    return profiling.box_stats(_profile_view(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments outside the whiskers of their class."""
    view = _profile_view(spark, data_dir)
    return profiling.box_outliers(view, profiling.box_stats(view), ["transaction_id", "received_at"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric inputs and time features."""
    return profiling.correlation_matrix(profiling.with_time_features(_profile_view(spark, data_dir)))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per numeric column."""
    view = _profile_view(spark, data_dir)
    return profiling.describe(view, [c for c in DESCRIBED if c in view.columns], exact=True)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric, with approximate quartiles for very large inputs."""
    view = _profile_view(spark, data_dir)
    return profiling.describe(view, [c for c in DESCRIBED if c in view.columns], exact=False)
