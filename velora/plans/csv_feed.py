"""Jobs over the all-text CSV feed (``payments_csv``).

The feed arrives as text, as a CSV reader with a header and no type
inference loads it; in a data folder it is kept as ``payments_csv.parquet``
with every column a string. ``velora.sources.tables.scan_csv`` reads the
same feed straight from CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators import cleaning, features
from velora.plans.features import AS_OF
from velora.sources.tables import read_table

# Columns the upstream system computed; the feature stage replaces them.
UPSTREAM_DERIVED = ["velocity_1h", "velocity_24h", "unique_devices_30d", "amount_over_user_avg"]


def read_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments_csv")


def clean_csv_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV feed typed and cleaned, missing required columns filled."""
    return cleaning.clean_csv_payments(read_csv_feed(spark, data_dir), as_of=AS_OF)


def required_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns the CSV header lacks, with the closest present name."""
    return cleaning.required_column_report(spark, read_csv_feed(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: null cells, missing-value tokens and unparseable cells."""
    return cleaning.coercion_audit(read_csv_feed(spark, data_dir))


def build_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the CSV feed; stale upstream features are recomputed."""
    return features.build_features(clean_csv_payments(spark, data_dir))


def profile_csv_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV feed for profiling: times left missing when unparseable, the
    absent typing speed not added, upstream features parsed as numbers."""
    feed = read_csv_feed(spark, data_dir)
    cleaned = cleaning.clean_csv_payments(feed, as_of=AS_OF, fill_times=False)
    cleaned = cleaned.drop(*[c for c in cleaning.REQUIRED_COLUMNS if c not in feed.columns])
    return cleaning.parse_numeric_extras(cleaned, UPSTREAM_DERIVED)
