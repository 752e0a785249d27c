"""Scoring, alerting and evaluation jobs over a data folder.

Alerting reads the feature rows of the payments feed with the serving
model's current score; metrics read the cleaned payments with that score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.config import ALERT_THRESHOLD, CATEGORICAL_FEATURES, NUMERIC_FEATURES, SERVING_MODEL, SHADOW_MODEL
from velora.operators import cases, cleaning, drift, features, metrics, scores
from velora.operators.model import DEFAULT_SPLIT
from velora.plans.features import AS_OF, build_features, clean_payments
from velora.session import shared_dir
from velora.sources.tables import read_table


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current score of each transaction for each model version."""
    return scores.latest_model_scores(read_table(spark, data_dir, "model_scores"))


def scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the serving model's current score."""
    return scores.scored_features(build_features(spark, data_dir), read_table(spark, data_dir, "model_scores"))


def scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments with the serving model's current score, and only the columns that metrics read.

    The same rows as ``scored_features``, without each user's history.
    """
    payments = clean_payments(spark, data_dir).select("transaction_id", "received_at", "event_time", "user_id", "is_fraud")
    return scores.scored_features(payments, read_table(spark, data_dir, "model_scores"))


def materialized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows written once to the shared checkpoint folder.

    Jobs that take a few small decisions on the driver (a row count, a
    cutoff score) before their main query read this copy instead of
    joining the feeds for each step; it also cuts the lineage.
    """
    shared_dir(spark)
    return scored_payments(spark, data_dir).checkpoint(eager=True)


def flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored payment with its alert flag at the 0.85 threshold."""
    return scores.flag_alerts(scored_payments(spark, data_dir), ALERT_THRESHOLD).select(
        "transaction_id", "received_at", "model_score", "selected_flag")


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table: flagged scored payments with every column."""
    return scores.alert_rows(scored_features(spark, data_dir), ALERT_THRESHOLD)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and the fraud rate among alerts."""
    return metrics.alert_summary(scored_payments(spark, data_dir), ALERT_THRESHOLD)


def top_alerts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-scoring alerts."""
    return (
        alert_rows(spark, data_dir)
        .orderBy(F.desc("model_score"), "transaction_id", "received_at")
        .limit(n)
        .select("transaction_id", "user_id", "amount", "merchant_category", "model_score", "fraud_risk_score_weighted")
    )


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert volume and precision."""
    return (
        scores.alert_rows(scored_payments(spark, data_dir), ALERT_THRESHOLD)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.count("*").cast("long").alias("alerts"), F.count_if(F.col("is_fraud") == 1).cast("long").alias("frauds"))
        .withColumn("precision", (F.col("frauds") / F.col("alerts")).cast("double"))
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's alerts in cases, so that one burst is reviewed at once; 24 quiet hours end a case."""
    payments = clean_payments(spark, data_dir).select("transaction_id", "received_at", "event_time", "user_id", "device_id", "amount")
    scored = scores.scored_features(payments, read_table(spark, data_dir, "model_scores"))
    return cases.alert_cases(scores.alert_rows(scored, ALERT_THRESHOLD))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input has moved, month by month, since the rows that the model is trained on.

    Payments without an event time belong to no month.
    """
    payments = read_table(spark, data_dir, "payments").withColumn("month", F.date_format("event_time", "yyyy-MM"))
    built = features.build_features(cleaning.clean_payments(payments, as_of=AS_OF))
    inputs = features.model_feature_matrix(built, ("month", "event_time"))
    trained = F.col("month").isNotNull() & (F.col("event_time") < F.lit(DEFAULT_SPLIT).cast("timestamp_ntz"))
    return drift.input_drift(inputs, F.col("month"), trained, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct serving score."""
    return metrics.pr_curve(scored_payments(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve of the serving scores."""
    return metrics.pr_auc(scored_payments(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the serving scores, ties half credit."""
    return metrics.roc_auc(scored_payments(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts at the alert threshold."""
    return metrics.confusion_matrix(scored_payments(spark, data_dir), ALERT_THRESHOLD)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate among the top one percent of scored payments."""
    return metrics.precision_at_k(materialized_scores(spark, data_dir), 0.01)


def top_fraction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top one percent of scored payments by score."""
    return metrics.top_fraction_rows(materialized_scores(spark, data_dir), 0.01).select(
        "transaction_id", "received_at", "user_id", "model_score", "is_fraud")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job's evaluation block in one row."""
    return metrics.evaluation_report(materialized_scores(spark, data_dir), ALERT_THRESHOLD, 0.01)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at thresholds 0, 0.05, ..., 1."""
    return metrics.threshold_sweep(scored_payments(spark, data_dir), 20)


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality and alert precision per calendar month of event time."""
    scored = scored_payments(spark, data_dir).withColumn("month", F.date_format("event_time", "yyyy-MM"))
    return metrics.grouped_model_metrics(scored, ["month"], ALERT_THRESHOLD)


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving and shadow versions compared on the payments both have scored."""
    payments = clean_payments(spark, data_dir).select("transaction_id", "is_fraud")
    latest = scores.latest_model_scores(read_table(spark, data_dir, "model_scores")).filter(
        F.col("model_version").isin(SERVING_MODEL, SHADOW_MODEL))
    both = latest.groupBy("transaction_id").agg(F.count_distinct("model_version").alias("_v")).filter("_v = 2")
    common = payments.join(both.select("transaction_id"), "transaction_id", "left_semi")
    long = common.join(latest.select("transaction_id", "model_version", "model_score"), "transaction_id")
    return metrics.grouped_model_metrics(long, ["model_version"], ALERT_THRESHOLD)


def rule_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule score alone as a fraud ranking."""
    return metrics.curve_areas(build_features(spark, data_dir), "fraud_risk_score_weighted").select(
        "rows", "positives", "roc_auc", "pr_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC and PR-AUC of the serving scores from fixed score bins."""
    return metrics.approx_curve_areas(scored_payments(spark, data_dir))


def approx_top_fraction_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-one-percent threshold from an approximate quantile."""
    return metrics.approx_top_fraction_threshold(materialized_scores(spark, data_dir), 0.01)
