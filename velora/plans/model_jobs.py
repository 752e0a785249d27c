"""Model jobs: train on earlier payments, score, and run alerting on the model's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators import features, model
from velora.plans.features import build_features
from velora.plans.jobs import run_alerting
from velora.session import new_output_dir, shared_dir

_IDS = ("transaction_id", "received_at", "is_fraud", "event_time")


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, built once and written to the shared folder, since a job reads it to train and again to score."""
    shared_dir(spark)
    return build_features(spark, data_dir).checkpoint()


def fit_and_save(feats: DataFrame, model_dir: str | None = None, split: str = model.DEFAULT_SPLIT) -> str:
    """Train on feature rows before ``split`` and save the fitted pipeline with its encoders; returns its folder."""
    matrix = features.model_feature_matrix(feats, _IDS)
    train = matrix.filter(F.col("event_time") < F.lit(split).cast("timestamp_ntz"))
    path = (model_dir or new_output_dir(feats.sparkSession, "model")).rstrip("/") + "/fraud_model"
    return model.save_model(model.train_model(train), path)


def train_fraud_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on payments before May 2026, save the model, and score the later payments."""
    feats = _stored_features(spark, data_dir)
    path = fit_and_save(feats, model_dir)
    test = features.model_feature_matrix(feats, _IDS).filter(F.col("event_time") >= F.lit(model.DEFAULT_SPLIT).cast("timestamp_ntz"))
    return model.score_model(model.load_model(path), test, ["transaction_id", "received_at", "is_fraud"])


def score_with_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every feature-matrix row with a saved model (trained here when none is given)."""
    feats = build_features(spark, data_dir) if model_path else _stored_features(spark, data_dir)
    fitted = model.load_model(model_path or fit_and_save(feats))
    return model.score_model(fitted, features.model_feature_matrix(feats, _IDS), ["transaction_id", "received_at"])


def score_and_alert(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The scoring job with the trained model: every row scored, flagged at 0.85, exported."""
    feats = build_features(spark, data_dir) if model_path else _stored_features(spark, data_dir)
    scored = model.score_model(model.load_model(model_path or fit_and_save(feats)), feats, feats.columns)
    return run_alerting(scored, out_dir or new_output_dir(spark, "model-alerts"))
