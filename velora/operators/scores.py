"""Model score logs: the current score per transaction, scored rows, alert flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.config import ALERT_THRESHOLD, SERVING_MODEL


def latest_model_scores(scores: DataFrame) -> DataFrame:
    """One row per (transaction_id, model_version): the latest non-null call.

    The latest call has the greatest ``scored_at``, ties going to the larger
    ``score_id``. This is a plain aggregation (max of a struct), so partial
    aggregation runs before the shuffle and a much re-scored transaction
    never gathers in one task.
    """
    latest = F.max(F.struct("scored_at", "score_id", "model_score"))
    return (
        scores.filter(F.col("model_score").isNotNull())
        .groupBy("transaction_id", "model_version")
        .agg(latest.alias("_latest"), F.count("*").alias("calls"))
        .select(
            "transaction_id", "model_version",
            F.col("_latest.model_score").alias("model_score"),
            F.col("_latest.scored_at").alias("scored_at"),
            F.col("_latest.score_id").alias("score_id"),
            F.col("calls").cast("long"),
        )
    )


def current_scores(scores: DataFrame, model_version: str = SERVING_MODEL) -> DataFrame:
    """``(transaction_id, model_score)``: the latest score of one model version."""
    return (
        latest_model_scores(scores.filter(F.col("model_version") == model_version))
        .select("transaction_id", "model_score")
    )


def scored_features(features: DataFrame, scores: DataFrame, model_version: str = SERVING_MODEL) -> DataFrame:
    """Feature rows with the current score of ``model_version``; unscored rows drop out.

    The score side has one row per transaction, so repeated payment rows
    each get the same score and no row multiplies.
    """
    return features.join(current_scores(scores, model_version), "transaction_id", "inner").select(
        *[F.col(f"`{c}`") for c in features.columns], "model_score")


def flag_alerts(df: DataFrame, threshold: float = ALERT_THRESHOLD, score_col: str = "model_score") -> DataFrame:
    """``selected_flag`` is 1 when the score reaches the threshold (inclusive)."""
    return df.withColumn("selected_flag", F.when(F.col(score_col) >= F.lit(threshold), 1).otherwise(0).cast("int"))


def alert_rows(df: DataFrame, threshold: float = ALERT_THRESHOLD, score_col: str = "model_score") -> DataFrame:
    """The flagged rows with every column."""
    return flag_alerts(df, threshold, score_col).filter(F.col("selected_flag") == 1)
