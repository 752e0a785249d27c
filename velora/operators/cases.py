"""Alerts grouped into cases, one burst of an account's activity each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velora.config import DAY
from velora.functions.parsing import exact_part, far_part, is_far, joined_mean
from velora.functions.timecols import bucket_of, epoch_micros


def alert_cases(alerts: DataFrame, gap: int = DAY) -> DataFrame:
    """Cases of alerts that follow each other in less than ``gap`` microseconds.

    A transaction counts once, as last delivered. Alerts of one account and instant
    share a case; one that comes exactly ``gap`` after the last opens a new case. An
    alert without an account is a case of its own.

    An account's alerts within one stretch of ``gap`` always belong together. So each
    stretch is summed up first, wherever its rows lie, and only the sums are put in
    order, one row per account and stretch, to find where cases go on.
    """
    delivered = F.max(F.struct("received_at", "event_time", "user_id", "device_id", "amount", "model_score")).alias("_row")
    latest = alerts.groupBy("transaction_id").agg(delivered).select("transaction_id", "_row.*")
    sums = {"_exact": exact_part(F.col("amount")), "_far": far_part(F.col("amount")), "_fars": is_far(F.col("amount"))}
    # Without an account, the transaction itself stands for one.
    alone = F.when(F.col("user_id").isNull(), F.col("transaction_id"))
    account = ["user_id", "_alone"]
    stretches = (
        latest.withColumns({"_alone": F.coalesce(alone, F.lit("")), "_stretch": bucket_of(epoch_micros("event_time"), gap)})
        .groupBy(*account, "_stretch", "device_id")
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count("*").alias("_n"),
             *[F.sum(c).alias(n) for n, c in sums.items()], F.max("model_score").alias("_score"))
    )
    in_order = Window.partitionBy(*account).orderBy("_stretch")
    apart = epoch_micros("_first") - epoch_micros(F.lag("_last").over(in_order)) >= gap
    ordered = stretches.groupBy(*account, "_stretch").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")).withColumn("_opens", F.when(apart, 1).otherwise(0))
    numbered = ordered.select(F.col("user_id").alias("_user"), F.col("_alone").alias("_own"), F.col("_stretch").alias("_at"), F.sum("_opens").over(in_order).alias("_case"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("_alone") == F.col("_own")) & F.col("_stretch").eqNullSafe(F.col("_at"))
    totals = lambda rows, *keys: rows.groupBy(*account, "_case", *keys).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"), *[F.sum(n).alias(n) for n in sums],
        F.max("_score").alias("_score"), *([] if keys else [F.count("device_id").alias("_devices")]))
    cases = totals(totals(stretches.join(numbered, same), "device_id"))
    return cases.select(
        "user_id", F.col("_first").alias("first_event_time"), F.col("_last").alias("last_event_time"), F.col("_n").alias("alerts"), F.col("_devices").alias("devices"),
        joined_mean(F.col("_exact"), F.col("_far"), F.col("_fars"), F.lit(1)).alias("amount_total"), F.col("_score").alias("max_model_score"))
