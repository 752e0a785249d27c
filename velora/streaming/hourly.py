"""Payments, frauds and spend per event-time hour, kept current as rows stream in.

No watermark is set: a row may arrive days late and still updates its
hour. The state holds one row per hour of event time, so it grows with
the time span covered, not with the number of payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.functions.parsing import exact_part, far_part, is_far, joined_mean
from velora.streaming.feeds import exists, join, list_names


def hourly_volume(stream: DataFrame) -> DataFrame:
    """The hourly aggregate of a payments stream (cleaned amounts, exact decimal sums)."""
    amount = F.when(F.col("amount").isNull() | F.isnan("amount"), F.lit(0.0)).otherwise(F.col("amount"))
    return (
        stream.filter(F.col("event_time").isNotNull())
        .groupBy(F.window(F.col("event_time"), "1 hour").alias("w"))
        .agg(
            F.count("*").cast("long").alias("transactions"),
            F.count_if(F.col("is_fraud") == 1).cast("long").alias("frauds"),
            F.sum(exact_part(amount)).alias("exact"), F.sum(far_part(amount)).alias("far"), F.sum(is_far(amount)).alias("far_rows"),
        )
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "transactions", "frauds",
                joined_mean(F.col("exact"), F.col("far"), F.col("far_rows"), F.lit(1)).alias("amount_total"))
    )


def run_hourly_volume(stream: DataFrame, state_dir: str) -> DataFrame:
    """Run the hourly aggregate until the available input is consumed.

    Each batch writes the complete hourly table as a new version folder
    (a replayed batch rewrites only its own unfinished folder); the
    checkpoint lets a restarted run resume where it stopped.
    """
    spark = stream.sparkSession
    tables = join(state_dir, "tables")

    def write_version(batch: DataFrame, batch_id: int) -> None:
        folder = join(tables, f"v={batch_id:012d}")
        if not exists(spark, join(folder, "_SUCCESS")):
            batch.write.mode("overwrite").parquet(folder)

    query = (
        hourly_volume(stream).writeStream.outputMode("complete")
        .foreachBatch(write_version)
        .option("checkpointLocation", join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest_version(spark, tables)


def read_latest_version(spark: SparkSession, tables: str) -> DataFrame:
    """The newest completely written version folder of a table."""
    done = [n for n in list_names(spark, tables) if n.startswith("v=") and exists(spark, join(tables, n, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete version in {tables}")
    return spark.read.parquet(join(tables, done[-1]))
