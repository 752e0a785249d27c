"""The alert table kept by one stream run per calendar month, with a log of what each run changed.

New months of both feeds are first laid out in a folder per month, so that a run's
stream holds that month's arrivals and nothing else. A run

1. streams them into its own folder, a part per micro-batch, which a repeated
   batch overwrites;
2. folds the new scores into the current score of each transaction;
3. decides anew on the transactions that a new payment or score touches, and
   carries all other alerts over;
4. commits a marker with its tables and counts.

A run that stops early is done again from its stream's checkpoint, and a
committed one is never repeated. A later call goes on after the last committed month.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.config import ALERT_THRESHOLD, SERVING_MODEL
from velora.operators import scores
from velora.streaming.alerts_stream import combine
from velora.streaming.feeds import join, make_folder, read_markers, write_marker

_MONTH = "_month"
_PAYMENT = "transaction_id string, received_at timestamp_ntz, event_time timestamp_ntz, user_id bigint, amount double"
_CALL = "score_id bigint, transaction_id string, model_version string, model_score double, scored_at timestamp_ntz"
_LOG = "run_month string, payments_read bigint, scores_read bigint, alerts_added bigint, alerts_withdrawn bigint, alerts_open bigint"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class MonthlyAlerts:
    """An alert table and its state folder."""

    def __init__(self, spark: SparkSession, state_dir: str, threshold: float = ALERT_THRESHOLD, model_version: str = SERVING_MODEL):
        self.spark, self.state_dir = spark, state_dir
        self.threshold, self.model_version = threshold, model_version
        self.layouts, self.progress = join(state_dir, "layouts"), join(state_dir, "progress")

    def _fresh(self, kind: str) -> str:
        return join(self.state_dir, kind, uuid.uuid4().hex)

    def arrive(self, payments: DataFrame, score_log: DataFrame) -> None:
        """Lay out the months of both feeds that are not known yet. A month must be complete when it is first added."""
        known = {m for layout in read_markers(self.spark, self.layouts).values() for m in layout["months"]}
        feeds = []
        for feed, schema, time in ((payments, _PAYMENT, "received_at"), (score_log, _CALL, "scored_at")):
            typed = feed.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")])
            feeds.append(typed.withColumn(_MONTH, F.date_format(time, "yyyyMM").cast("int")).filter(F.col(_MONTH).isNotNull()))
        months = feeds[0].select(_MONTH).union(feeds[1].select(_MONTH)).distinct().collect()
        new = sorted(r[0] for r in months if r[0] not in known)
        if new:
            paths = [self._fresh("arrivals"), self._fresh("arrivals")]
            for feed, path in zip(feeds, paths):
                feed.filter(F.col(_MONTH).isin(new)).write.partitionBy(_MONTH).parquet(path)
            write_marker(self.spark, join(self.layouts, f"{new[0]}.json"), {"months": new, "paths": paths})

    def run(self, upto: int | None = None) -> None:
        """One stream run for each month that has none yet, up to and including ``upto`` (such as 202603)."""
        done = read_markers(self.spark, self.progress)
        for layout in read_markers(self.spark, self.layouts).values():
            for month in layout["months"]:
                if month not in done and (upto is None or month <= upto):
                    self._stream(month, layout["paths"])
                    done[month] = self._fold(month, [done[m] for m in sorted(done) if m < month])
                    write_marker(self.spark, join(self.progress, f"{month}.json"), done[month])

    def _read(self, month: int, kind: str) -> str:
        return join(self.state_dir, "read", str(month), kind)

    def _stream(self, month: int, paths: list[str]) -> None:
        """Take in the month's arrivals."""
        streams = []
        for path, schema in zip(paths, (_PAYMENT, _CALL)):
            folder = join(path, f"{_MONTH}={month}")
            make_folder(self.spark, folder)  # a feed may be silent for a month
            streams.append(self.spark.readStream.schema(schema).parquet(folder))

        def keep(batch: DataFrame, batch_id: int) -> None:
            for kind, column in (("payment", "p"), ("score", "s")):
                part = batch.filter(F.col("_kind") == kind).select(f"{column}.*")
                part.write.mode("overwrite").parquet(join(self._read(month, kind), f"batch={batch_id}"))

        query = combine(*streams).writeStream.foreachBatch(keep).trigger(availableNow=True)
        query.option("checkpointLocation", join(self.state_dir, "checkpoints", str(month))).start().awaitTermination()

    def _fold(self, month: int, before: list[dict]) -> dict:
        """The month's tables and counts, from what it read and the state before it."""
        read = lambda path, schema: self.spark.read.schema(schema).parquet(path).select(*_columns(schema))
        payments, calls = read(self._read(month, "payment"), _PAYMENT), read(self._read(month, "score"), _CALL)
        serving = calls.filter(F.col("model_version") == self.model_version)
        last = before[-1] if before else None
        latest_path, alerts_path = self._fresh("latest"), self._fresh("alerts")
        folded = serving if last is None else serving.unionByName(read(last["latest"], _CALL))
        scores.latest_model_scores(folded).write.parquet(latest_path)
        latest = self.spark.read.parquet(latest_path).select("transaction_id", "model_score")

        touched = payments.select("transaction_id").union(serving.select("transaction_id")).distinct()
        arrived = reduce(DataFrame.unionByName, [read(b["payments"], _PAYMENT) for b in before], payments)
        decided = scores.alert_rows(arrived.join(touched, "transaction_id", "left_semi").join(latest, "transaction_id"), self.threshold)
        old = decided.limit(0) if last is None else self.spark.read.parquet(last["alerts"])
        old.join(touched, "transaction_id", "left_anti").unionByName(decided).write.parquet(alerts_path)

        # A transaction's copies all have its score: they are alerts together or not at all.
        alerts = self.spark.read.parquet(alerts_path)
        rows = old.select("transaction_id", F.lit(-1).alias("_n")).union(alerts.select("transaction_id", F.lit(1)))
        change = rows.groupBy("transaction_id").agg(F.sum("_n").alias("_n")).agg(
            F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("added"), F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("withdrawn")).first()
        counts = [payments.count(), calls.count(), change["added"], change["withdrawn"], alerts.count()]
        return {"payments": self._read(month, "payment"), "latest": latest_path, "alerts": alerts_path, "counts": counts}

    def log(self) -> DataFrame:
        """A row per committed run: what it read, and the alerts it added, withdrew and left open."""
        done = read_markers(self.spark, self.progress)
        return self.spark.createDataFrame([(f"{m // 100}-{m % 100:02d}", *done[m]["counts"]) for m in sorted(done)], _LOG)

    def alerts(self) -> DataFrame:
        """The alert table after the last committed run."""
        done = read_markers(self.spark, self.progress)
        return self.spark.read.parquet(done[max(done)]["alerts"])


def run_by_month(payments: DataFrame, score_log: DataFrame, state_dir: str) -> DataFrame:
    """Bring the alert table up to date, month by month, and return the log of all runs."""
    table = MonthlyAlerts(payments.sparkSession, state_dir)
    table.arrive(payments, score_log)
    table.run()
    return table.log()
