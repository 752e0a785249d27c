"""Alerts kept current as payments and serving scores stream in.

Payments and scores arrive on separate feeds, in any order, and a
transaction may be re-scored days later. Both feeds are read as one
stream, so a single ``foreachBatch`` writer owns the state:

* payments go through ``FeatureStream``, which emits final feature rows;
* scores fold into the latest score per transaction (latest call wins);
* the alert table, keyed by (transaction_id, received_at), is rebuilt for
  the transactions touched by the batch (new feature rows or new scores):
  an alert is added, kept or withdrawn according to the latest score.

Each batch writes new folders and commits with a marker, as the feature
stream does, so restarts neither repeat nor lose work.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.config import ALERT_THRESHOLD, SERVING_MODEL
from velora.operators import scores
from velora.streaming.features_stream import DEFAULT_LATENESS, FeatureStream
from velora.streaming.feeds import exists, join, read_markers, read_text, write_marker

_KIND = "_kind"
_CALL = ["score_id", "transaction_id", "model_version", "model_score", "scored_at"]


def combine(payments: DataFrame, score_log: DataFrame) -> DataFrame:
    """One stream of both feeds: a kind tag and one struct per feed."""
    p_type = T.StructType(payments.schema.fields)
    s_type = T.StructType(score_log.schema.fields)
    p_struct = F.struct(*[F.col(f"`{c}`") for c in payments.columns])
    s_struct = F.struct(*[F.col(f"`{c}`") for c in score_log.columns])
    left = payments.select(F.lit("payment").alias(_KIND), p_struct.alias("p"), F.lit(None).cast(s_type).alias("s"))
    right = score_log.select(F.lit("score").alias(_KIND), F.lit(None).cast(p_type).alias("p"), s_struct.alias("s"))
    return left.unionByName(right)


class AlertStream:
    """``foreachBatch`` handler maintaining the alert table of two feeds."""

    def __init__(self, spark: SparkSession, state_dir: str, as_of: str,
                 lateness: dt.timedelta = DEFAULT_LATENESS, threshold: float = ALERT_THRESHOLD,
                 model_version: str = SERVING_MODEL):
        self.spark = spark
        self.state_dir = state_dir
        self.features = FeatureStream(spark, join(state_dir, "features"), as_of, lateness)
        self.threshold = threshold
        self.model_version = model_version
        self.progress = join(state_dir, "progress")

    def _fresh(self, kind: str, batch_id: int) -> str:
        return join(self.state_dir, kind, f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        payments = batch.filter(F.col(_KIND) == "payment").select("p.*")
        score_log = batch.filter(F.col(_KIND) == "score").select("s.*")
        self.process(payments, score_log, batch_id, final=False)

    def flush(self) -> None:
        """Emit the remaining feature rows and their alerts once both feeds have ended."""
        markers = read_markers(self.spark, self.progress)
        if not markers or exists(self.spark, self._rest(max(markers))):
            return
        last = markers[max(markers)]
        payments = self.spark.createDataFrame([], self.spark.read.parquet(last["payment_schema"]).schema)
        score_log = self.spark.read.parquet(last["latest"]).limit(0)
        self.process(payments, score_log, max(markers) + 1, final=True)

    def _rest(self, batch_id: int) -> str:
        """The marker of the alerts that include the rows left after a batch."""
        return join(self.state_dir, "rest", f"{batch_id}.json")

    def process(self, payments: DataFrame, score_log: DataFrame, batch_id: int, final: bool) -> None:
        markers = read_markers(self.spark, self.progress)
        if batch_id in markers:
            return
        prev = markers[max(k for k in markers if k < batch_id)] if any(k < batch_id for k in markers) else None

        if final:
            self.features.flush()
            emitted = self.features.rest()["emitted"]
        else:
            self.features.process(payments, batch_id, final)
            emitted = read_markers(self.spark, self.features.progress)[batch_id]["emitted"]
        emitted_new = self.spark.read.parquet(emitted)
        emitted_all = self.features.result()

        # Latest serving score per transaction, folding in this batch's calls.
        calls = score_log.filter(F.col("model_version") == self.model_version).select(*_CALL)
        folded = calls if prev is None else self.spark.read.parquet(prev["latest"]).select(*_CALL).unionByName(calls)
        latest_path = self._fresh("latest", batch_id)
        scores.latest_model_scores(folded).write.parquet(latest_path)
        latest = self.spark.read.parquet(latest_path).select("transaction_id", "model_score")

        touched = emitted_new.select("transaction_id").unionByName(calls.select("transaction_id")).distinct()
        fresh_alerts = scores.alert_rows(
            emitted_all.join(touched, "transaction_id", "left_semi").join(latest, "transaction_id"),
            self.threshold)
        alerts_path = self._fresh("alerts", batch_id)
        if prev is None:
            fresh_alerts.write.parquet(alerts_path)
        else:
            kept = self.spark.read.parquet(prev["alerts"]).join(touched, "transaction_id", "left_anti")
            kept.unionByName(fresh_alerts).write.parquet(alerts_path)

        schema_path = self._fresh("payment-schema", batch_id)
        payments.limit(0).write.parquet(schema_path)
        marker = self._rest(batch_id - 1) if final else join(self.progress, f"{batch_id}.json")
        write_marker(self.spark, marker, {"latest": latest_path, "alerts": alerts_path, "payment_schema": schema_path})

    def result(self) -> DataFrame:
        """The alert table, with the rows that ``flush`` added if it ran since the latest batch."""
        markers = read_markers(self.spark, self.progress)
        rest = self._rest(max(markers))
        latest = json.loads(read_text(self.spark, rest)) if exists(self.spark, rest) else markers[max(markers)]
        return self.spark.read.parquet(latest["alerts"])


def run_alert_stream(payments: DataFrame, score_log: DataFrame, state_dir: str, as_of: str,
                     lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Consume both feeds, flush, and return the alert table."""
    handler = AlertStream(payments.sparkSession, state_dir, as_of, lateness)
    query = (
        combine(payments, score_log).writeStream.foreachBatch(handler)
        .option("checkpointLocation", join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    handler.flush()
    return handler.result()
