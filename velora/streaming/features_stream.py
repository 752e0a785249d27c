"""The feature table, computed continuously as payments arrive.

A payment's features depend on every earlier payment of its user, and
rows arrive up to ``lateness`` after they happen. Each micro-batch

1. appends the arriving rows, cleaned, to a state table (one folder per
   batch, sorted by event time);
2. moves the cutoff to ``latest received_at - lateness``: every row with
   an event time at or before it has arrived;
3. emits the rows with event times between the previous and the new
   cutoff, with features computed over them and the 30 days before, and
   lifetime positions offset by the user's count of rows already emitted.

Emitted rows are final and never change; rows that arrive later than the
lateness bound are emitted on arrival with the history available then.
A batch commits by writing a small marker after its data; a replayed
batch finds the marker and does nothing, so restarts neither repeat nor
lose rows. ``flush`` adds everything left once the available input has
ended; a later run on the same state folder continues with new input.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.config import DAY
from velora.operators import cleaning, features
from velora.streaming.feeds import exists, join, read_markers, read_text, write_marker

_COUNTS_SCHEMA = "user_id bigint, _done bigint"
_BATCH = "_batch"
DEFAULT_LATENESS = dt.timedelta(days=10)


def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class FeatureStream:
    """``foreachBatch`` handler that maintains the final feature rows of a payments stream."""

    def __init__(self, spark: SparkSession, state_dir: str, as_of: str,
                 lateness: dt.timedelta = DEFAULT_LATENESS,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.state_dir = state_dir
        self.as_of = as_of
        self.lateness = lateness
        self.transform = transform or (lambda df: df)
        self.progress = join(state_dir, "progress")

    def _fresh(self, kind: str, batch_id: int) -> str:
        return join(self.state_dir, kind, f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id, final=False)

    def flush(self) -> None:
        """Compute every remaining row from the history so far; call once the available input has ended.

        These rows are kept apart from the batches. Later input continues from
        the last batch, and its result takes their place.
        """
        markers = read_markers(self.spark, self.progress)
        if not markers or exists(self.spark, self._rest(max(markers))):
            return
        schema = T.StructType.fromJson(json.loads(markers[max(markers)]["input_schema"]))
        self.process(self.spark.createDataFrame([], schema), max(markers) + 1, final=True)

    def _rest(self, batch_id: int) -> str:
        """The marker of the rows that remained after a batch."""
        return join(self.state_dir, "rest", f"{batch_id}.json")

    def rest(self) -> dict | None:
        """What ``flush`` computed after the latest batch, if it ran since."""
        latest = max(read_markers(self.spark, self.progress), default=None)
        if latest is None or not exists(self.spark, self._rest(latest)):
            return None
        return json.loads(read_text(self.spark, self._rest(latest)))

    def process(self, batch: DataFrame, batch_id: int, final: bool) -> None:
        markers = read_markers(self.spark, self.progress)
        if batch_id in markers:
            return  # committed before a restart
        earlier = [markers[k] for k in sorted(markers) if k < batch_id]
        prev = earlier[-1] if earlier else None
        prev_cutoff = dt.datetime.fromisoformat(prev["cutoff"]) if prev and prev["cutoff"] else None

        cleaned = cleaning.clean_payments(batch, as_of=self.as_of).withColumn(_BATCH, F.lit(batch_id))
        schema = cleaned.schema
        arrived_path = self._fresh("arrived", batch_id)
        # Sorted by event time, so Parquet statistics let later batches skip old row groups.
        cleaned.sortWithinPartitions("event_time").write.parquet(arrived_path)
        stats = self.spark.read.schema(schema).parquet(arrived_path).agg(
            F.max("received_at").alias("recv"), F.min("event_time").alias("first")).first()

        max_recv = max([v for v in (stats["recv"], prev and prev["max_received"] and
                                    dt.datetime.fromisoformat(prev["max_received"])) if v], default=None)
        cutoff = None if final else (max_recv - self.lateness if max_recv else prev_cutoff)
        if cutoff is not None and prev_cutoff is not None and cutoff < prev_cutoff:
            cutoff = prev_cutoff

        paths = [m["arrived"] for m in earlier] + [arrived_path]
        arrived = self.spark.read.schema(schema).parquet(*paths)
        emitted_path = self._fresh("emitted", batch_id)
        counts_path = self._fresh("counts", batch_id)
        self._emit(arrived, batch_id, prev, prev_cutoff, cutoff, stats["first"], emitted_path, counts_path)
        marker = self._rest(batch_id - 1) if final else join(self.progress, f"{batch_id}.json")
        write_marker(self.spark, marker, {
            "arrived": arrived_path, "emitted": emitted_path, "counts": counts_path,
            "cutoff": cutoff.isoformat(sep=" ") if cutoff else None,
            "max_received": max_recv.isoformat(sep=" ") if max_recv else None,
            "input_schema": batch.schema.json(),
            "output_schema": self.output_schema.json(),
        })

    def _emit(self, arrived: DataFrame, batch_id: int, prev: dict | None, prev_cutoff: dt.datetime | None,
              cutoff: dt.datetime | None, first_new: dt.datetime | None, emitted_path: str, counts_path: str) -> None:
        t = F.col("event_time")
        upper = t <= _ts(cutoff) if cutoff else F.lit(True)
        new_row = F.col(_BATCH) == batch_id
        if prev_cutoff is None:
            in_slice, lower_bound, before_prev = upper, None, F.lit(False)
        else:
            in_slice = ((t > _ts(prev_cutoff)) & upper) | (new_row & (t <= _ts(prev_cutoff)))
            start = min(prev_cutoff, first_new) if first_new else prev_cutoff
            lower_bound = start - dt.timedelta(microseconds=30 * DAY)
            before_prev = (t <= _ts(prev_cutoff)) & (F.col(_BATCH) < batch_id)
        context = arrived.filter(upper & (t >= _ts(lower_bound) if lower_bound else upper))
        feats = features.build_features(context)

        # Lifetime positions: rows before the context = emitted rows - emitted rows inside it.
        inside = feats.filter(before_prev & F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count("*").alias("_inside"))
        if prev is not None:
            done = self.spark.read.schema(_COUNTS_SCHEMA).parquet(prev["counts"])
        else:
            done = self.spark.createDataFrame([], _COUNTS_SCHEMA)
        out = (
            feats.filter(in_slice)
            .join(inside, "user_id", "left").join(done, "user_id", "left")
            .withColumn("_shift", F.coalesce(F.col("_done"), F.lit(0)) - F.coalesce(F.col("_inside"), F.lit(0)))
            .withColumns({
                "tx_count_1d": F.col("tx_count_1d") + F.col("_shift"),
                "tx_count_7d": F.col("tx_count_7d") + F.col("_shift"),
            })
        )
        columns = [c for c in feats.columns if c != _BATCH]
        final_rows = out.select(*[F.col(f"`{c}`") for c in columns]).persist()
        try:
            emitted = self.transform(final_rows)
            self.output_schema = emitted.schema
            emitted.write.parquet(emitted_path)
            new_counts = final_rows.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
                F.count("*").alias("_done"))
            done.unionByName(new_counts).groupBy("user_id").agg(F.sum("_done").alias("_done")).write.parquet(counts_path)
        finally:
            final_rows.unpersist()

    def result(self) -> DataFrame:
        """Every emitted row so far."""
        markers = read_markers(self.spark, self.progress)
        rest = self.rest()
        paths = [markers[k]["emitted"] for k in sorted(markers)] + ([rest["emitted"]] if rest else [])
        schema = T.StructType.fromJson(json.loads(markers[max(markers)]["output_schema"]))
        return self.spark.read.schema(schema).parquet(*paths)


def run_feature_stream(stream: DataFrame, state_dir: str, as_of: str,
                       lateness: dt.timedelta = DEFAULT_LATENESS,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       finish: bool = True) -> DataFrame:
    """Consume the available input and return the emitted rows.

    With ``finish`` the rows whose history may still change are included, as
    known so far. Either way a later run on the same state folder resumes
    where this one stopped, and returns what one run over all input would.
    """
    handler = FeatureStream(stream.sparkSession, state_dir, as_of, lateness, transform)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if finish:
        handler.flush()
    return handler.result()
