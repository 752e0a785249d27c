"""End-to-end jobs that write their results: profile reports and alert exports.

Output goes to a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) unless a folder is given. Each job persists
its input once, since several analyses read it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.config import ALERT_THRESHOLD
from velora.operators import cleaning, features, metrics, profiling, quality, scores
from velora.plans import csv_feed
from velora.plans.features import AS_OF, profile_input
from velora.plans.quality import RANGE_FEATURES
from velora.session import new_output_dir
from velora.sources.sinks import read_alerts, write_alerts, write_report
from velora.sources.tables import read_table

BOX_REPORT_FEATURES = ["amount", "typing_speed", "nav_speed", "geo_distance_km", "amount_over_user_avg"]
HISTOGRAM_REPORT_FEATURES = ["velocity_1h", "velocity_24h", "unique_devices_30d"]
_REPORT_SCHEMA = "report string, rows bigint"


def profile_reports(view: DataFrame, shared: list[DataFrame] | None = None) -> dict[str, DataFrame]:
    """The report tables of the exploratory profile, skipping absent columns.

    Results that several reports slice (the box-plot statistics) are
    persisted and appended to ``shared`` for the caller to release.
    """
    cols = set(view.columns)
    reports: dict[str, DataFrame] = {
        "missing_values": profiling.null_counts(view),
        "fraud_distribution": profiling.class_balance(view),
        "transactions_by_hour": profiling.hourly_volume(view),
        "amount_distribution": profiling.log_histogram(view, "amount", 50),
    }
    for feature in HISTOGRAM_REPORT_FEATURES:
        if feature in cols:
            reports[f"{feature}_distribution"] = profiling.histogram(view, [feature], 30)
    box_features = [f for f in BOX_REPORT_FEATURES if f in cols]
    if box_features:
        stats = profiling.box_stats(view, box_features).persist()
        if shared is not None:
            shared.append(stats)
        for feature in box_features:
            reports[f"{feature}_by_fraud"] = stats.filter(F.col("feature") == feature)
    numeric = profiling.numeric_columns(view, exclude=("user_id", "device_id"))
    timed = profiling.with_time_features(view)
    corr_cols = numeric + [c for c in ("hour", "dayofweek", "is_weekend") if c not in numeric]
    reports["feature_correlation_heatmap"] = profiling.correlation_matrix(timed, corr_cols)
    reports["data_summary"] = profiling.dataset_summary(view)
    return reports


def write_profile(view: DataFrame, out_dir: str) -> DataFrame:
    """Write each report as its own Parquet table, the summary last.

    Returns one row per report with the row count read back from disk.
    """
    spark = view.sparkSession
    view = view.persist()
    shared: list[DataFrame] = []
    try:
        reports = profile_reports(view, shared)
        order = [name for name in reports if name != "data_summary"] + ["data_summary"]
        written = []
        for name in order:
            path = write_report(reports[name], out_dir.rstrip("/") + "/" + name)
            written.append((name, spark.read.parquet(path).count()))
    finally:
        for df in shared:
            df.unpersist()
        view.unpersist()
    return spark.createDataFrame(written, _REPORT_SCHEMA)


def profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploratory profile of the payments feed, each report saved as a table."""
    return write_profile(profile_input(spark, data_dir), out_dir or new_output_dir(spark, "profile"))


def profile_csv_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploratory profile of the CSV feed, with its upstream feature columns."""
    return write_profile(csv_feed.profile_csv_view(spark, data_dir), out_dir or new_output_dir(spark, "profile-csv"))


def _print_table(title: str, df: DataFrame) -> None:
    print(f"-- {title}")
    for row in df.collect():
        print("   " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def run_alerting(
    scored: DataFrame,
    out_dir: str,
    threshold: float = ALERT_THRESHOLD,
    report: Callable[[str, DataFrame], None] = _print_table,
    labelled: bool = True,
) -> DataFrame:
    """Flag, check, evaluate and export a scored feature table.

    The scored table is persisted once for every summary. Without labels
    (``labelled`` false: cleaning has filled the column) every figure that
    needs one is left out. Returns the exported CSV read back
    with the alert table's types.
    """
    flagged = scores.flag_alerts(scored, threshold).persist()
    try:
        summary = quality.quality_summary(flagged)
        report("quality", summary if labelled else summary.drop("fraud_rate"))
        report("ranges", quality.feature_ranges(flagged, [c for c in RANGE_FEATURES if c in flagged.columns]))
        if labelled:
            report("evaluation", metrics.evaluation_report(flagged, threshold, 0.01))
        top = (flagged.filter("selected_flag = 1").orderBy(F.desc("model_score"), "transaction_id", "received_at")
               .limit(5).select("transaction_id", "user_id", "amount", "merchant_category", "model_score",
                                "fraud_risk_score_weighted"))
        report("top alerts", top)
        alerts = flagged.filter(F.col("selected_flag") == 1)
        schema = T.StructType(alerts.schema.fields)
        write_alerts(alerts, out_dir)
    finally:
        flagged.unpersist()
    return read_alerts(scored.sparkSession, out_dir, schema)


def export_alerts(payments: DataFrame, score_log: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The scoring job on a payments feed and its logged serving scores, ending in the alert CSV.

    A feed without ``is_fraud`` is scored and exported all the same; no metric is reported for it.
    """
    feats = features.build_features(cleaning.clean_payments(payments, as_of=AS_OF))
    scored = scores.scored_features(feats, score_log)
    return run_alerting(scored, out_dir or new_output_dir(payments.sparkSession, "alerts"), labelled="is_fraud" in payments.columns)


def export_alerts_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alerting job over a data folder."""
    return export_alerts(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "model_scores"), out_dir)


__all__ = ["AS_OF", "export_alerts", "export_alerts_csv", "profile_csv_feed", "profile_report", "profile_reports",
           "run_alerting", "write_profile"]
