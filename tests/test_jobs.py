"""Whole jobs over the small tables: error bounds of approximate ones, written reports, and the trained model."""

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same, to_pandas
from velora.config import ALERT_THRESHOLD
from velora.operators import metrics
from velora.plans import alerts, csv_feed, features, jobs, model_jobs, profiling, quality


def test_binned_curve_areas_are_near_the_exact_ones(spark, sf001):
    got, exact = alerts.approx_roc_auc(spark, sf001).first(), metrics.curve_areas(alerts.scored_payments(spark, sf001)).first()
    assert abs(got["roc_auc"] - exact["roc_auc"]) <= 0.005 and abs(got["pr_auc"] - exact["pr_auc"]) <= 0.005
    assert (got["positives"], got["positives"] + got["negatives"]) == (exact["positives"], exact["rows"])


def test_approximate_threshold_admits_about_one_percent(spark, sf001):
    got = alerts.approx_top_fraction_threshold(spark, sf001).first()
    rows = [(r["model_score"], r["is_fraud"]) for r in alerts.scored_payments(spark, sf001).collect()]
    k, s = len(rows) // 100, got["top_k_threshold"]
    admitted = [fraud for score, fraud in rows if score >= s]
    assert got["k"] == k and sum(score > s for score, _ in rows) <= 1.01 * k and len(admitted) >= 0.99 * k
    assert got["precision_above"] == pytest.approx(sum(admitted) / len(admitted))


def test_approximate_summaries_are_near_the_exact_ones(spark, sf001):
    assert_same(to_pandas(features.approx_unique_devices_30d(spark, sf001)), to_pandas(features.unique_devices_30d(spark, sf001)))
    got, exact = quality.approx_quality_summary(spark, sf001).first().asDict(), quality.quality_summary(spark, sf001).first().asDict()
    for name, value in exact.items():
        assert got[name] == (pytest.approx(value, rel=0.03) if name.startswith("distinct") or "unique" in name else value), name

    view = features.profile_input(spark, sf001)
    exact = {r["column_name"]: r for r in profiling.describe_numeric(spark, sf001).collect()}
    for r in profiling.approx_describe(spark, sf001).collect():
        name = r["column_name"]
        assert all(r[c] == pytest.approx(exact[name][c]) for c in ("count", "mean", "std", "min", "max"))
        values = sorted(v for (v,) in view.select(F.col(name).cast("double")).collect() if v is not None and v == v)
        for column, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            below, upto = sum(v < r[column] for v in values), sum(v <= r[column] for v in values)
            assert below <= (q + 0.01) * len(values) and upto >= (q - 0.01) * len(values)


def test_header_report_suggests_the_misspelt_column(spark, sf0001):
    assert [tuple(r) for r in csv_feed.required_column_report(spark, sf0001).collect()] == [("typing_speed", "typing_sped", "0")]


def test_profiles_write_each_report(spark, sf0001, scratch_dir):
    written = {r["report"]: r["rows"] for r in jobs.profile_report(spark, sf0001, scratch_dir).collect()}
    expected = {
        "missing_values": profiling.null_counts, "fraud_distribution": profiling.class_balance, "transactions_by_hour": profiling.hourly_volume,
        "amount_distribution": profiling.amount_log_histogram, "feature_correlation_heatmap": profiling.correlation_matrix, "data_summary": profiling.dataset_summary,
    }
    boxes = [f"{c}_by_fraud" for c in ("amount", "typing_speed", "nav_speed", "geo_distance_km")]
    assert sorted(written) == sorted([*expected, *boxes])
    for report, job in expected.items():
        table = spark.read.parquet(os.path.join(scratch_dir, report))
        assert table.count() == written[report]
        assert_same(to_pandas(table), to_pandas(job(spark, sf0001)))
    stats = profiling.box_stats_by_class(spark, sf0001)
    assert_same(to_pandas(spark.read.parquet(*[os.path.join(scratch_dir, b) for b in boxes])), to_pandas(stats))

    other = {r["report"] for r in jobs.profile_csv_feed(spark, sf0001).collect()}
    upstream = {"velocity_1h_distribution", "velocity_24h_distribution", "unique_devices_30d_distribution", "amount_over_user_avg_by_fraud"}
    assert other == (set(written) | upstream) - {"typing_speed_by_fraud"}


def test_calibration_adds_up_to_the_score_distribution(spark, sf001):
    months = quality.rule_score_calibration_by_month(spark, sf001)
    assert all(r["fraud_rate"] == pytest.approx(r["frauds"] / r["rows"]) for r in months.collect())
    totals = {r["risk_score"]: (r["n"], r["f"]) for r in months.groupBy("risk_score").agg(F.sum("rows").alias("n"), F.sum("frauds").alias("f")).collect()}
    scored = features.build_features(spark, sf001).groupBy("fraud_risk_score_weighted").agg(F.count("*"), F.sum("is_fraud"))
    assert totals == {r[0]: (r[1], r[2]) for r in scored.collect()}


def test_trained_model_ranks_later_payments_and_raises_alerts(spark, sf001, scratch_dir, capsys):
    scored = model_jobs.train_fraud_model(spark, sf001, scratch_dir).persist()
    built = features.build_features(spark, sf001)
    assert scored.count() == built.where("event_time >= timestamp_ntz '2026-05-01 00:00:00'").count()
    assert metrics.roc_auc(scored).first()["roc_auc"] >= 0.70

    path = os.path.join(scratch_dir, "fraud_model")
    everything = model_jobs.score_with_model(spark, sf001, path).persist()
    assert everything.count() == built.count()
    # Copies of a payment have one score.
    key = ["transaction_id", "received_at"]
    both = scored.dropDuplicates(key).join(everything.dropDuplicates(key).withColumnRenamed("model_score", "again"), key)
    assert both.count() == scored.dropDuplicates(key).count() and both.where("abs(model_score - again) > 1e-12").count() == 0

    raised = model_jobs.score_and_alert(spark, sf001, path, os.path.join(scratch_dir, "alerts"))
    assert raised.columns == [*built.columns, "model_score", "selected_flag"]
    assert raised.count() == everything.where(F.col("model_score") >= ALERT_THRESHOLD).count()
    assert "roc_auc=" in capsys.readouterr().out
