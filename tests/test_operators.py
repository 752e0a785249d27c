"""Hand-computed cases for the operators, on small rows built here.

The rows are invented for these tests; they are not real payments.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from velora.operators import cleaning, features, metrics, quality, scores
from velora.functions.similarity import closest_name
from velora.sources.tables import scan_feed

T0 = dt.datetime(2024, 1, 1)

PAYMENT_SCHEMA = (
    "transaction_id string, event_time timestamp_ntz, user_id bigint, device_id string, amount double, "
    "merchant_category string, channel string, payment_method string, country string, typing_speed double, "
    "nav_speed double, geo_distance_km double, is_fraud int, received_at timestamp_ntz"
)


def payments(spark, rows):
    full = [(tid, t, u, d, a, "food", "web", "card", "US", 3.0, 0.4, 10.0, 0, t) for tid, t, u, d, a in rows]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


@pytest.fixture(scope="module")
def window_rows(spark):
    rows = [
        ("t1", dt.datetime(2024, 1, 1, 0, 0), 1, "A", 10.0),
        ("t2", dt.datetime(2024, 1, 1, 1, 0), 1, "A", 20.0),
        ("t3", dt.datetime(2024, 1, 2, 0, 0), 1, "B", 30.0),
        ("t4", dt.datetime(2024, 2, 1, 0, 0), 1, "C", 40.0),
        ("t5", dt.datetime(2024, 1, 6, 12, 0), 2, None, 10.0),
        ("t6", dt.datetime(2024, 1, 6, 12, 0), 2, "D", 30.0),
        ("t7", dt.datetime(2024, 1, 7, 0, 0), None, "E", 5.0),
        ("t8", dt.datetime(2024, 1, 1, 0, 0, 0, 1), 3, "F", 1.0),
        ("t9", dt.datetime(2024, 1, 1, 1, 0), 3, "F", 3.0),
    ]
    out = features.build_features(payments(spark, rows), bucket_micros=3_600_000_000)
    return {r["transaction_id"]: r for r in out.collect()}


EXPECTED_WINDOWS = {
    # id: running count, avg 30d, devices 30d, velocity 1h, velocity 24h
    "t1": (1, 10, 1, 1, 1),
    "t2": (2, 15, 1, 1, 2),
    "t3": (3, 20, 2, 1, 2),
    "t4": (4, 40, 2, 1, 1),
    "t5": (None, 20, 1, 2, 2),
    "t6": (None, 20, 1, 2, 2),
    "t7": (None, 0, 0, 0, 0),
    "t8": (1, 1, 1, 1, 1),
    "t9": (2, 2, 1, 2, 2),
}


@pytest.mark.parametrize("tid", sorted(EXPECTED_WINDOWS))
def test_window_edges(window_rows, tid):
    count, avg, devices, v1, v24 = EXPECTED_WINDOWS[tid]
    row = window_rows[tid]
    if tid in ("t5", "t6"):
        assert {window_rows["t5"]["tx_count_1d"], window_rows["t6"]["tx_count_1d"]} == {1, 2}
    else:
        assert row["tx_count_1d"] == count
    assert row["tx_count_7d"] == row["tx_count_1d"]
    assert math.isclose(row["avg_amount_30d"], avg)
    assert row["unique_devices_30d"] == devices
    assert row["velocity_1h"] == v1
    assert row["velocity_24h"] == v24


def test_features_rerun_changes_nothing(spark, window_rows):
    rows = [("a", T0, 1, "X", 5.0), ("b", T0 + dt.timedelta(minutes=5), 1, "Y", 50.0)]
    once = features.build_features(payments(spark, rows))
    twice = features.build_features(once)
    assert once.columns == twice.columns
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_hot_user_split_across_buckets_matches_one_bucket(spark):
    # One user with many rows spread over several buckets: small and huge buckets agree.
    rows = [(f"r{i:03d}", T0 + dt.timedelta(minutes=7 * i), 9, f"d{i % 5}", float(i)) for i in range(150)]
    df = payments(spark, rows)
    small = features.build_features(df, bucket_micros=600_000_000).orderBy("transaction_id").collect()
    big = features.build_features(df, bucket_micros=10**15).orderBy("transaction_id").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in big]


def test_averages_hold_for_amounts_of_any_size(spark):
    amounts = [0.1, 1e30, 0.2, -1e30, 0.3, float("inf"), 5e11]
    rows = [(f"r{i}", T0 + dt.timedelta(days=i), 1, "d", a) for i, a in enumerate(amounts)] + [("late", T0 + dt.timedelta(days=36), 1, "d", 0.7)]
    got = [r["avg_amount_30d"] for r in features.build_features(payments(spark, rows)).orderBy("event_time").collect()]
    assert got[0] == 0.1 and got[1] == pytest.approx(5e29) and got[2] == pytest.approx(1e30 / 3)
    assert got[3] == pytest.approx(0.075, rel=1e-12) and got[4] == pytest.approx(0.12, rel=1e-12)
    assert got[5] > 1e307 and got[7] == 0.7


@pytest.mark.parametrize("accuracy", [100_000, 200, 50])
def test_quantiles_are_exact_whatever_the_brackets(spark, monkeypatch, accuracy):
    import random

    from velora.operators import ranking

    monkeypatch.setattr(ranking, "BRACKET_ACCURACY", accuracy)
    draw = random.Random(accuracy)
    groups = {"a": [draw.gauss(0, 9) for _ in range(999)], "b": [float(draw.randrange(4)) for _ in range(3000)], "c": [1.0, 2.0], "d": [7.0], "e": [1e30, -1e30, 0.0, -0.5]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(5)
    got = {r["g"]: r for r in ranking.exact_quantiles(df, ["g"], "v", {"p1": 0.01, "p25": 0.25, "p50": 0.5, "p99": 0.99}).collect()}
    for g, values in groups.items():
        values.sort()
        for name, q in (("p1", 0.01), ("p25", 0.25), ("p50", 0.5), ("p99", 0.99)):
            at = (len(values) - 1) * q
            low, high = values[math.floor(at)], values[math.ceil(at)]
            assert got[g][name] == pytest.approx(low + (at - math.floor(at)) * (high - low))


RULE_CASES = [
    ("typing_speed", [2, 4], [1, 1.99, 4.01, 6], [0, 0.99, 6.01]),
    ("nav_speed", [0.3, 0.6], [0.1, 0.29, 0.61, 1], [0, 0.09, 1.01]),
    ("geo_distance_km", [0, 50], [50.01, 1000], [1000.01]),
    ("amount_over_user_avg", [0, 1], [1.01, 2], [2.01]),
    ("velocity_1h", [1, 2], [3, 5], [6]),
    ("velocity_24h", [20], [21], []),
]


@pytest.mark.parametrize("column,zero,one,two", RULE_CASES)
def test_rule_thresholds(spark, column, zero, one, two):
    from velora.functions import rules

    name = {"typing_speed": "typing", "nav_speed": "nav", "geo_distance_km": "geo",
            "amount_over_user_avg": "amount", "velocity_1h": "velocity_1h", "velocity_24h": "velocity_24h"}[column]
    fn = rules.RULES[name][1]
    values = [(float(v), p) for p, vs in ((0, zero), (1, one), (2, two)) for v in vs]
    df = spark.createDataFrame(values, f"{column} double, expected int")
    got = df.select(fn(F.col(column)).alias("p"), "expected").collect()
    assert all(r["p"] == r["expected"] for r in got)


@pytest.fixture(scope="module")
def six_rows(spark):
    rows = [("a", 0.9, 0), ("b", 0.9, 1), ("c", 0.85, 1), ("d", 0.6, 0), ("e", 0.4, 1), ("f", 0.1, 0)]
    return spark.createDataFrame([(t, T0, s, y) for t, s, y in rows],
                                 "transaction_id string, received_at timestamp_ntz, model_score double, is_fraud int")


def test_curve_areas(six_rows):
    row = metrics.curve_areas(six_rows).first()
    assert math.isclose(row["roc_auc"], 11 / 18)
    assert math.isclose(row["pr_auc"], 113 / 180)


def test_pr_curve_point(six_rows):
    pts = {r["threshold"]: r for r in metrics.pr_curve(six_rows).collect()}
    assert math.isclose(pts[0.85]["precision"], 2 / 3) and math.isclose(pts[0.85]["recall"], 2 / 3)
    assert pts[None]["precision"] == 1.0 and pts[None]["recall"] == 0.0


def test_confusion_and_alerts(six_rows):
    c = metrics.confusion_matrix(six_rows).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (2, 1, 1, 2)
    a = metrics.alert_summary(six_rows).first()
    assert a["alerts"] == 3 and math.isclose(a["alert_fraud_rate"], 2 / 3)


@pytest.mark.parametrize("fraction,k,precision,threshold", [(0.5, 3, 2 / 3, 0.85), (0.2, 1, 0.0, 0.9), (0.01, 0, None, None)])
def test_precision_at_k(six_rows, fraction, k, precision, threshold):
    r = metrics.precision_at_k(six_rows, fraction).first()
    assert r["k"] == k
    if precision is None:
        assert r["precision_at_k"] is None and r["top_k_threshold"] is None
    else:
        assert math.isclose(r["precision_at_k"], precision) and r["top_k_threshold"] == threshold


def test_top_fraction_tie_goes_to_smaller_id(six_rows):
    rows = metrics.top_fraction_rows(six_rows, 0.2).collect()
    assert [r["transaction_id"] for r in rows] == ["a"]


def test_single_class_metrics_are_null(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("b", 0.7, 1)], "transaction_id string, model_score double, is_fraud int")
    r = metrics.curve_areas(df).first()
    assert r["roc_auc"] is None and r["pr_auc"] is None


def test_latest_score_wins_and_ties_go_to_larger_id(spark):
    rows = [(1, "x", "v3", 0.2, T0), (2, "x", "v3", 0.9, T0 + dt.timedelta(days=3)),
            (3, "y", "v3", 0.4, T0), (4, "y", "v3", 0.6, T0), (5, "z", "v3", None, T0)]
    df = spark.createDataFrame(rows, "score_id bigint, transaction_id string, model_version string, "
                                     "model_score double, scored_at timestamp_ntz")
    got = {r["transaction_id"]: r for r in scores.latest_model_scores(df).collect()}
    assert got["x"]["model_score"] == 0.9 and got["x"]["calls"] == 2
    assert got["y"]["score_id"] == 4
    assert "z" not in got


def test_csv_cleaning_of_dirty_cells(spark):
    # Made-up cells covering missing-value tokens, junk and alternative layouts.
    rows = [
        ("a", "2026-01-02 03:04:05", "12", "d-1", "abc", "1.5"),
        ("b", "2026-01-02T03:04:05.250000", "13.0", "d-2", " 7.5 ", "N/A"),
        ("c", "01/31/2026 10:30", "x", "d-3", "", "nan"),
        ("d", "2026-02-30", None, "NA", "1e2", "2"),
        ("e", "2026-03-01", "14", "d-4", "-3", None),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, event_time string, user_id string, device_id string, "
                                     "amount string, typing_sped string")
    with pytest.warns(UserWarning):
        out = {r["transaction_id"]: r for r in cleaning.clean_csv_payments(df, as_of="2026-07-01 00:00:00").collect()}
    assert out["a"]["amount"] == 0.0 and out["b"]["amount"] == 7.5 and out["d"]["amount"] == 100.0
    assert out["e"]["amount"] == -3.0
    assert out["b"]["user_id"] == 13 and out["c"]["user_id"] is None
    assert out["b"]["event_time"] == dt.datetime(2026, 1, 2, 3, 4, 5, 250000)
    assert out["c"]["event_time"] == dt.datetime(2026, 1, 31, 10, 30)
    assert out["d"]["event_time"] == dt.datetime(2026, 7, 1)
    assert out["e"]["event_time"] == dt.datetime(2026, 3, 1)
    assert out["d"]["device_id"] is None
    assert out["a"]["typing_speed"] == 0.0 and out["a"]["typing_sped"] == "1.5"


def test_required_column_suggestion():
    assert closest_name("typing_speed", ["transaction_id", "typing_sped", "nav_speed"]) == "typing_sped"
    # "amount" shares "ount" with "country": 2 * 4 / 13 is above the 0.6 cutoff.
    assert closest_name("country", ["transaction_id", "amount"]) == "amount"
    assert closest_name("country", ["transaction_id", "memo"]) is None


def test_coercion_audit_counts(spark):
    df = spark.createDataFrame([("1", "NA"), ("x", None), ("2.0", "")], "user_id string, memo string")
    got = {r["column_name"]: r for r in cleaning.coercion_audit(df).collect()}
    assert (got["user_id"]["null_cells"], got["user_id"]["token_cells"], got["user_id"]["bad_cells"]) == (0, 0, 1)
    assert (got["memo"]["null_cells"], got["memo"]["token_cells"], got["memo"]["bad_cells"]) == (1, 2, 0)


def test_reader_rejects_other_formats(spark, scratch_dir):
    with pytest.raises(ValueError):
        scan_feed(spark, scratch_dir + "/payments.json")
    with pytest.raises(FileNotFoundError):
        scan_feed(spark, scratch_dir + "/missing.parquet")


def test_duplicate_counts(spark):
    df = spark.createDataFrame([("x", T0, 1.0), ("x", T0, 1.0), ("x", T0 + dt.timedelta(hours=1), 2.0),
                                ("y", T0, float("nan"))],
                               "transaction_id string, received_at timestamp_ntz, amount double")
    dup = quality.duplicate_transaction_ids(df).first()
    assert (dup["rows"], dup["deliveries"], dup["amounts"]) == (3, 2, 2)
    latest = {r["transaction_id"]: r for r in quality.latest_deliveries(df).collect()}
    assert latest["x"]["amount"] == 2.0 and len(latest) == 2


def test_automatic_bucket_width_shrinks_for_a_busy_user(spark):
    from velora.functions.timecols import epoch_micros
    from velora.operators.rolling import choose_bucket_width

    # Made-up burst: 120 payments of one user within one hour.
    rows = [(f"b{i:03d}", T0 + dt.timedelta(seconds=20 * i), 5, "d1", 1.0) for i in range(120)]
    df = payments(spark, rows)
    width = choose_bucket_width(df, "user_id", epoch_micros(F.col("event_time")), target_rows=30)
    assert 1_000_000 <= width < 3_600_000_000
    auto = features.build_features(df, bucket_micros="auto").orderBy("transaction_id").collect()
    fixed = features.build_features(df).orderBy("transaction_id").collect()
    assert [tuple(r) for r in auto] == [tuple(r) for r in fixed]
