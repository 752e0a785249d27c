"""Data-quality jobs on small tables made up for these tests."""

import datetime as dt

import pytest

from velora.operators import quality

DAY = 86_400_000_000
START = dt.datetime(2026, 1, 1)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_attached_features_keep_the_rows(spark):
    at = START.isoformat(" ")
    payments = spark.sql(f"select * from values (1, timestamp_ntz'{at}', 9), (1, timestamp_ntz'{at}', 9), (null, timestamp_ntz'{at}', 9), (2, null, 9) t(user_id, event_time, v)")
    table = spark.sql(f"select * from values (1, timestamp_ntz'{at}', 4L, 1L), (1, timestamp_ntz'{at}', 7L, 1L) t(user_id, event_time, v, rows)")
    with pytest.warns(UserWarning, match="repeats keys"):
        got = quality.attach_features(payments, table, ["user_id", "event_time"], ["v", "rows"])
    assert got.columns == ["user_id", "event_time", "v", "rows"]
    assert rows(got, "user_id", "v", "rows") == [(1, 5, 2), (1, 5, 2), (2, 0, 0), (None, 0, 0)]


def test_delays_are_ranked_within_their_channel(spark):
    data = [("web", START, START + dt.timedelta(seconds=s)) for s in range(1, 101)] + [(None, START, START - dt.timedelta(microseconds=5)), ("web", None, START)]
    df = spark.createDataFrame(data, "channel string, event_time timestamp_ntz, received_at timestamp_ntz")
    got = quality.arrival_delays(df, {"p50": 0.5, "p99": 0.99})
    assert rows(got, "channel", "rows", "min_delay", "p50", "p99", "max_delay") == [("web", 100, 1.0, 50.0, 99.0, 100.0), (None, 1, -5e-06, -5e-06, -5e-06, -5e-06)]


def test_shared_devices_match_a_pairwise_search(spark):
    import random

    draw = random.Random(4)
    data = [(draw.randrange(6), draw.choice([1, 1, 1, 2, 3]), START + dt.timedelta(days=draw.randrange(0, 400)), draw.randrange(2)) for _ in range(150)]
    data += [(7, 1, START, 0), (7, 2, START + dt.timedelta(days=30), 1), (8, 1, START, 0), (8, 2, START + dt.timedelta(days=30, microseconds=1), 1), (None, 1, START, 0), (9, None, START, 0)]
    got = quality.shared_devices(spark.createDataFrame(data, "device_id long, user_id long, event_time timestamp_ntz, is_fraud int"), 30 * DAY)
    known = [r for r in data if None not in r]
    shared = [r for r in known if any(o[0] == r[0] and o[1] != r[1] and abs(o[2] - r[2]) <= dt.timedelta(days=30) for o in known)]
    expected = []
    for device, user in {r[:2] for r in shared}:
        mine = [r for r in shared if r[0] == device]
        expected.append((device, user, sum(r[1] == user for r in mine), len({r[1] for r in mine}), len(mine), sum(r[3] for r in mine)))
    assert rows(got, "device_id", "user_id", "account_rows", "accounts", "device_rows", "device_frauds") == sorted(expected, key=str)


def test_variants_name_the_common_form(spark):
    values = ["food"] * 3 + ["Food", " fo od", "caf\u00e9", "cafe", "gift_cards", "gift cards", "fo\x1cod", None]
    got = quality.text_variants(spark.createDataFrame([(v,) for v in values], "c string"), "c")
    assert rows(got, "c", "common_form", "rows", "common_rows") == [(" fo od", "food", 1, 3), ("Food", "food", 1, 3), ("caf\u00e9", "cafe", 1, 1)]


def test_unlabelled_feed_exports_alerts_without_metrics(spark, sf0001, capsys):
    from velora.plans.jobs import export_alerts

    payments, log = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("payments", "model_scores"))
    got = export_alerts(payments.drop("is_fraud", "fraud_type"), log)
    said = capsys.readouterr().out
    assert "evaluation" not in said and "fraud_rate" not in said and "top alerts" in said
    assert got.count() == export_alerts(payments, log).count() > 0
    assert "evaluation" in capsys.readouterr().out


def test_huge_amounts_do_not_stop_the_features(spark, sf0001):
    from pyspark.sql import functions as F

    from velora.operators import cleaning, features

    clean = cleaning.clean_payments(spark.read.parquet(f"{sf0001}/payments.parquet"), as_of="2026-07-01 00:00:00")
    first = clean.agg(F.min("transaction_id")).first()[0]
    odd = clean.withColumn("amount", F.when(F.col("transaction_id") == first, F.lit(1e30)).otherwise(F.col("amount")))
    got = features.amount_anomaly_features(odd)
    assert got.where("avg_amount_30d is null").count() == 0
    assert got.where(F.col("transaction_id") == first).first()["avg_amount_30d"] > 1e17
