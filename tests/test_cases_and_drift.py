"""Alert cases and input drift against plain recomputations, on rows made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from velora.operators import cases, drift

T0 = dt.datetime(2026, 1, 1)
HOUR = dt.timedelta(hours=1)


def test_cases_end_after_a_quiet_day(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        at = T0 + HOUR * draw.choice([draw.randrange(40), 24 * draw.randrange(30), draw.randrange(2000)]) + dt.timedelta(microseconds=draw.choice([0, 0, 1]))
        rows.append((f"t{i % 370}", T0 + HOUR * i, at, draw.choice([1, 1, 2, 3, None]), draw.choice([7, 8, 9, None]), draw.choice([1.1, -2.0, 1e30]), draw.random()))
    schema = "transaction_id string, received_at timestamp_ntz, event_time timestamp_ntz, user_id long, device_id long, amount double, model_score double"
    latest = {r[0]: r for r in sorted(rows, key=lambda r: r[1])}.values()
    expected = [[r] for r in latest if r[3] is None]
    for user in (1, 2, 3):
        own = sorted((r for r in latest if r[3] == user), key=lambda r: r[2])
        for before, row in zip([None, *own], own):
            if before is None or row[2] - before[2] >= 24 * HOUR:
                expected.append([])
            expected[-1].append(row)
    summed = [(c[0][3], c[0][2], c[-1][2], len(c), len({r[4] for r in c} - {None}), sum(r[5] for r in c), max(r[6] for r in c)) for c in expected]
    df = spark.createDataFrame(rows + rows[-9:], schema).repartition(4)
    got = [tuple(r) for r in cases.alert_cases(df).collect()]
    for a, b in zip(sorted(got, key=str), sorted(summed, key=str), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5]) and a[6] == b[6]
    assert cases.alert_cases(df.limit(0)).count() == 0


def test_drift_is_the_largest_gap_between_shares(spark):
    draw = random.Random(4)
    rows = [(m, round(draw.gauss(i, 2), 1) if i else -0.0, draw.choice(["a", "A", None, "b"][i:])) for i, m in enumerate(["2026-03", "2026-05", "2026-06"]) for _ in range(200 + 50 * i)]
    rows += [(None, 99.0, "z")] * 50
    df = spark.createDataFrame(rows, "month string, x double, kind string")
    got = {(r["month"], r["feature"]): r for r in drift.input_drift(df, F.col("month"), F.col("month") < "2026-05", ["x"], ["kind"]).collect()}
    assert sorted(got) == [(m, f) for m in ("2026-05", "2026-06") for f in ("kind", "x")]
    trained = [r for r in rows if r[0] == "2026-03"]
    for month in ("2026-05", "2026-06"):
        own = [r for r in rows if r[0] == month]
        share = lambda part, test: sum(map(test, part)) / len(part)
        numeric = max(abs(share(own, lambda r: r[1] <= x) - share(trained, lambda r: r[1] <= x)) for _, x, _ in rows)
        text = sum(abs(share(own, lambda r: r[2] == k) - share(trained, lambda r: r[2] == k)) for k in ("a", "A", None, "b")) / 2
        assert got[month, "x"]["distance"] == pytest.approx(numeric) and got[month, "kind"]["distance"] == pytest.approx(text)
        assert got[month, "x"]["rows"] == len(own)
    untrained = drift.input_drift(df, F.col("month"), F.lit(False), ["x"], ["kind"]).collect()
    assert len(untrained) == 6 and all(r["distance"] is None for r in untrained)
    assert drift.input_drift(df.limit(0), F.col("month"), F.lit(False), ["x"], ["kind"]).count() == 0
