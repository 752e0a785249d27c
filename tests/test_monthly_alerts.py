"""Monthly alert runs against a recount of every month; the rows are made up for these tests."""

import datetime as dt
import random

import pytest

from velora.config import SERVING_MODEL
from velora.streaming import monthly_alerts
from velora.streaming.monthly_alerts import MonthlyAlerts, run_by_month

T0 = dt.datetime(2026, 1, 20)


def feeds(spark):
    draw = random.Random(7)
    at = lambda: T0 + dt.timedelta(hours=draw.randrange(24 * 100))
    payments = [(f"t{draw.randrange(150)}", at(), T0, 1, 2.0) for _ in range(200)]
    payments += payments[:9]
    calls = [(i, f"t{draw.randrange(160)}", draw.choice([SERVING_MODEL] * 4 + ["other"]), draw.choice([None, 0.1, 0.85, 0.9]), at()) for i in range(400)]
    calls.append((400, "t1", SERVING_MODEL, 0.9, dt.datetime(2026, 7, 1)))  # months in between are silent
    return payments, calls, spark.createDataFrame(payments, monthly_alerts._PAYMENT), spark.createDataFrame(calls, monthly_alerts._CALL)


def recount(payments, calls):
    log, before = [], {}
    for month in sorted({f"{r[1]:%Y-%m}" for r in payments} | {f"{r[4]:%Y-%m}" for r in calls}):
        current = {}
        for i, tid, version, score, at in sorted(calls, key=lambda r: (r[4], r[0])):
            if version == SERVING_MODEL and score is not None and f"{at:%Y-%m}" <= month:
                current[tid] = score
        after = {}
        for r in payments:
            if f"{r[1]:%Y-%m}" <= month and current.get(r[0], 0) >= 0.85:
                after[r[0]] = after.get(r[0], 0) + 1
        change = [after.get(t, 0) - before.get(t, 0) for t in after.keys() | before.keys()]
        log.append((month, sum(f"{r[1]:%Y-%m}" == month for r in payments), sum(f"{r[4]:%Y-%m}" == month for r in calls),
                    sum(c for c in change if c > 0), -sum(c for c in change if c < 0), sum(after.values())))
        before = after
    return log


def test_runs_log_what_they_change(spark, scratch_dir):
    payments, calls, payment_feed, score_feed = feeds(spark)
    expected = recount(payments, calls)
    assert len(expected) == 5 and all(sum(r[k] for r in expected) for k in range(1, 6))

    table = MonthlyAlerts(spark, scratch_dir)
    table.arrive(payment_feed, score_feed)
    table.run(upto=202602)
    assert [tuple(r) for r in table.log().collect()] == expected[:2]
    # The next run stops after its stream, before it commits.
    table._fold, fold = None, table._fold
    with pytest.raises(TypeError):
        table.run()
    table._fold = fold
    assert [tuple(r) for r in run_by_month(payment_feed, score_feed, scratch_dir).collect()] == expected
    assert [tuple(r) for r in run_by_month(payment_feed, score_feed, scratch_dir).collect()] == expected
    assert table.alerts().count() == expected[-1][-1]
