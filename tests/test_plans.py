"""Physical plans: no Python in the hot path, no single-task stages, pruned scans."""

from pyspark.sql import functions as F

from velora.operators import rolling
from velora.plans import alerts, features, profiling, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_stage_stays_in_the_jvm_and_never_gathers_all_rows(spark, sf001):
    plan = plan_text(features.build_features(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_history_shuffles_its_events_once(spark, sf001):
    df = features.build_features(spark, sf001)
    df.collect()
    plan = plan_text(df).split("== Initial Plan ==")[0].splitlines()
    shuffles = [line for line in plan if "Exchange hashpartitioning" in line and "_ev_b" in line and "ReusedExchange" not in line]
    assert len([line for line in shuffles if "REPARTITION_BY_COL" in line]) == 1
    assert sum("FileScan" in line for line in plan) == 3


def test_history_holds_no_table_of_all_events(spark, sf001):
    """Also where a job asks for some features only, its events are shuffled once, and sorted, not hashed."""
    df = quality.feature_ranges(spark, sf001)
    df.collect()
    plan = plan_text(df).split("== Initial Plan ==")[0].splitlines()
    assert len([line for line in plan if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]) == 1
    assert not any("HashAggregate(keys=" in line and "_ev_b" in line and "_ev_t" in line.split("functions=")[0] for line in plan)


def test_payments_are_sorted_once_to_rank_them_and_join_their_history(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = plan_text(features.build_features(spark, sf001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sorts = [line for line in plan if "Sort [user_id" in line and "_ev_t" in line and "_ev_b" not in line]
    # One for the payments, in the order of their ranks, and one for the sums of each instant.
    assert len(sorts) == 2 and sum("transaction_id" in line for line in sorts) == 1


def test_longer_histories_take_more_tasks_not_larger_ones(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("if(id % 9 = 0, null, id % 40) AS user", "id div 3 * 1000000 AS t", "id")
    spec = rolling.RollingSpec(counts={"last_minute": 60_000_000}, positions={"place": ["id"]})
    usual = rolling.rolling_features(rows, "user", F.col("t"), spec)
    monkeypatch.setattr(rolling, "TASK_ROWS", 50, raising=False)
    dealt = rolling.rolling_features(rows, "user", F.col("t"), spec)
    shuffles = [line for line in plan_text(dealt).splitlines() if "REPARTITION_BY_NUM" in line]
    # The events by time bucket, for totals and for running sums, and the rows by instant.
    assert len(shuffles) == 3 and all(", 40)" in line for line in shuffles)
    assert sorted(dealt.collect(), key=lambda r: r["id"]) == sorted(usual.collect(), key=lambda r: r["id"])


def test_curves_do_not_rank_in_one_task(spark, sf001):
    plan = plan_text(alerts.roc_auc(spark, sf001))
    assert "EvalPython" not in plan
    lines = plan.splitlines()
    # A single-partition exchange may only gather partial aggregates with a bounded number of
    # groups: a global aggregate (no keys) or the per-score-bucket totals.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            nxt = lines[i + 1]
            assert "HashAggregate(keys=[]" in nxt or ("HashAggregate(keys=" in nxt and "_cb" in nxt)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Running sums over scores run inside score buckets.
    assert any("_cb" in line.split("]")[-2] for line in windows if line.count("]") >= 2)


def test_narrow_report_reads_only_its_columns(spark, sf001):
    plan = plan_text(profiling.hourly_volume(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("amount" not in line and "merchant_category" not in line for line in scan)


def test_metrics_plan_no_history_of_users(spark, sf001):
    for job in (alerts.roc_auc, alerts.alert_summary, alerts.confusion_matrix, alerts.monthly_model_metrics, alerts.flag_alerts):
        windows = [line for line in plan_text(job(spark, sf001)).splitlines() if "Window [" in line]
        assert not any("user_id" in line for line in windows), job.__name__


def test_sketches_are_not_kept_for_every_payment_id(spark, sf001):
    lines = [line for line in plan_text(quality.approx_quality_summary(spark, sf001)).splitlines() if "approx_count_distinct" in line]
    assert lines and all("keys=[]" in line for line in lines)
