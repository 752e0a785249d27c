"""Exact evaluation of fraud scores against the label.

Curves and areas are computed over distinct scores: one aggregation
collapses rows to ``(score, positives, negatives)``, and a distributed
running sum from the highest score down gives the true and false positive
counts at each threshold (see ``operators.ranking``). With ``p`` and ``n``
the counts at a score and ``tp``, ``fp`` the running totals including it:

* PR-AUC, trapezoid rule from the start point (recall 0, precision 1):
  ``sum(p / P * (precision + previous precision) / 2)``, the previous point
  being ``(tp - p, fp - n)``;
* ROC-AUC, ties half credit: ``sum(p * (N - fp + n / 2)) / (P * N)``.

Undefined values are NULL, never an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.config import ALERT_THRESHOLD
from velora.operators.ranking import ascending_position, cumulative_from_top


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def score_counts(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud",
                 group_cols: list[str] | None = None) -> DataFrame:
    """``(group..., score, p, n)``: positive and negative rows at each distinct score."""
    groups = list(group_cols or [])
    return (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(*groups, F.col(score_col).cast("double").alias("score"))
        .agg(F.count_if(F.col(label_col) == 1).alias("p"), F.count_if(F.col(label_col) == 0).alias("n"))
    )


def curve_points(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud",
                 group_cols: list[str] | None = None) -> DataFrame:
    """Per distinct score: ``p``, ``n``, running ``tp``, ``fp`` and the group's totals ``pos_total``, ``neg_total``."""
    groups = list(group_cols or [])
    if not groups:
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    counts = score_counts(df, score_col, label_col, groups)
    cum = cumulative_from_top(counts, "score", ["p", "n"], groups)
    totals = counts.groupBy(*groups).agg(F.sum("p").alias("pos_total"), F.sum("n").alias("neg_total"))
    return cum.join(totals, groups).withColumnsRenamed({"cum_p": "tp", "cum_n": "fp"})


def pr_curve(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud") -> DataFrame:
    """Precision and recall at each distinct score, plus the start point."""
    pts = curve_points(df, score_col, label_col)
    curve = pts.select(
        F.col("score").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.when(F.col("pos_total") > 0, _ratio(F.col("tp"), F.col("pos_total"))).alias("recall"),
    )
    start = df.sparkSession.createDataFrame(
        [(None, 0, 0, 1.0, 0.0)], "threshold double, tp bigint, fp bigint, precision double, recall double")
    return curve.unionByName(start)


def _area_terms(pts: DataFrame) -> DataFrame:
    prev_tp = F.col("tp") - F.col("p")
    prev_fp = F.col("fp") - F.col("n")
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    prev_precision = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(_ratio(prev_tp, prev_tp + prev_fp))
    return pts.withColumns({
        "_pr": _ratio(F.col("p"), F.col("pos_total")) * (precision + prev_precision) / 2,
        "_roc": F.col("p").cast("double") * (F.col("neg_total") - F.col("fp") + F.col("n") / 2.0),
    })


def curve_areas(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud",
                group_cols: list[str] | None = None) -> DataFrame:
    """``rows``, ``positives``, ``negatives``, ``pr_auc`` and ``roc_auc`` per group.

    Areas are NULL when the group lacks either class.
    """
    groups = list(group_cols or [])
    terms = _area_terms(curve_points(df, score_col, label_col, groups))
    agg = (terms.groupBy(*groups) if groups else terms.groupBy()).agg(
        F.first("pos_total").alias("positives"), F.first("neg_total").alias("negatives"),
        F.sum("_pr").alias("_pr"), F.sum("_roc").alias("_roc"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        *groups,
        (F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(both, F.col("_pr")).alias("pr_auc"),
        F.when(both, _ratio(F.col("_roc"), F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )


def pr_auc(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud") -> DataFrame:
    return curve_areas(df, score_col, label_col).select("pr_auc", "positives", "negatives")


def roc_auc(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud") -> DataFrame:
    return curve_areas(df, score_col, label_col).select("roc_auc", "positives", "negatives")


def confusion_matrix(df: DataFrame, threshold: float = ALERT_THRESHOLD, score_col: str = "model_score",
                     label_col: str = "is_fraud") -> DataFrame:
    """TN, FP, FN and TP with prediction ``score >= threshold``; always one row."""
    pred = F.col(score_col) >= F.lit(threshold)
    pos = F.col(label_col) == 1
    return df.agg(
        F.count_if(~pred & ~pos).cast("long").alias("tn"),
        F.count_if(pred & ~pos).cast("long").alias("fp"),
        F.count_if(~pred & pos).cast("long").alias("fn"),
        F.count_if(pred & pos).cast("long").alias("tp"),
    )


def alert_summary(df: DataFrame, threshold: float = ALERT_THRESHOLD, score_col: str = "model_score",
                  label_col: str = "is_fraud") -> DataFrame:
    """Alert count and fraud rate among alerts (NULL without alerts)."""
    flagged = F.col(score_col) >= F.lit(threshold)
    return df.agg(
        F.count_if(flagged).cast("long").alias("alerts"),
        F.avg(F.when(flagged, F.col(label_col).cast("double"))).alias("alert_fraud_rate"),
    )


def _cutoff(df: DataFrame, fraction: float, score_col: str, label_col: str) -> dict:
    """The score at the k-th place and the counts around it (a one-row result)."""
    counts = score_counts(df, score_col, label_col).withColumn("c", F.col("p") + F.col("n"))
    cum = cumulative_from_top(counts, "score", ["c", "p"])
    rows = df.filter(F.col(score_col).isNotNull()).agg(F.count("*").alias("rows")).first()["rows"]
    num, den = Decimal(str(fraction)).as_integer_ratio()
    k = (rows * num) // den
    result = {"k": k, "rows": rows, "score": None, "above": 0, "pos_above": 0, "ties": 0, "tie_pos": 0}
    if k <= 0:
        return result
    hit = cum.filter((F.col("cum_c") >= k) & (F.col("cum_c") - F.col("c") < k)).first()
    result.update(score=hit["score"], above=hit["cum_c"] - hit["c"], pos_above=hit["cum_p"] - hit["p"],
                  ties=hit["c"], tie_pos=hit["p"])
    return result


def _tie_rows(df: DataFrame, cut: dict, score_col: str, tie_cols: list[str]) -> DataFrame:
    """The first ``k - above`` rows at the cutoff score, in tie-break order."""
    need = cut["k"] - cut["above"]
    ties = df.filter(F.col(score_col).cast("double") == F.lit(cut["score"]))
    if need >= cut["ties"]:
        return ties
    return ascending_position(ties, tie_cols).filter(F.col("position") <= need).drop("position")


def top_fraction_rows(df: DataFrame, fraction: float = 0.01, score_col: str = "model_score",
                      label_col: str = "is_fraud", tie_cols: list[str] | None = None) -> DataFrame:
    """The ``floor(rows * fraction)`` highest-scoring rows, ties broken by ``tie_cols``.

    Rows strictly above the cutoff score are kept by a filter; only the
    rows tied at the cutoff are ranked, with a bucketed position.
    """
    ties = [c for c in (tie_cols or ["transaction_id", "received_at"]) if c in df.columns]
    cut = _cutoff(df, fraction, score_col, label_col)
    if cut["score"] is None:
        return df.limit(0)
    above = df.filter(F.col(score_col).cast("double") > F.lit(cut["score"]))
    return above.unionByName(_tie_rows(df, cut, score_col, ties)).orderBy(
        F.desc(score_col), *[F.asc(c) for c in ties])


def precision_at_k(df: DataFrame, fraction: float = 0.01, score_col: str = "model_score",
                   label_col: str = "is_fraud", tie_cols: list[str] | None = None) -> DataFrame:
    """``k``, the fraud rate of the top ``k`` rows and the lowest score among them."""
    spark = df.sparkSession
    ties = [c for c in (tie_cols or ["transaction_id", "received_at"]) if c in df.columns]
    cut = _cutoff(df, fraction, score_col, label_col)
    schema = "k bigint, precision_at_k double, top_k_threshold double"
    if cut["score"] is None:
        return spark.createDataFrame([(cut["k"], None, None)], schema)
    tie_pos = _tie_rows(df, cut, score_col, ties).agg(F.count_if(F.col(label_col) == 1).alias("tp"))
    return tie_pos.select(
        F.lit(cut["k"]).cast("long").alias("k"),
        ((F.col("tp") + F.lit(cut["pos_above"])) / F.lit(cut["k"])).cast("double").alias("precision_at_k"),
        F.lit(cut["score"]).cast("double").alias("top_k_threshold"),
    )


def sweep_thresholds(steps: int = 20) -> list[float]:
    """``k / steps`` for k = 0..steps, as the decimal values 0.00, 0.05, ..., 1.00."""
    return [float(Decimal(k) / Decimal(steps)) for k in range(steps + 1)]


def threshold_sweep(df: DataFrame, steps: int = 20, score_col: str = "model_score",
                    label_col: str = "is_fraud") -> DataFrame:
    """Confusion counts, precision and recall at each sweep threshold, in one pass."""
    pos = F.col(label_col) == 1
    neg = F.col(label_col) == 0
    cells = []
    for th in sweep_thresholds(steps):
        pred = F.col(score_col) >= F.lit(th)
        cells.append(F.struct(
            F.lit(th).alias("threshold"),
            F.count_if(pred & pos).cast("long").alias("tp"),
            F.count_if(pred & neg).cast("long").alias("fp"),
            F.count_if(~pred & pos).cast("long").alias("fn"),
            F.count_if(~pred & neg).cast("long").alias("tn"),
        ))
    sweep = df.agg(F.array(*cells).alias("s")).select(F.inline("s"))
    return sweep.withColumns({
        "precision": _ratio(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": _ratio(F.col("tp"), F.col("tp") + F.col("fn")),
    })


def evaluation_report(df: DataFrame, threshold: float = ALERT_THRESHOLD, fraction: float = 0.01,
                      score_col: str = "model_score", label_col: str = "is_fraud") -> DataFrame:
    """The evaluation block in one row: areas, alert metrics, confusion, top fraction.

    Each part is a one-row aggregate; the parts are gathered on the driver
    (a handful of numbers) and returned as one row.
    """
    flagged = F.col(score_col) >= F.lit(threshold)
    pos = F.col(label_col) == 1
    base = df.agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(pos).cast("long").alias("positives"),
        F.count_if(flagged).cast("long").alias("alerts"),
        F.avg(F.when(flagged, F.col(label_col).cast("double"))).alias("alert_fraud_rate"),
        F.count_if(~flagged & ~pos).cast("long").alias("tn"),
        F.count_if(flagged & ~pos).cast("long").alias("fp"),
        F.count_if(~flagged & pos).cast("long").alias("fn"),
        F.count_if(flagged & pos).cast("long").alias("tp"),
    ).first().asDict()
    areas = curve_areas(df, score_col, label_col).first()
    top = precision_at_k(df, fraction, score_col, label_col).first()
    row = {
        **base,
        "pr_auc": areas["pr_auc"] if areas else None,
        "roc_auc": areas["roc_auc"] if areas else None,
        "k": top["k"], "precision_at_1pct": top["precision_at_k"], "top_k_threshold": top["top_k_threshold"],
    }
    order = ["rows", "positives", "pr_auc", "roc_auc", "alerts", "alert_fraud_rate",
             "tn", "fp", "fn", "tp", "k", "precision_at_1pct", "top_k_threshold"]
    schema = ("rows bigint, positives bigint, pr_auc double, roc_auc double, alerts bigint, "
              "alert_fraud_rate double, tn bigint, fp bigint, fn bigint, tp bigint, k bigint, "
              "precision_at_1pct double, top_k_threshold double")
    return df.sparkSession.createDataFrame([tuple(row[c] for c in order)], schema)


def grouped_model_metrics(df: DataFrame, group_cols: list[str], threshold: float = ALERT_THRESHOLD,
                          score_col: str = "model_score", label_col: str = "is_fraud") -> DataFrame:
    """Per group: rows, positives, ROC-AUC, PR-AUC, alerts and alert precision."""
    areas = curve_areas(df, score_col, label_col, group_cols)
    flagged = F.col(score_col) >= F.lit(threshold)
    alerts = df.groupBy(*group_cols).agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(F.col(label_col) == 1).cast("long").alias("positives"),
        F.count_if(flagged).cast("long").alias("alerts"),
        F.avg(F.when(flagged, F.col(label_col).cast("double"))).alias("alert_precision"),
    )
    return alerts.join(areas.select(*group_cols, "roc_auc", "pr_auc"), group_cols, "left").select(
        *group_cols, "rows", "positives", "roc_auc", "pr_auc", "alerts", "alert_precision")


# Fixed score bins for the approximate curve areas: finer than 1e-5, so
# scores logged with up to 4 decimals never share a bin.
APPROX_SCORE_BINS = 65536


def approx_curve_areas(df: DataFrame, score_col: str = "model_score", label_col: str = "is_fraud",
                       bins: int = APPROX_SCORE_BINS) -> DataFrame:
    """ROC-AUC and PR-AUC from fixed-width score bins on ``[0, 1]``.

    Rows are reduced to at most ``bins`` (score bin, positives, negatives)
    cells by partial aggregation; the exact area code then runs on the
    bins, treating each bin as one tied score. Rows without a score are left out.
    """
    binned = df.filter(F.col(score_col).isNotNull()).withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col(score_col) * F.lit(bins)), F.lit(0)), F.lit(bins)).cast("double"))
    return curve_areas(binned, "_bin", label_col).select("roc_auc", "pr_auc", "positives", "negatives")


# Rank accuracy of the approximate threshold: 1 / 50000 of the rows, a
# fiftieth of the 1% slack that a top-1% threshold allows.
APPROX_THRESHOLD_ACCURACY = 50000


def approx_top_fraction_threshold(df: DataFrame, fraction: float = 0.01, score_col: str = "model_score",
                                  label_col: str = "is_fraud") -> DataFrame:
    """A top-fraction score threshold from an approximate quantile, and the
    fraud rate of rows at or above it; no row is ranked."""
    spark = df.sparkSession
    scored = df.filter(F.col(score_col).isNotNull())
    rows = scored.count()
    num, den = Decimal(str(fraction)).as_integer_ratio()
    k = (rows * num) // den
    schema = "k bigint, top_k_threshold double, precision_above double"
    if k <= 0:
        return spark.createDataFrame([(k, None, None)], schema)
    q = 1.0 - k / rows
    threshold = scored.agg(
        F.percentile_approx(F.col(score_col).cast("double"), F.lit(q), APPROX_THRESHOLD_ACCURACY).alias("s")).first()["s"]
    return scored.filter(F.col(score_col) >= F.lit(threshold)).agg(
        F.lit(k).cast("long").alias("k"), F.lit(threshold).cast("double").alias("top_k_threshold"),
        F.avg(F.col(label_col).cast("double")).alias("precision_above"))
