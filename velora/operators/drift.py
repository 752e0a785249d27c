"""How far model inputs have moved since the model was trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.operators.ranking import running_counts
from velora.session import shared_dir


def input_drift(rows: DataFrame, period: Column, before: Column, numeric: list[str], text: list[str], digits: int = 6) -> DataFrame:
    """The distance of each later period's inputs from those of the training rows.

    Rows where ``before`` holds are the training rows; the others belong to the period
    that ``period`` names, or to none where it is null. Returns ``month``, ``feature``, ``rows``
    and ``distance``, from 0 to 1. For a numeric input, rounded to ``digits``, that is
    the largest difference between the two shares of rows at or below any value; for
    a text input, half the sum of differences between the shares of each value, null
    included. Without training rows the distance is null.

    All inputs are counted by value in one pass over the rows, and the counts are
    written to the shared folder. Only the sizes of the periods reach the driver.
    """
    marked = rows.withColumn("_period", F.when(before, F.lit("")).otherwise(period)).filter(F.col("_period").isNotNull())
    # Adding 0.0 turns a negative zero into the usual one.
    cells = [F.struct(F.lit(c).alias("feature"), (F.round(F.col(c).cast("double"), digits) + 0.0).alias("_value"), F.lit(None).cast("string").alias("_text")) for c in numeric]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("_value"), F.col(c).cast("string").alias("_text")) for c in text]
    shared_dir(rows.sparkSession)
    values = marked.select("_period", F.inline(F.array(*cells))).groupBy("feature", "_value", "_text", "_period").agg(F.count("*").alias("_n")).checkpoint()

    sizes = {r["_period"]: r["n"] for r in values.filter(F.col("feature") == [*numeric, *text][0]).groupBy("_period").agg(F.sum("_n").alias("n")).collect()}
    trained, later = sizes.pop("", 0), sorted(sizes)
    if not later:
        return rows.sparkSession.createDataFrame([], "month string, feature string, rows long, distance double")
    names = [f"_in{i}" for i in range(len(later) + 1)]  # the first is the training period
    own = lambda p: F.sum(F.when(F.col("_period") == p, F.col("_n")).otherwise(0))
    counts = values.groupBy("feature", "_value", "_text").agg(*[own(p).alias(n) for p, n in zip(["", *later], names)])

    share = lambda column, size: column / F.lit(float(size or 1))
    apart = lambda prefix, i: F.abs(share(F.col(f"{prefix}{names[i]}"), sizes[later[i - 1]]) - share(F.col(f"{prefix}{names[0]}"), trained))
    places = range(1, len(names))
    numbers = running_counts(counts.filter(F.col("feature").isin(numeric)), "_value", names, ["feature"])
    largest = numbers.groupBy("feature").agg(*[F.max(apart("cum_", i)).alias(names[i]) for i in places])
    halves = counts.filter(F.col("feature").isin(text)).groupBy("feature").agg(*[(F.sum(apart("", i)) / 2).alias(names[i]) for i in places])
    periods = [F.struct(F.lit(m).alias("month"), F.lit(sizes[m]).cast("long").alias("rows"), F.col(names[i]).alias("distance")) for i, m in enumerate(later, 1)]
    distances = largest.unionByName(halves).select("feature", F.inline(F.array(*periods)))
    return distances.select("month", "feature", "rows", F.when(F.lit(trained > 0), F.col("distance")).alias("distance"))
