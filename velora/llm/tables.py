"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.session import new_output_dir

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new shared folder and reads it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no earlier step, and nothing is computed twice. While it
    writes, Python tasks get their rows in batches of ``BATCH_BYTES``: a batch
    lies in memory outside the Java heap, once on each side.
    """
    spark = df.sparkSession
    path, before = new_output_dir(spark, name), spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """From now on the session hands its Python tasks rows in batches of ``BATCH_BYTES``.

    For jobs that return whole texts from Python and leave the writing to their caller.
    """
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def digest(*values: Column | str) -> Column:
    """128 bits that stand for the values; unequal ones among 10^12 rows still differ."""
    return F.struct(F.xxhash64(*values).alias("first"), F.xxhash64(F.lit(1), *values).alias("second"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as keep it apart from the columns of ``df``."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name
