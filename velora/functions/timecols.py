"""Time expressions on ``TIMESTAMP_NTZ`` columns, free of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, with no zone shift."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", _epoch(), c.cast("timestamp_ntz"))


def bucket_of(micros: str | Column, width: int) -> Column:
    """Floor of ``micros / width``; monotone in time, so buckets keep time order."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def hour_of_day(col: str | Column) -> Column:
    return F.hour(col).cast("int")


def day_of_week(col: str | Column) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(col).cast("int")


def weekend_flag(dayofweek: Column) -> Column:
    """1 on Saturday or Sunday, 0 otherwise and when the day is unknown."""
    return F.when(dayofweek.isin(5, 6), 1).otherwise(0).cast("int")
