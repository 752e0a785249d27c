"""Schema checks and cleaning of the payment feeds.

Every scoring job starts from the typed table these operators return: the
thirteen required columns in a fixed order, followed by any extra columns
of the feed, untouched. Cleaning is a single projection, so it adds no
shuffle and keeps one output row per input row.
"""

from __future__ import annotations

import datetime as dt
import logging
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.config import NA_TOKENS, NUMERIC_INPUTS, REQUIRED_COLUMNS
from velora.functions import parsing
from velora.functions.similarity import closest_name

log = logging.getLogger(__name__)

# Spark type of each required column once cleaned.
REQUIRED_TYPES = {
    "transaction_id": T.StringType(),
    "event_time": T.TimestampNTZType(),
    "user_id": T.LongType(),
    "device_id": T.LongType(),
    "amount": T.DoubleType(),
    "merchant_category": T.StringType(),
    "channel": T.StringType(),
    "payment_method": T.StringType(),
    "country": T.StringType(),
    "typing_speed": T.DoubleType(),
    "nav_speed": T.DoubleType(),
    "geo_distance_km": T.DoubleType(),
    "is_fraud": T.IntegerType(),
}


def resolve_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """The fill time for unparseable event times, fixed once per run."""
    if as_of is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    return F.lit(resolve_as_of(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def missing_required(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> list[dict]:
    """One entry per required name absent from ``columns`` (exact, case-sensitive).

    Each entry holds the closest present name (similarity at least 0.6) and
    the default that fills the column.
    """
    present = set(columns)
    return [
        {
            "missing_column": name,
            "suggestion": closest_name(name, list(columns)),
            "default_value": "as_of" if name == "event_time" else "0",
        }
        for name in required
        if name not in present
    ]


def required_column_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The header check of a feed as a table: missing column, suggestion, default."""
    schema = "missing_column string, suggestion string, default_value string"
    rows = [(r["missing_column"], r["suggestion"], r["default_value"]) for r in missing_required(df.columns)]
    return spark.createDataFrame(rows, schema)


def _warn_missing(df: DataFrame) -> None:
    for entry in missing_required(df.columns):
        hint = f"; did you mean {entry['suggestion']!r}?" if entry["suggestion"] else ""
        message = f"required column {entry['missing_column']!r} is absent{hint} Filling it with {entry['default_value']}."
        warnings.warn(message, stacklevel=3)
        log.warning(message)


def _default_for(name: str, as_of: Column) -> Column:
    if name == "event_time":
        return as_of
    dtype = REQUIRED_TYPES[name]
    if isinstance(dtype, T.StringType):
        return F.lit("0")
    return F.lit(0).cast(dtype)


def _zero_fill(c: Column) -> Column:
    """NULL and NaN become 0; every other number, negatives included, is kept."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def _ordered(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Required columns first, in their fixed order, then the extras in feed order."""
    extras = [c for c in df.columns if c not in REQUIRED_COLUMNS]
    return df.select(*[exprs[c].alias(c) for c in REQUIRED_COLUMNS], *[F.col(f"`{c}`") for c in extras])


def clean_payments(df: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Typed scoring table from a typed feed such as the Parquet payments.

    Absent required columns are added with typed defaults after a warning.
    A null ``event_time`` becomes ``as_of``; null or NaN amounts, speeds and
    distances become 0. Other columns pass unchanged, nulls included, and
    text is never trimmed or case-folded.
    """
    _warn_missing(df)
    fill = as_of_literal(as_of)
    exprs: dict[str, Column] = {}
    for name in REQUIRED_COLUMNS:
        if name not in df.columns:
            exprs[name] = _default_for(name, fill)
            continue
        c = F.col(name)
        if name == "event_time":
            exprs[name] = F.coalesce(c.try_cast("timestamp_ntz"), fill)
        elif name in NUMERIC_INPUTS:
            exprs[name] = _zero_fill(c)
        elif name == "transaction_id":
            exprs[name] = c.cast("string")
        elif name == "is_fraud":
            exprs[name] = c.cast("int")
        elif name in ("user_id", "device_id"):
            exprs[name] = c  # ids keep the type they were read with
        else:
            exprs[name] = c.cast(REQUIRED_TYPES[name])
    return _ordered(df, exprs)


def clean_csv_payments(df: DataFrame, as_of: str | dt.datetime | None = None, fill_times: bool = True) -> DataFrame:
    """Typed scoring table from an all-text CSV feed.

    Every cell equal to a missing-value token becomes NULL. Amounts, speeds
    and distances are parsed from their trimmed text (0 when missing or
    unparseable), ``user_id`` from integral text, ``event_time`` from the
    accepted layouts (``as_of`` otherwise, or NULL with ``fill_times=False``).
    Device ids and other text stay text, untrimmed; extras pass through.
    """
    _warn_missing(df)
    fill = as_of_literal(as_of)
    text = {c: parsing.na_to_null(F.col(f"`{c}`").cast("string")) for c in df.columns}
    exprs: dict[str, Column] = {}
    for name in REQUIRED_COLUMNS:
        if name not in df.columns:
            exprs[name] = _default_for(name, fill)
            continue
        c = text[name]
        if name == "event_time":
            parsed = parsing.parse_timestamp(c)
            exprs[name] = F.coalesce(parsed, fill) if fill_times else parsed
        elif name in NUMERIC_INPUTS:
            exprs[name] = F.coalesce(parsing.parse_decimal(c), F.lit(0.0))
        elif name == "user_id":
            exprs[name] = parsing.parse_integral(c)
        elif name == "is_fraud":
            exprs[name] = parsing.parse_integral(c).cast("int")
        else:
            exprs[name] = c  # text columns, device_id included
    extras = [c for c in df.columns if c not in REQUIRED_COLUMNS]
    return df.select(*[exprs[c].alias(c) for c in REQUIRED_COLUMNS], *[text[c].alias(c) for c in extras])


def parse_numeric_extras(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse text columns as numbers, NULL when missing or unparseable."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parsing.parse_decimal(F.col(c)) for c in present})


def profile_input(df: DataFrame) -> DataFrame:
    """The profiling view: amounts zero-filled, times kept with their nulls,
    the label as an integer; all other columns as read."""
    exprs = {}
    if "amount" in df.columns:
        exprs["amount"] = _zero_fill(F.col("amount"))
    if "event_time" in df.columns:
        exprs["event_time"] = F.col("event_time").try_cast("timestamp_ntz")
    if "is_fraud" in df.columns:
        exprs["is_fraud"] = F.col("is_fraud").cast("int")
    return df.withColumns(exprs)


# Parse rule of each CSV column, used by the coercion audit.
_CSV_PARSE_RULES = {
    "amount": parsing.is_decimal_text,
    "typing_sped": parsing.is_decimal_text,
    "typing_speed": parsing.is_decimal_text,
    "nav_speed": parsing.is_decimal_text,
    "geo_distance_km": parsing.is_decimal_text,
    "velocity_1h": parsing.is_decimal_text,
    "velocity_24h": parsing.is_decimal_text,
    "unique_devices_30d": parsing.is_decimal_text,
    "amount_over_user_avg": parsing.is_decimal_text,
    "user_id": parsing.is_integral_text,
    "event_time": parsing.is_timestamp_text,
}


def coercion_audit(df: DataFrame) -> DataFrame:
    """Per column of a text feed: null cells, missing-value tokens, and cells
    that fail the column's parse rule. One aggregation pass over the feed."""
    aggs = []
    for name in df.columns:
        c = F.col(f"`{name}`").cast("string")
        is_token = c.isNotNull() & parsing.is_na_token(c)
        rule = _CSV_PARSE_RULES.get(name)
        bad = (c.isNotNull() & ~parsing.is_na_token(c) & ~rule(c)) if rule else F.lit(False)
        aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(c.isNull()).alias("null_cells"),
                F.count_if(is_token).alias("token_cells"),
                F.count_if(bad).alias("bad_cells"),
            )
        )
    row = df.agg(F.array(*aggs).alias("cols"))
    return row.select(F.inline("cols")).select(
        "column_name",
        F.col("null_cells").cast("long"),
        F.col("token_cells").cast("long"),
        F.col("bad_cells").cast("long"),
    )


__all__ = [
    "NA_TOKENS",
    "REQUIRED_TYPES",
    "clean_payments",
    "clean_csv_payments",
    "coercion_audit",
    "missing_required",
    "parse_numeric_extras",
    "profile_input",
    "required_column_report",
    "resolve_as_of",
]
