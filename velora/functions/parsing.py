"""Lenient parsing of text cells into numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velora.config import NA_TOKENS

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integral text, optionally with a zero fraction such as "123.0".
INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

# Accepted event-time layouts, as text patterns.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_DATETIME_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,9}$"
US_DATETIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_na_token(c: Column) -> Column:
    """True when the cell is exactly one of the missing-value tokens."""
    return c.isin(*NA_TOKENS)


def na_to_null(c: Column) -> Column:
    """Missing-value tokens become NULL; every other cell is kept as written."""
    return F.when(is_na_token(c), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column) -> Column:
    """Trim leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_decimal_text(c: Column) -> Column:
    return F.coalesce(strip(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """Decimal text as a double; NULL when missing or unparseable."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def is_integral_text(c: Column) -> Column:
    return F.coalesce(strip(c).rlike(INTEGRAL_PATTERN), F.lit(False))


def parse_integral(c: Column) -> Column:
    """Integral text such as '123' or '123.0' as a bigint; NULL otherwise."""
    s = strip(c)
    return F.when(s.rlike(INTEGRAL_PATTERN), F.regexp_replace(s, r"\.0*$", "").try_cast("long"))


def parse_timestamp(c: Column) -> Column:
    """Text in one of the accepted layouts as ``TIMESTAMP_NTZ``; NULL otherwise.

    Layouts: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` with an optional
    fraction, ``MM/dd/yyyy HH:mm`` and ``yyyy-MM-dd`` (midnight). Impossible
    dates such as February 30 give NULL rather than an error.
    """
    iso = F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz")
    return (
        F.when(c.rlike(ISO_DATETIME) | c.rlike(ISO_DATETIME_FRACTION) | c.rlike(ISO_DATE), iso)
        .when(c.rlike(US_DATETIME), F.try_to_timestamp(c, F.lit("MM/dd/yyyy HH:mm")).cast("timestamp_ntz"))
    )


def is_timestamp_text(c: Column) -> Column:
    return F.coalesce(parse_timestamp(c).isNotNull(), F.lit(False))


# Amounts from here on do not go into exact sums, whose types thousands of larger ones could fill.
LARGEST_EXACT = 1e12
# They are summed in this unit instead, so that no sum passes the largest double.
FAR_UNIT = 1e20


def exact_part(amount: Column) -> Column:
    """The amount as an exact decimal, or 0 where it is too large for one."""
    return F.when(F.abs(amount) < LARGEST_EXACT, amount).otherwise(F.lit(0.0)).cast("decimal(38,10)")


def is_far(amount: Column) -> Column:
    """1 for an amount that ``exact_part`` leaves out, else 0."""
    return F.when(F.abs(amount) >= LARGEST_EXACT, 1).otherwise(0).cast("long")


def far_part(amount: Column) -> Column:
    """What ``exact_part`` leaves out, in units of ``FAR_UNIT``; infinity counts as the largest double."""
    largest = F.lit(1.7976931348623157e308)
    return F.when(F.abs(amount) >= LARGEST_EXACT, F.greatest(F.least(amount, largest), -largest) / FAR_UNIT).otherwise(F.lit(0.0))


def joined_mean(exact: Column, far: Column, far_rows: Column, rows: Column) -> Column:
    """The mean of ``rows`` amounts from their exact sum and, if there are any, the sum of the far ones."""
    mean = F.try_divide(exact.cast("double"), rows)
    return F.when(far_rows > 0, mean + F.try_divide(far, rows) * FAR_UNIT).otherwise(mean)
