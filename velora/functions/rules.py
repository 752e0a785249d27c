"""The six behavioural risk rules, each awarding 0, 1 or 2 points.

Bands are open intervals with the thresholds of the scoring job; a null
input scores 0 points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _points(two: Column, one: Column | None = None) -> Column:
    expr = F.when(two, 2)
    if one is not None:
        expr = expr.when(one, 1)
    return expr.otherwise(0).cast("int")


def typing_points(x: Column) -> Column:
    """2 below 1 or above 6 keystrokes per second; 1 below 2 or above 4."""
    return _points((x < 1) | (x > 6), (x < 2) | (x > 4))


def nav_points(x: Column) -> Column:
    """2 below 0.1 or above 1; 1 below 0.3 or above 0.6."""
    return _points((x < 0.1) | (x > 1), (x < 0.3) | (x > 0.6))


def geo_points(x: Column) -> Column:
    """2 beyond 1000 km from the usual location; 1 beyond 50 km."""
    return _points(x > 1000, x > 50)


def amount_points(ratio: Column) -> Column:
    """2 above twice the 30-day average; 1 above the average."""
    return _points(ratio > 2, ratio > 1)


def velocity_1h_points(n: Column) -> Column:
    """2 above five payments in the hour; 1 above two."""
    return _points(n > 5, n > 2)


def velocity_24h_points(n: Column) -> Column:
    """1 above twenty payments in 24 hours."""
    return F.when(n > 20, 1).otherwise(0).cast("int")


RULES = {
    "typing": ("typing_speed", typing_points),
    "nav": ("nav_speed", nav_points),
    "geo": ("geo_distance_km", geo_points),
    "amount": ("amount_over_user_avg", amount_points),
    "velocity_1h": ("velocity_1h", velocity_1h_points),
    "velocity_24h": ("velocity_24h", velocity_24h_points),
}


def rule_points() -> dict[str, Column]:
    """``{rule}_points`` expression for each rule, over the feature columns."""
    return {f"{name}_points": fn(F.col(src)) for name, (src, fn) in RULES.items()}


def risk_score() -> Column:
    """Plain sum of the six rule scores, 0 to 11."""
    total = None
    for expr in rule_points().values():
        total = expr if total is None else total + expr
    return total.cast("int")
