"""Column names, window lengths and thresholds shared by the operators."""

from __future__ import annotations

# The thirteen columns every scoring feed must carry, in this order.
REQUIRED_COLUMNS = [
    "transaction_id", "event_time", "user_id", "device_id", "amount",
    "merchant_category", "channel", "payment_method", "country",
    "typing_speed", "nav_speed", "geo_distance_km", "is_fraud",
]

# Numeric inputs that cleaning fills with 0 when missing or NaN.
NUMERIC_INPUTS = ["amount", "typing_speed", "nav_speed", "geo_distance_km"]
TEXT_INPUTS = ["transaction_id", "merchant_category", "channel", "payment_method", "country"]

# Derived feature columns, in output order.
DERIVED_COLUMNS = [
    "hour", "dayofweek", "is_weekend", "tx_count_1d", "tx_count_7d",
    "avg_amount_30d", "amount_over_user_avg", "amount_over_user_avg_log1p",
    "is_amount_5x_user_avg", "unique_devices_30d", "velocity_1h", "velocity_24h",
    "fraud_risk_score_weighted", "log_amount",
]

# Model inputs, in the order the model sees them.
NUMERIC_FEATURES = [
    "log_amount", "hour", "dayofweek", "is_weekend", "typing_speed", "nav_speed",
    "tx_count_1d", "tx_count_7d", "avg_amount_30d", "amount_over_user_avg_log1p",
    "is_amount_5x_user_avg", "fraud_risk_score_weighted", "unique_devices_30d",
]
CATEGORICAL_FEATURES = ["channel", "payment_method", "country", "merchant_category"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

MICROS_PER_SECOND = 1_000_000
HOUR = 3600 * MICROS_PER_SECOND
DAY = 24 * HOUR

AMOUNT_RATIO_EPS = 1e-6
ALERT_THRESHOLD = 0.85
SERVING_MODEL = "fraud-gbt-v3"
SHADOW_MODEL = "fraud-gbt-v4-shadow"

# Cells that the CSV reader treats as missing (the pandas default NA tokens).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "-NaN", "nan", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Default width of the time buckets that split a user's history across tasks.
DEFAULT_BUCKET_MICROS = 7 * DAY
