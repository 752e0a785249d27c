-- uses: build_features
SELECT transaction_id, received_at, is_fraud, COALESCE(log_amount, 0.0) AS log_amount, hour, dayofweek, is_weekend,
       typing_speed, nav_speed, COALESCE(tx_count_1d, 0) AS tx_count_1d, COALESCE(tx_count_7d, 0) AS tx_count_7d,
       avg_amount_30d, COALESCE(amount_over_user_avg_log1p, 0.0) AS amount_over_user_avg_log1p,
       is_amount_5x_user_avg, fraud_risk_score_weighted, unique_devices_30d,
       channel, payment_method, country, merchant_category
FROM build_features
