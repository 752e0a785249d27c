-- Profiling view: amounts zero-filled, times and other columns as read.
SELECT transaction_id, event_time, user_id, device_id,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
       merchant_category, channel, payment_method, country, typing_speed, nav_speed, geo_distance_km,
       CAST(is_fraud AS INTEGER) AS is_fraud, fraud_type, received_at
FROM payments
