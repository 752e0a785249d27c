-- Cleaned payments: null times become the fill time, null or NaN numbers 0.
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id,
       COALESCE(event_time, TIMESTAMP '2026-07-01 00:00:00') AS event_time,
       user_id, device_id,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
       merchant_category, channel, payment_method, country,
       CASE WHEN typing_speed IS NULL OR isnan(typing_speed) THEN 0.0 ELSE typing_speed END AS typing_speed,
       CASE WHEN nav_speed IS NULL OR isnan(nav_speed) THEN 0.0 ELSE nav_speed END AS nav_speed,
       CASE WHEN geo_distance_km IS NULL OR isnan(geo_distance_km) THEN 0.0 ELSE geo_distance_km END AS geo_distance_km,
       CAST(is_fraud AS INTEGER) AS is_fraud, fraud_type, received_at
FROM payments
