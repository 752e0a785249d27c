-- uses: clean_payments
-- Feature table by brute force: every window is a range self-join on the user.
WITH numbered AS MATERIALIZED (
  SELECT *, row_number() OVER () AS rid FROM clean_payments
),
hist AS (
  SELECT a.rid,
         count(*) FILTER (WHERE b.event_time > a.event_time - INTERVAL 1 HOUR) AS velocity_1h,
         count(*) FILTER (WHERE b.event_time > a.event_time - INTERVAL 24 HOUR) AS velocity_24h,
         avg(b.amount) FILTER (WHERE b.event_time > a.event_time - INTERVAL 30 DAY) AS avg_amount_30d,
         count(DISTINCT b.device_id) AS unique_devices_30d
  FROM numbered a JOIN numbered b
    ON a.user_id = b.user_id
   AND b.event_time >= a.event_time - INTERVAL 30 DAY AND b.event_time <= a.event_time
  GROUP BY a.rid
),
positioned AS (
  SELECT rid,
         CASE WHEN user_id IS NOT NULL THEN row_number() OVER (
           PARTITION BY user_id ORDER BY event_time, transaction_id, received_at) END AS tx_count
  FROM numbered
),
joined AS (
  SELECT n.*, p.tx_count,
         COALESCE(h.velocity_1h, 0) AS velocity_1h, COALESCE(h.velocity_24h, 0) AS velocity_24h,
         COALESCE(h.avg_amount_30d, 0.0) AS avg_amount_30d, COALESCE(h.unique_devices_30d, 0) AS unique_devices_30d
  FROM numbered n JOIN positioned p USING (rid) LEFT JOIN hist h USING (rid)
),
ratios AS (
  SELECT *, CASE WHEN avg_amount_30d + 0.000001 <> 0 THEN amount / (avg_amount_30d + 0.000001) END AS ratio
  FROM joined
)
SELECT transaction_id, event_time, user_id, device_id, amount, merchant_category, channel,
       payment_method, country, typing_speed, nav_speed, geo_distance_km, is_fraud, fraud_type, received_at,
       CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(isodow(event_time) - 1 AS INTEGER) AS dayofweek,
       CAST(CASE WHEN isodow(event_time) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(tx_count AS BIGINT) AS tx_count_1d, CAST(tx_count AS BIGINT) AS tx_count_7d,
       avg_amount_30d,
       ratio AS amount_over_user_avg,
       CASE WHEN ratio > -1 THEN ln(1 + ratio) END AS amount_over_user_avg_log1p,
       CAST(CASE WHEN ratio > 5 THEN 1 ELSE 0 END AS INTEGER) AS is_amount_5x_user_avg,
       CAST(unique_devices_30d AS BIGINT) AS unique_devices_30d,
       CAST(velocity_1h AS BIGINT) AS velocity_1h, CAST(velocity_24h AS BIGINT) AS velocity_24h,
       CAST(
         (CASE WHEN typing_speed < 1 OR typing_speed > 6 THEN 2 WHEN typing_speed < 2 OR typing_speed > 4 THEN 1 ELSE 0 END)
       + (CASE WHEN nav_speed < 0.1 OR nav_speed > 1 THEN 2 WHEN nav_speed < 0.3 OR nav_speed > 0.6 THEN 1 ELSE 0 END)
       + (CASE WHEN geo_distance_km > 1000 THEN 2 WHEN geo_distance_km > 50 THEN 1 ELSE 0 END)
       + (CASE WHEN ratio > 2 THEN 2 WHEN ratio > 1 THEN 1 ELSE 0 END)
       + (CASE WHEN velocity_1h > 5 THEN 2 WHEN velocity_1h > 2 THEN 1 ELSE 0 END)
       + (CASE WHEN velocity_24h > 20 THEN 1 ELSE 0 END) AS INTEGER) AS fraud_risk_score_weighted,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
FROM ratios
