-- uses: clean_payments
WITH n AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE transaction_id IS NULL) AS c1, count(*) FILTER (WHERE event_time IS NULL) AS c2,
         count(*) FILTER (WHERE user_id IS NULL) AS c3, count(*) FILTER (WHERE device_id IS NULL) AS c4,
         count(*) FILTER (WHERE amount IS NULL) AS c5, count(*) FILTER (WHERE merchant_category IS NULL) AS c6,
         count(*) FILTER (WHERE channel IS NULL) AS c7, count(*) FILTER (WHERE payment_method IS NULL) AS c8,
         count(*) FILTER (WHERE country IS NULL) AS c9, count(*) FILTER (WHERE typing_speed IS NULL) AS c10,
         count(*) FILTER (WHERE nav_speed IS NULL) AS c11, count(*) FILTER (WHERE geo_distance_km IS NULL) AS c12,
         count(*) FILTER (WHERE is_fraud IS NULL) AS c13, count(*) FILTER (WHERE fraud_type IS NULL) AS c14,
         count(*) FILTER (WHERE received_at IS NULL) AS c15,
         count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS ids,
         count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices, avg(is_fraud) AS fraud_rate
  FROM clean_payments
)
SELECT CAST(rows AS BIGINT) AS total_records,
       CAST(c1+c2+c3+c4+c5+c6+c7+c8+c9+c10+c11+c12+c13+c14+c15 AS BIGINT) AS missing_values,
       CAST((c1>0)::INT+(c2>0)::INT+(c3>0)::INT+(c4>0)::INT+(c5>0)::INT+(c6>0)::INT+(c7>0)::INT+(c8>0)::INT
            +(c9>0)::INT+(c10>0)::INT+(c11>0)::INT+(c12>0)::INT+(c13>0)::INT+(c14>0)::INT+(c15>0)::INT AS BIGINT) AS missing_columns,
       CAST(rows - ids AS BIGINT) AS duplicate_transactions,
       CAST(users AS BIGINT) AS unique_users, CAST(devices AS BIGINT) AS unique_devices, fraud_rate
FROM n
