-- uses: profile_input
WITH counts AS (
  SELECT count(*) AS total_rows,
         count(transaction_id) AS c1, count(event_time) AS c2, count(user_id) AS c3, count(device_id) AS c4,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS c5,
         count(merchant_category) AS c6, count(channel) AS c7, count(payment_method) AS c8, count(country) AS c9,
         count(*) FILTER (WHERE typing_speed IS NOT NULL AND NOT isnan(typing_speed)) AS c10,
         count(*) FILTER (WHERE nav_speed IS NOT NULL AND NOT isnan(nav_speed)) AS c11,
         count(*) FILTER (WHERE geo_distance_km IS NOT NULL AND NOT isnan(geo_distance_km)) AS c12,
         count(is_fraud) AS c13, count(fraud_type) AS c14, count(received_at) AS c15
  FROM profile_input
),
cols(column_name, position, data_type) AS (VALUES
  ('transaction_id', 1, 'string'), ('event_time', 2, 'timestamp_ntz'), ('user_id', 3, 'bigint'),
  ('device_id', 4, 'bigint'), ('amount', 5, 'double'), ('merchant_category', 6, 'string'),
  ('channel', 7, 'string'), ('payment_method', 8, 'string'), ('country', 9, 'string'),
  ('typing_speed', 10, 'double'), ('nav_speed', 11, 'double'), ('geo_distance_km', 12, 'double'),
  ('is_fraud', 13, 'int'), ('fraud_type', 14, 'string'), ('received_at', 15, 'timestamp_ntz'))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type,
       CAST([c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15][position] AS BIGINT) AS non_null,
       CAST(total_rows AS BIGINT) AS total_rows, CAST(15 AS INTEGER) AS total_columns
FROM cols, counts
