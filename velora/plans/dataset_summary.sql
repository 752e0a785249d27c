-- uses: profile_input, null_counts
SELECT CAST(count(*) AS BIGINT) AS total_records, avg(is_fraud) AS fraud_rate,
       COALESCE((SELECT string_agg(column_name, ', ' ORDER BY pos) FROM (
         SELECT column_name, CASE column_name WHEN 'transaction_id' THEN 1 WHEN 'event_time' THEN 2
           WHEN 'user_id' THEN 3 WHEN 'device_id' THEN 4 WHEN 'amount' THEN 5 WHEN 'merchant_category' THEN 6
           WHEN 'channel' THEN 7 WHEN 'payment_method' THEN 8 WHEN 'country' THEN 9 WHEN 'typing_speed' THEN 10
           WHEN 'nav_speed' THEN 11 WHEN 'geo_distance_km' THEN 12 WHEN 'is_fraud' THEN 13 WHEN 'fraud_type' THEN 14
           ELSE 15 END AS pos FROM null_counts)), '') AS missing_columns
FROM profile_input
