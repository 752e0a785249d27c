-- uses: profile_input
WITH v AS (
  SELECT 'user_id' AS column_name, 1 AS pos, CAST(user_id AS DOUBLE) AS value FROM profile_input
  UNION ALL SELECT 'device_id', 2, CAST(device_id AS DOUBLE) FROM profile_input
  UNION ALL SELECT 'amount', 3, amount FROM profile_input
  UNION ALL SELECT 'typing_speed', 4, typing_speed FROM profile_input
  UNION ALL SELECT 'nav_speed', 5, nav_speed FROM profile_input
  UNION ALL SELECT 'geo_distance_km', 6, geo_distance_km FROM profile_input
  UNION ALL SELECT 'is_fraud', 7, CAST(is_fraud AS DOUBLE) FROM profile_input
),
p AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value))
SELECT column_name, CAST(count(*) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM p GROUP BY column_name
