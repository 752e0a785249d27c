-- uses: build_features
WITH r AS (
  SELECT is_fraud,
    CASE WHEN typing_speed < 1 OR typing_speed > 6 THEN 2 WHEN typing_speed < 2 OR typing_speed > 4 THEN 1 ELSE 0 END AS typing,
    CASE WHEN nav_speed < 0.1 OR nav_speed > 1 THEN 2 WHEN nav_speed < 0.3 OR nav_speed > 0.6 THEN 1 ELSE 0 END AS nav,
    CASE WHEN geo_distance_km > 1000 THEN 2 WHEN geo_distance_km > 50 THEN 1 ELSE 0 END AS geo,
    CASE WHEN amount_over_user_avg > 2 THEN 2 WHEN amount_over_user_avg > 1 THEN 1 ELSE 0 END AS amount,
    CASE WHEN velocity_1h > 5 THEN 2 WHEN velocity_1h > 2 THEN 1 ELSE 0 END AS v1h,
    CASE WHEN velocity_24h > 20 THEN 1 ELSE 0 END AS v24h
  FROM build_features
),
bands AS (
  SELECT 'typing' AS rule, typing AS points, is_fraud FROM r
  UNION ALL SELECT 'nav', nav, is_fraud FROM r
  UNION ALL SELECT 'geo', geo, is_fraud FROM r
  UNION ALL SELECT 'amount', amount, is_fraud FROM r
  UNION ALL SELECT 'velocity_1h', v1h, is_fraud FROM r
  UNION ALL SELECT 'velocity_24h', v24h, is_fraud FROM r
)
SELECT rule, CAST(points AS INTEGER) AS points, CAST(count(*) AS BIGINT) AS rows, CAST(sum(is_fraud) AS BIGINT) AS frauds,
       sum(is_fraud) / count(*) AS fraud_rate
FROM bands GROUP BY rule, points
