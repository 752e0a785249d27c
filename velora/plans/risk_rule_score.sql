-- uses: build_features
SELECT transaction_id, received_at,
  CAST(CASE WHEN typing_speed < 1 OR typing_speed > 6 THEN 2 WHEN typing_speed < 2 OR typing_speed > 4 THEN 1 ELSE 0 END AS INTEGER) AS typing_points,
  CAST(CASE WHEN nav_speed < 0.1 OR nav_speed > 1 THEN 2 WHEN nav_speed < 0.3 OR nav_speed > 0.6 THEN 1 ELSE 0 END AS INTEGER) AS nav_points,
  CAST(CASE WHEN geo_distance_km > 1000 THEN 2 WHEN geo_distance_km > 50 THEN 1 ELSE 0 END AS INTEGER) AS geo_points,
  CAST(CASE WHEN amount_over_user_avg > 2 THEN 2 WHEN amount_over_user_avg > 1 THEN 1 ELSE 0 END AS INTEGER) AS amount_points,
  CAST(CASE WHEN velocity_1h > 5 THEN 2 WHEN velocity_1h > 2 THEN 1 ELSE 0 END AS INTEGER) AS velocity_1h_points,
  CAST(CASE WHEN velocity_24h > 20 THEN 1 ELSE 0 END AS INTEGER) AS velocity_24h_points,
  fraud_risk_score_weighted
FROM build_features
