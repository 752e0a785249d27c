-- uses: profile_input, box_stats_by_class
WITH v AS (
  SELECT transaction_id, received_at, 'amount' AS feature, is_fraud, amount AS value FROM profile_input
  UNION ALL SELECT transaction_id, received_at, 'typing_speed', is_fraud, typing_speed FROM profile_input
  UNION ALL SELECT transaction_id, received_at, 'nav_speed', is_fraud, nav_speed FROM profile_input
  UNION ALL SELECT transaction_id, received_at, 'geo_distance_km', is_fraud, geo_distance_km FROM profile_input
)
SELECT v.transaction_id, v.received_at, v.feature, v.is_fraud, v.value
FROM v JOIN box_stats_by_class b USING (feature, is_fraud)
WHERE v.value IS NOT NULL AND NOT isnan(v.value) AND (v.value < b.lower_whisker OR v.value > b.upper_whisker)
