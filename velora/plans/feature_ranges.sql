-- uses: build_features
SELECT 'amount' AS feature, min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value FROM build_features
UNION ALL SELECT 'typing_speed', min(typing_speed), max(typing_speed), avg(typing_speed) FROM build_features
UNION ALL SELECT 'nav_speed', min(nav_speed), max(nav_speed), avg(nav_speed) FROM build_features
UNION ALL SELECT 'geo_distance_km', min(geo_distance_km), max(geo_distance_km), avg(geo_distance_km) FROM build_features
UNION ALL SELECT 'fraud_risk_score_weighted', CAST(min(fraud_risk_score_weighted) AS DOUBLE),
       CAST(max(fraud_risk_score_weighted) AS DOUBLE), avg(fraud_risk_score_weighted) FROM build_features
