-- uses: profile_input
WITH v AS (
  SELECT 'amount' AS feature, is_fraud, amount AS value FROM profile_input
  UNION ALL SELECT 'typing_speed', is_fraud, typing_speed FROM profile_input
  UNION ALL SELECT 'nav_speed', is_fraud, nav_speed FROM profile_input
  UNION ALL SELECT 'geo_distance_km', is_fraud, geo_distance_km FROM profile_input
),
p AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (
  SELECT feature, is_fraud, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM p GROUP BY feature, is_fraud
),
w AS (
  SELECT q.feature, q.is_fraud, q.n, q.q1, q.median, q.q3,
         least(min(p.value) FILTER (WHERE p.value >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS lower_whisker,
         greatest(max(p.value) FILTER (WHERE p.value <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS upper_whisker
  FROM q JOIN p USING (feature, is_fraud)
  GROUP BY q.feature, q.is_fraud, q.n, q.q1, q.median, q.q3
)
SELECT w.feature, w.is_fraud, CAST(w.n AS BIGINT) AS n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       CAST(count(*) FILTER (WHERE p.value < w.lower_whisker OR p.value > w.upper_whisker) AS BIGINT) AS outliers
FROM w JOIN p USING (feature, is_fraud)
GROUP BY ALL
