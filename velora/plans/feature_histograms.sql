-- uses: build_features
WITH v AS (
  SELECT 'velocity_1h' AS feature, CAST(velocity_1h AS DOUBLE) AS value FROM build_features
  UNION ALL SELECT 'velocity_24h', CAST(velocity_24h AS DOUBLE) FROM build_features
  UNION ALL SELECT 'unique_devices_30d', CAST(unique_devices_30d AS DOUBLE) FROM build_features
),
s AS (
  SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v WHERE value IS NOT NULL GROUP BY feature
),
b AS (SELECT s.feature, s.lo, s.hi, g.bin FROM s CROSS JOIN generate_series(1, 30) g(bin)),
counted AS (
  SELECT v.feature, least(greatest(CAST(floor((v.value - s.lo) * 30 / (s.hi - s.lo)) AS INTEGER) + 1, 1), 30) AS bin,
         count(*) AS n
  FROM v JOIN s USING (feature) WHERE v.value IS NOT NULL GROUP BY 1, 2
)
SELECT b.feature, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / 30 AS lower,
       b.lo + b.bin * (b.hi - b.lo) / 30 AS upper, CAST(COALESCE(counted.n, 0) AS BIGINT) AS count
FROM b LEFT JOIN counted USING (feature, bin)
