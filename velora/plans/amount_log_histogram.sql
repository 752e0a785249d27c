-- uses: profile_input
WITH v AS (SELECT log10(amount) AS value FROM profile_input WHERE amount > 0),
s AS (
  SELECT CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v
),
b AS (SELECT s.lo, s.hi, g.bin FROM s CROSS JOIN generate_series(1, 50) g(bin) WHERE s.lo IS NOT NULL),
counted AS (
  SELECT least(greatest(CAST(floor((v.value - s.lo) * 50 / (s.hi - s.lo)) AS INTEGER) + 1, 1), 50) AS bin, count(*) AS n
  FROM v CROSS JOIN s GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, pow(10, b.lo + (b.bin - 1) * (b.hi - b.lo) / 50) AS lower,
       pow(10, b.lo + b.bin * (b.hi - b.lo) / 50) AS upper, CAST(COALESCE(counted.n, 0) AS BIGINT) AS count
FROM b LEFT JOIN counted USING (bin)
UNION ALL
SELECT 0, NULL, NULL, CAST(count(*) AS BIGINT) FROM profile_input WHERE NOT (amount > 0) OR amount IS NULL
