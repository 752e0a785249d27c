-- uses: clean_payments
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM clean_payments),
w AS (
  SELECT a.rid, count(*) AS n
  FROM numbered a JOIN numbered b
    ON a.user_id = b.user_id AND b.event_time > a.event_time - INTERVAL 30 DAY AND b.event_time <= a.event_time
  GROUP BY a.rid
)
SELECT transaction_id, received_at, user_id, event_time, CAST(COALESCE(n, 0) AS BIGINT) AS velocity_30d
FROM numbered LEFT JOIN w USING (rid)
