-- uses: clean_payments
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM clean_payments),
w AS (
  SELECT a.rid,
         count(*) FILTER (WHERE b.event_time > a.event_time - INTERVAL 24 HOUR) AS d1,
         count(*) AS d7
  FROM numbered a JOIN numbered b
    ON a.user_id = b.user_id AND b.event_time > a.event_time - INTERVAL 7 DAY AND b.event_time <= a.event_time
  GROUP BY a.rid
)
SELECT transaction_id, received_at, user_id, event_time,
       CAST(COALESCE(d1, 0) AS BIGINT) AS tx_count_1d_window, CAST(COALESCE(d7, 0) AS BIGINT) AS tx_count_7d_window
FROM numbered LEFT JOIN w USING (rid)
