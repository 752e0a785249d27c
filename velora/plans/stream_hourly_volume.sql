SELECT date_trunc('hour', event_time) AS window_start, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS frauds,
       CAST(sum(CAST(CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS DECIMAL(38,10))) AS DOUBLE) AS amount_total
FROM payments WHERE event_time IS NOT NULL GROUP BY 1
