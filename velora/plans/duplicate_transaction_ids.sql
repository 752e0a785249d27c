SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT received_at) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS amounts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM payments GROUP BY transaction_id HAVING count(*) >= 2
