-- uses: clean_payments
SELECT user_id, event_time, CAST(count(*) AS BIGINT) AS rows
FROM clean_payments WHERE user_id IS NOT NULL GROUP BY user_id, event_time HAVING count(*) >= 2
