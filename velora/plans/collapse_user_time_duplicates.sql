-- uses: transaction_velocity
SELECT user_id, event_time, CAST(trunc(avg(velocity_1h)) AS BIGINT) AS velocity_1h,
       CAST(trunc(avg(velocity_24h)) AS BIGINT) AS velocity_24h, CAST(count(*) AS BIGINT) AS rows
FROM transaction_velocity WHERE user_id IS NOT NULL GROUP BY user_id, event_time
