-- uses: profile_input
SELECT CAST(hour(event_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(is_fraud) AS BIGINT) AS frauds, sum(is_fraud) / count(*) AS fraud_rate
FROM profile_input WHERE event_time IS NOT NULL GROUP BY 1
