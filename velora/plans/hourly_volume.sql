-- uses: profile_input
SELECT CAST(hour(event_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS transactions
FROM profile_input WHERE event_time IS NOT NULL GROUP BY 1
