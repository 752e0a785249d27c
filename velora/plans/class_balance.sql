-- uses: profile_input
SELECT is_fraud, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM profile_input GROUP BY is_fraud
