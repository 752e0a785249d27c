-- uses: build_features
SELECT fraud_risk_score_weighted AS risk_score, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(is_fraud) AS BIGINT) AS frauds, sum(is_fraud) / count(*) AS fraud_rate
FROM build_features GROUP BY 1
