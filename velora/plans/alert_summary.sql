-- uses: scored_features
SELECT CAST(count(*) FILTER (WHERE model_score >= 0.85) AS BIGINT) AS alerts,
       avg(CAST(is_fraud AS DOUBLE)) FILTER (WHERE model_score >= 0.85) AS alert_fraud_rate
FROM scored_features
