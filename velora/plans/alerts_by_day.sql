-- uses: scored_features
SELECT CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS alerts,
       CAST(sum(is_fraud) AS BIGINT) AS frauds, sum(is_fraud) / count(*) AS precision
FROM scored_features WHERE model_score >= 0.85
GROUP BY 1
