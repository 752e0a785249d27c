-- uses: scored_features
SELECT CAST(count(*) FILTER (WHERE model_score < 0.85 AND is_fraud = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE model_score >= 0.85 AND is_fraud = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE model_score < 0.85 AND is_fraud = 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE model_score >= 0.85 AND is_fraud = 1) AS BIGINT) AS tp
FROM scored_features
