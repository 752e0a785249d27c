-- uses: scored_features
WITH th AS (SELECT CAST(CAST(k AS DECIMAL(4,2)) / 20 AS DOUBLE) AS threshold FROM range(0, 21) t(k))
SELECT th.threshold,
       CAST(count(*) FILTER (WHERE s.model_score >= th.threshold AND s.is_fraud = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE s.model_score >= th.threshold AND s.is_fraud = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE s.model_score < th.threshold AND s.is_fraud = 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE s.model_score < th.threshold AND s.is_fraud = 0) AS BIGINT) AS tn,
       CASE WHEN count(*) FILTER (WHERE s.model_score >= th.threshold) > 0 THEN
         count(*) FILTER (WHERE s.model_score >= th.threshold AND s.is_fraud = 1)
         / count(*) FILTER (WHERE s.model_score >= th.threshold) END AS precision,
       CASE WHEN count(*) FILTER (WHERE s.is_fraud = 1) > 0 THEN
         count(*) FILTER (WHERE s.model_score >= th.threshold AND s.is_fraud = 1)
         / count(*) FILTER (WHERE s.is_fraud = 1) END AS recall
FROM th CROSS JOIN scored_features s
GROUP BY th.threshold
