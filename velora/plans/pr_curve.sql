-- uses: scored_features
WITH totals AS (SELECT sum(is_fraud) AS P FROM scored_features),
thresholds AS (SELECT DISTINCT model_score AS threshold FROM scored_features)
SELECT t.threshold,
       CAST(count(*) FILTER (WHERE s.is_fraud = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE s.is_fraud = 0) AS BIGINT) AS fp,
       count(*) FILTER (WHERE s.is_fraud = 1) / count(*) AS precision,
       CASE WHEN max(totals.P) > 0 THEN count(*) FILTER (WHERE s.is_fraud = 1) / max(totals.P) END AS recall
FROM thresholds t JOIN scored_features s ON s.model_score >= t.threshold, totals
GROUP BY t.threshold
UNION ALL
SELECT NULL, 0, 0, 1.0, 0.0
