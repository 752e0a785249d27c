-- uses: build_features
WITH s AS (SELECT CAST(fraud_risk_score_weighted AS DOUBLE) AS score, is_fraud FROM build_features),
ranked AS (SELECT is_fraud, rank() OVER (ORDER BY score) AS r0, count(*) OVER (PARTITION BY score) AS ties FROM s),
roc AS (
  SELECT sum(is_fraud) AS P, count(*) - sum(is_fraud) AS N,
         sum(CASE WHEN is_fraud = 1 THEN r0 + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum
  FROM ranked
),
pts AS (
  SELECT t.score, count(*) FILTER (WHERE s.is_fraud = 1) AS tp, count(*) AS k
  FROM (SELECT DISTINCT score FROM s) t JOIN s ON s.score >= t.score GROUP BY t.score
),
curve AS (
  SELECT tp / k AS precision, tp / (SELECT P FROM roc) AS recall, score FROM pts
  UNION ALL SELECT 1.0, 0.0, NULL
),
steps AS (
  SELECT precision, recall, lag(precision) OVER (ORDER BY score DESC NULLS FIRST) AS pp,
         lag(recall) OVER (ORDER BY score DESC NULLS FIRST) AS pr
  FROM curve
)
SELECT CAST(P + N AS BIGINT) AS rows, CAST(P AS BIGINT) AS positives,
       CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * N) END AS roc_auc,
       CASE WHEN P > 0 AND N > 0 THEN (SELECT sum((recall - pr) * (precision + pp) / 2) FROM steps WHERE pr IS NOT NULL) END AS pr_auc
FROM roc
