-- uses: build_features, latest_model_scores
-- Serving and shadow scores on the payments both versions have scored.
WITH s AS (SELECT l.model_version AS grp, l.model_score AS score, f.is_fraud
    FROM build_features f JOIN latest_model_scores l ON l.transaction_id = f.transaction_id
    WHERE l.model_version IN ('fraud-gbt-v3', 'fraud-gbt-v4-shadow')
      AND f.transaction_id IN (SELECT transaction_id FROM latest_model_scores
                               WHERE model_version IN ('fraud-gbt-v3', 'fraud-gbt-v4-shadow')
                               GROUP BY transaction_id HAVING count(DISTINCT model_version) = 2)),
ranked AS (SELECT grp, is_fraud, rank() OVER (PARTITION BY grp ORDER BY score) AS r0,
           count(*) OVER (PARTITION BY grp, score) AS ties FROM s),
roc AS (SELECT grp, sum(is_fraud) AS P, count(*) - sum(is_fraud) AS N,
        sum(CASE WHEN is_fraud = 1 THEN r0 + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM ranked GROUP BY grp),
pts AS (SELECT t.grp, t.score, count(*) FILTER (WHERE s.is_fraud = 1) AS tp, count(*) AS k
        FROM (SELECT DISTINCT grp, score FROM s) t JOIN s ON s.grp = t.grp AND s.score >= t.score
        GROUP BY t.grp, t.score),
curve AS (SELECT p.grp, p.score, p.tp / p.k AS precision, CASE WHEN r.P > 0 THEN p.tp / r.P END AS recall
          FROM pts p JOIN roc r USING (grp)
          UNION ALL SELECT grp, NULL, 1.0, 0.0 FROM roc),
steps AS (SELECT grp, precision, recall,
                 lag(precision) OVER (PARTITION BY grp ORDER BY score DESC NULLS FIRST) AS pp,
                 lag(recall) OVER (PARTITION BY grp ORDER BY score DESC NULLS FIRST) AS pr
          FROM curve),
pr AS (SELECT grp, sum((recall - pr) * (precision + pp) / 2) AS pr_auc FROM steps WHERE pr IS NOT NULL GROUP BY grp),
alerts AS (SELECT grp, count(*) FILTER (WHERE score >= 0.85) AS alerts,
                  avg(CAST(is_fraud AS DOUBLE)) FILTER (WHERE score >= 0.85) AS alert_precision
           FROM s GROUP BY grp)
SELECT r.grp AS model_version, CAST(r.P + r.N AS BIGINT) AS rows, CAST(r.P AS BIGINT) AS positives,
       CASE WHEN r.P > 0 AND r.N > 0 THEN (r.rank_sum - r.P * (r.P + 1) / 2.0) / (r.P * r.N) END AS roc_auc,
       CASE WHEN r.P > 0 AND r.N > 0 THEN pr.pr_auc END AS pr_auc,
       CAST(a.alerts AS BIGINT) AS alerts, a.alert_precision
FROM roc r JOIN alerts a USING (grp) LEFT JOIN pr USING (grp)
