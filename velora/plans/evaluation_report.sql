-- uses: scored_features, pr_auc, roc_auc, precision_at_k
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(sum(is_fraud) AS BIGINT) AS positives,
       (SELECT pr_auc FROM pr_auc) AS pr_auc, (SELECT roc_auc FROM roc_auc) AS roc_auc,
       CAST(count(*) FILTER (WHERE model_score >= 0.85) AS BIGINT) AS alerts,
       avg(CAST(is_fraud AS DOUBLE)) FILTER (WHERE model_score >= 0.85) AS alert_fraud_rate,
       CAST(count(*) FILTER (WHERE model_score < 0.85 AND is_fraud = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE model_score >= 0.85 AND is_fraud = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE model_score < 0.85 AND is_fraud = 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE model_score >= 0.85 AND is_fraud = 1) AS BIGINT) AS tp,
       (SELECT k FROM precision_at_k) AS k,
       (SELECT precision_at_k FROM precision_at_k) AS precision_at_1pct,
       (SELECT top_k_threshold FROM precision_at_k) AS top_k_threshold
FROM scored_features
