-- uses: scored_features
SELECT transaction_id, received_at, user_id, model_score, is_fraud
FROM scored_features
ORDER BY model_score DESC, transaction_id, received_at
LIMIT (SELECT count(*) // 100 FROM scored_features)
