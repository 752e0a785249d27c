-- uses: scored_features
SELECT transaction_id, user_id, amount, merchant_category, model_score, fraud_risk_score_weighted
FROM scored_features WHERE model_score >= 0.85
ORDER BY model_score DESC, transaction_id, received_at
LIMIT 5
