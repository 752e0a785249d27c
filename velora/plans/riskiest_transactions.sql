-- uses: build_features
SELECT transaction_id, received_at, user_id, event_time, amount, velocity_1h, velocity_24h,
       amount_over_user_avg, fraud_risk_score_weighted
FROM build_features
ORDER BY fraud_risk_score_weighted DESC, transaction_id, received_at
LIMIT 100
