-- uses: scored_features
SELECT transaction_id, received_at, model_score,
       CAST(CASE WHEN model_score >= 0.85 THEN 1 ELSE 0 END AS INTEGER) AS selected_flag
FROM scored_features
