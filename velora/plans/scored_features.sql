-- uses: build_features, latest_model_scores
SELECT f.*, s.model_score
FROM build_features f
JOIN latest_model_scores s ON s.transaction_id = f.transaction_id AND s.model_version = 'fraud-gbt-v3'
