-- uses: scored_features
SELECT *, CAST(1 AS INTEGER) AS selected_flag FROM scored_features WHERE model_score >= 0.85
