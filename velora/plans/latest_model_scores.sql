-- Latest non-null call per transaction and model version; ties by the larger score id.
SELECT transaction_id, model_version, model_score, scored_at, score_id, calls
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                               ORDER BY scored_at DESC, score_id DESC) AS rn,
         count(*) OVER (PARTITION BY transaction_id, model_version) AS calls
  FROM model_scores WHERE model_score IS NOT NULL
) WHERE rn = 1
