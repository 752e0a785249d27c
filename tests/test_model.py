"""The fraud classifier: probabilities, save and load, unseen and missing categories."""

import math

from pyspark.sql import functions as F

from velora.operators import features, model
from velora.plans.features import build_features


def test_model_scores_round_trip_and_unseen_categories(spark, sf0001, scratch_dir):
    matrix = features.model_feature_matrix(build_features(spark, sf0001), ("transaction_id", "received_at", "is_fraud"))
    fitted = model.train_model(matrix)
    path = model.save_model(fitted, scratch_dir + "/model")
    before = {r["transaction_id"] + str(r["received_at"]): r["model_score"]
              for r in model.score_model(fitted, matrix, ["transaction_id", "received_at"]).collect()}
    after = model.score_model(model.load_model(path), matrix, ["transaction_id", "received_at"]).collect()
    assert len(after) == matrix.count()
    for r in after:
        assert 0.0 <= r["model_score"] <= 1.0
        assert math.isclose(r["model_score"], before[r["transaction_id"] + str(r["received_at"])])
    # Categories never seen in training, and missing ones, still score.
    odd = matrix.limit(3).withColumns({"channel": F.lit("carrier-pigeon"), "country": F.lit(None).cast("string")})
    scored = model.score_model(model.load_model(path), odd).collect()
    assert len(scored) == 3 and all(0.0 <= r["model_score"] <= 1.0 for r in scored)
