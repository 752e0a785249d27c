"""Training and applying the fraud classifier with Spark MLlib.

The pipeline indexes and one-hot encodes the four categorical inputs
(NULL and unseen values get their own slot), assembles them with the
thirteen numeric inputs and fits a seeded gradient-boosted tree model.
Training is distributed by MLlib; scoring is a plain transformation, so
the model ships to the executors and stays in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Cut between training and test rows: models learn from earlier payments only.
DEFAULT_SPLIT = "2026-05-01 00:00:00"


def fraud_pipeline(seed: int = 42, max_iter: int = 40, max_depth: int = 5) -> Pipeline:
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}__vec" for c in CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[f"{c}__num" for c in NUMERIC_FEATURES] + encoded, outputCol="features",
                        handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", seed=seed, maxIter=max_iter,
                      maxDepth=max_depth, stepSize=0.1),
    ]
    return Pipeline(stages=stages)


def _numeric_inputs(matrix: DataFrame) -> DataFrame:
    """Double copies of the numeric inputs for the assembler, NULL as 0; inputs stay as they are."""
    return matrix.withColumns({f"{c}__num": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES})


def train_model(matrix: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the pipeline on labelled model-input rows."""
    data = _numeric_inputs(matrix).withColumn("label", F.col("is_fraud").cast("double")).persist()
    try:
        return fraud_pipeline(seed).fit(data)
    finally:
        data.unpersist()


def score_model(model: PipelineModel, matrix: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``model_score``, the fraud probability, to every row; no row is dropped."""
    cols = keep if keep is not None else matrix.columns
    out = model.transform(_numeric_inputs(matrix))
    return out.select(*[F.col(f"`{c}`") for c in cols],
                      vector_to_array("probability")[1].alias("model_score"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
