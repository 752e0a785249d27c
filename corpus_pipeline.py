"""Prepares a training corpus: toxic, repeated and benchmark documents go, the rest is packed.

``run(spark, data_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from a
data folder. Each stage's result is written to the shared folder before the next
one starts, so a lost executor costs one stage at most. Other columns of the
documents pass through unchanged, whatever their names; an empty table gives one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm import decontamination, near_duplicates, packing, toxicity
from velora.llm.queries import TOXIC
from velora.llm.tables import digest, free_name, small_batches, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that score below the threshold; the model learns from their labels.

    A null or empty text scores as the model's bias alone, and equal rows alike.
    """
    small_batches(spark)
    machine = toxicity.train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, machine, score=free_name(docs, "toxicity"), below=TOXIC).select(*docs.columns)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Names a row by its id and text, so that only repeated rows share a name; gives the name's column too."""
    row = free_name(docs, "row")
    return docs.withColumn(row, digest("doc_id", "text")), row


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one of repeated rows.

    Null and empty texts are one group.
    """
    rows, row = _keyed(docs)
    kept = near_duplicates.near_duplicates(rows, key=row).where(F.col(row) == F.col("class_id")).select(row)
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents of which less than a twentieth is benchmark text; those without words are kept."""
    rows, row = _keyed(docs)
    judged = decontamination.contamination(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key=row)
    return rows.join(judged.where("contaminated").select(row), row, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2048 tokens; a row per piece, with its token ids.

    A document without text is its end token alone.
    """
    small_batches(spark)
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
