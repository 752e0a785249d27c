"""Corpus jobs over a data folder: each returns the full result for its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm import (
    centroids, decontamination, hamming_search, licenses, mixing, near_duplicates, ngram_trie, packing, sharding, toxicity, url_rules, warc, whitening,
)
from velora.llm.tables import stored

SHARDS = 16
TOXIC = 0.7
URL_RULES = [
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents into sixteen shards of equal row counts, each with the whole corpus's mixture of sources."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = sharding.assign_shards(documents, "source", SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by rules on its host and path."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the documents that hold passages of the benchmark, and how much of each they cover."""
    judged = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents, as tokens, into training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _held_out(folds: int) -> Column:
    """Rows kept for testing: those whose key, as text, has a CRC-32 that leaves 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents for toxicity with a machine fitted to labelled ones outside the held-out third."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~_held_out(3))
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels))
    return scored.select("doc_id", _held_out(3).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a trigram model of those outside the held-out fifth."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = ngram_trie.train(documents.where(~_held_out(5)))
    scored = ngram_trie.score_texts(documents, model)
    return scored.select("doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC records, with repeated payloads stored once, and reads the archives back."""
    back = warc.read_archives(warc.archive_pages(_table(spark, data_dir, "pages")))
    return back.select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the five nearest vectors of every fiftieth one among all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return hamming_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the licence notices in all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents to half as many words again, their sources weighted 3, 1, 2 in turn, none more than twice."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    names = sorted((r["source"] for r in documents.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    mix = mixing.mix_sources(documents, {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)})
    return mixing.words_taken(mix).join(mixing.quota_table(spark, mix.quotas), "source_no").select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitens all embeddings along their eight main axes; a row per vector and axis.

    A deviation beyond 64 bits is null here.
    """
    whitened, fitted = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    whitened = stored(whitened, "whitened")
    error = whitening.identity_error(whitened, len(fitted.variances))
    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.variances]).cast("array<double>")
    entries = whitened.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return entries.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all embeddings around sixteen centroids in three rounds."""
    vectors, centres = centroids.cluster_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    inertia = {r["cluster"]: int(r["total"]) for r in vectors.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [(k, inertia.get(k, 0), sum(inertia.values()), ",".join(map(str, c))) for k, c in enumerate(centres.tolist())]
    table = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, components string")
    # One row per centroid.
    return vectors.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256"))
