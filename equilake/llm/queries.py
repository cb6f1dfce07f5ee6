"""Corpus queries ``(spark, tables_root) -> DataFrame`` that run the operators with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.decontamination import contaminated
from equilake.llm.importance import resampled
from equilake.llm.jaccard_join import near_duplicates
from equilake.llm.languages import language, train
from equilake.llm.licenses import license_notices
from equilake.llm.mixing import mixed_order
from equilake.llm.ngram_model import text_scores
from equilake.llm.pivot_search import nearest
from equilake.llm.repeats import without_repeats
from equilake.llm.sharding import balanced_shards
from equilake.llm.token_counts import token_counts as _token_counts

CONTEXT_TOKENS = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and how much of it fits a model context of 4,096 tokens."""
    counted = _documents(spark, root).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), _token_counts(F.col("text"), CONTEXT_TOKENS).alias("t"))
    return counted.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "t.fitting_chars")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    placed = balanced_shards(_documents(spark, root), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents in a mix whose sources weigh their bytes to the power 0.7, so that large ones don't drown the rest."""
    return mixed_order(_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and places found."""
    return contaminated(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the fixed phrases."""
    found = license_notices(_documents(spark, root))
    joined = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        joined("phrases.label").alias("base_labels"),
        joined("phrases.label", "notices.label").alias("labels"),
        F.coalesce(F.greatest(F.array_max("notices.sure"), F.when(F.size("phrases") > 0, 0.5)), F.lit(0.0)).alias("score"),
        "notices",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return near_duplicates(_documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under an n-gram model of nine tenths of them."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = text_scores(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts word by word."""
    return resampled(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), percent=10, seed=2024, longest=1)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus."""
    left = without_repeats(_documents(spark, root), length=100)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
