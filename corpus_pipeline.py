"""The corpus pipeline: raw documents become a clean, mixed and sharded training set.

Each stage takes all documents that the one before it kept. ``run`` writes every stage's
result as Parquet in the shared folder and reads it back, so a lost executor costs no more
than the stage at hand. Stages take documents read from Parquet and tell them apart by where
they are stored, so null and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.llm.decontamination import contaminated
from equilake.llm.jaccard_join import near_duplicates
from equilake.llm.languages import UNDETERMINED, has_letter, language, train
from equilake.llm.mixing import mixed_order
from equilake.llm.sharding import balanced_shards
from equilake.session import cut_lineage

N_SHARDS = 8
#: More rows than a file holds.
FILE_ROWS = 1 << 40


def _rows(docs: DataFrame) -> DataFrame:
    """``row, doc``: every stored document with a number of its own, whatever its id. Numbers rise in stored order."""
    path = F.col("_metadata.file_path")
    files = sorted((r[0] for r in docs.select(path).distinct().collect()), key=lambda name: (len(name), name))
    first = docs.sparkSession.createDataFrame([(name, n * FILE_ROWS) for n, name in enumerate(files)], "file string, first long")
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), path.alias("file"), F.col("_metadata.row_index").alias("at"))
    return found.join(F.broadcast(first), "file").select((F.col("first") + F.col("at")).alias("row"), "doc")


def _by_row(rows: DataFrame) -> DataFrame:
    """The documents as the operators take them, with the row number for an id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter."""
    model = train(docs)
    found = docs.withColumn("found", language(F.col("text"), model))
    # Without labels to learn from, the model can't name any language; that says nothing against a text.
    return found.filter((F.col("found.lang_pred") != UNDETERMINED) | has_letter(F.col("text"))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    rows = _rows(docs)
    groups = near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("row"), "component_id")
    named = groups.join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
    kept = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("least")).select("least.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = _rows(docs)
    found = contaminated(_by_row(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that keeps the sources' weights throughout; all stay."""
    rows = _rows(docs)
    order = mixed_order(_by_row(rows)).select(F.col("doc_id").alias("row"), F.struct("slot", "place").alias("turn"))
    return rows.join(order, "row").repartitionByRange("turn").sortWithinPartitions("turn").select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard, and its slot within the shard. Slots follow the stored order, so every shard is mixed."""
    rows = _rows(docs)
    file = F.floor(F.col("row") / FILE_ROWS)
    shards = cut_lineage(balanced_shards(_by_row(rows), N_SHARDS).select(F.col("doc_id").alias("row"), "shard")).withColumn("file", file)
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - F.col("count")
    starts = shards.groupBy("shard", "file").count().select("shard", "file", earlier.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "file").orderBy("row")) - 1
    places = shards.withColumn("within", within).join(F.broadcast(starts), ["shard", "file"]).select("row", "shard", (F.col("start") + F.col("within")).alias("slot"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(places, "row").select(*kept, "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
