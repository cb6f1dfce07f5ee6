"""Sinks and stores: partitioned Parquet tables, CSV publications and dimension upserts.

Writes use dynamic partition overwrite, so rewriting one day, one
configuration or one portfolio version replaces only its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _dynamic(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` to Parquet under ``path``, replacing only the partitions present in ``df``.

    Rows are first shuffled by the partition columns, so a partition value becomes
    one file instead of one small file per task. Adaptive execution splits a value
    that is too large for one task.
    """
    _dynamic(df.hint("rebalance", *partition_cols)).partitionBy(*partition_cols).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data: a data file or a partition folder, not only metadata.

    A write with dynamic partition overwrite leaves its ``_SUCCESS`` marker
    outside the table root, so the marker alone cannot be relied on.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def upsert_in_place(spark: SparkSession, path: str, fetched: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the rows of ``fetched`` whose key the dimension table at ``path`` lacks, and return the table.

    Stored rows are never rewritten, so an interrupted run loses none of them
    and the next one adds what is still missing.
    """
    columns = fetched.columns
    new = fetched
    if table_exists(spark, path):
        stored = spark.read.schema(fetched.schema).parquet(path)
        new = fetched.join(stored.select(*key).distinct(), list(key), "left_anti").select(columns)
    new.write.mode("append").parquet(path)
    return spark.read.schema(fetched.schema).parquet(path)


def write_csv(df: DataFrame, path: str, partition_cols: Sequence[str] = (), encoding: str = "UTF-8") -> None:
    """CSV with a header line, optionally one folder per partition value."""
    if partition_cols:
        df = df.repartition(*[F.col(c) for c in partition_cols])
    w = _dynamic(df).option("header", True).option("encoding", encoding)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("encoding", encoding).csv(path)


def results_store(metrics: DataFrame, curves: DataFrame, path: str) -> None:
    """Backtest metrics and curves as two Parquet tables partitioned by config_id.

    Rerunning one configuration replaces only that configuration's rows.
    """
    write_partitioned(metrics, f"{path}/metrics", ["config_id"])
    write_partitioned(curves, f"{path}/curves", ["config_id"])


def read_results(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    metrics = spark.read.parquet(f"{path}/metrics")
    curves = spark.read.parquet(f"{path}/curves")
    return metrics, curves.select("config_id", "trade_date", "nav")


def keep_versions(df: DataFrame, keys: Sequence[str], version_col: str, n: int = 2) -> DataFrame:
    """The ``n`` latest values of ``version_col`` per ``keys`` (for publications that keep one previous copy)."""
    versions = df.select(*keys, version_col).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    latest = versions.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") <= n)
    return df.join(latest, [*keys, version_col])
