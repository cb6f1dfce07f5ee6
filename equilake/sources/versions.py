"""Tables kept as versions, so that a run killed at any moment loses no stored row.

Every write goes to a folder of its own, ``version=N``, and nothing stored is ever rewritten. Spark marks
a folder as complete in the last step of a write, and readers take complete versions only: until that
step they see the table as it was. Superseded versions stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, path: str) -> dict[int, set[str]]:
    """Names found in each version's folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")]
    return {int(p.getName().removeprefix("version=")): {s.getPath().getName() for s in files.listStatus(p)} for p in found}


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions that hold rows, oldest first."""
    return sorted(n for n, names in _versions(spark, path).items() if "_SUCCESS" in names and any(not name.startswith(("_", ".")) for name in names))


def write_version(table: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Write ``table`` as the next version. A second writer at the same time fails instead of mixing its rows in."""
    number = max(_versions(table.sparkSession, path), default=0) + 1
    laid_out = table.hint("rebalance", *partition_cols) if partition_cols else table
    laid_out.write.mode("errorifexists").partitionBy(*partition_cols).parquet(f"{path}/version={number}")


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest complete version of a table that is written whole; empty if there is none."""
    versions = complete_versions(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1]}") if versions else spark.createDataFrame([], schema)


def read_newest_days(spark: SparkSession, path: str, schema: str, day: str = "trade_date") -> DataFrame:
    """A table written day by day: each day's rows come from the latest complete version that holds the day.

    Which version that is follows from folder names alone; there is one row per stored day to decide on.
    Without any version the table is empty.
    """
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, version int").option("basePath", path).parquet(*(f"{path}/version={n}" for n in versions))
    if len(versions) > 1:
        newest = stored.groupBy(day).agg(F.max("version").alias("version"))
        stored = stored.join(newest, [day, "version"], "left_semi")
    return stored.drop("version")
