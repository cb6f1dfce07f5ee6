"""Numbers for the rows of a sorted table, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.session import cut_lineage

_IN_PART = (1 << 33) - 1


def numbered(table: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """Add each row's place in the given order, from 1. Equal rows take neighbouring numbers.

    Rows are range-partitioned and sorted within partitions; only the count of each partition
    goes through one task. Equal keys are told apart by where they were read, so that even a
    key with most of the rows is spread.
    """
    keyed = table.select("*", F.monotonically_increasing_id().alias("_read"))
    keys = [*order, F.col("_read")]
    ranged = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read")
    stored = cut_lineage(ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PART)).alias("_at")))
    counts = stored.groupBy("_part").count()
    before = counts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return stored.join(F.broadcast(before), "_part").select(*(F.col(f"`{c}`") for c in table.columns), (F.col("_before") + F.col("_at") + 1).alias(name))
