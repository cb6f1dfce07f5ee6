"""Shared building blocks of the named queries: the cleaned bars, the master and the strategy panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators import bars as B
from equilake.operators import securities as S
from equilake.sources.tables import read_table


def clean(spark: SparkSession, root: str) -> DataFrame:
    return B.clean_bars(read_table(spark, root, "raw_bars"))


def master(spark: SparkSession, root: str) -> DataFrame:
    return S.security_master(S.security_attributes(read_table(spark, root, "security_attrs")))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return S.enrich_bars(clean(spark, root), master(spark, root))


def strategy_panel(spark: SparkSession, root: str) -> DataFrame:
    """Investable bars with repaired prices and capitalisation; ``close_adj`` is the repaired close.

    The universe filter runs before the per-ticker windows: class, category
    and ticker are fixed per ticker, so filtering first is equivalent and
    saves the windows for tickers that are dropped anyway.
    """
    inv = S.investable_universe(enriched(spark, root))
    return B.repair_bars(inv).withColumn("close_adj", F.col("close"))
