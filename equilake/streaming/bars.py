"""Landed raw bars cleaned once and merged into a bar history kept by trade_date.

Each micro-batch is cleaned, merged with the stored rows of the days it touches (the latest loaded
row of a key wins) and written as a new version of those days alone. Late days are kept: there is
no watermark, because a backfill of an old day must not be dropped. A run killed at any moment
leaves all stored days readable, and replaying its batch writes the same rows again; the stream
checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators.bars import BAR_COLUMNS, clean_bars, latest_bars
from equilake.sources.tables import SCHEMAS
from equilake.sources.versions import read_newest_days, write_version

HISTORY_SCHEMA = (
    "ticker string, trade_date date, currency string, num_trades bigint, shares bigint, open double, high double,"
    " low double, close double, volume bigint, value bigint, market_cap bigint, monthly_cap bigint,"
    " loaded_at timestamp"
)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return read_newest_days(spark, history, HISTORY_SCHEMA).select(*BAR_COLUMNS)


def append_days(bars: DataFrame, history: str) -> None:
    """Store the bars of days that the history lacks altogether; stored days are never touched."""
    days = read_history(bars.sparkSession, history).select("trade_date").distinct()
    write_version(bars.join(days, "trade_date", "left_anti"), history, ["trade_date"])


def merge_batch(batch: DataFrame, history: str, board: str = "MRKT") -> None:
    """Merge one batch of raw bars into the history at ``history``."""
    cleaned = clean_bars(batch, board)
    days = cleaned.select("trade_date").distinct()
    stored = read_history(batch.sparkSession, history).join(days, "trade_date", "left_semi")
    write_version(latest_bars(stored.unionByName(cleaned)), history, ["trade_date"])


def stream_daily_bars(spark: SparkSession, landing: str, history: str, checkpoint: str,
                      files_per_batch: int | None = None, board: str = "MRKT") -> DataFrame:
    """Consume every raw-bar file landed under ``landing`` once, then return the history table.

    Runs with ``availableNow`` so a scheduled run processes what has landed and
    stops; the checkpoint makes the next run start after the last consumed file.
    """
    reader = spark.readStream.schema(SCHEMAS["raw_bars"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing)
    query = (
        source.writeStream.foreachBatch(lambda df, _batch_id: merge_batch(df, history, board))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_history(spark, history)
