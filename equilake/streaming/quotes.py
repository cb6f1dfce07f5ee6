"""The latest quote per (ticker, board), kept from a stream of quote updates.

A streaming aggregation holds one state row per key (``max_by`` on
update_time, then received_at, then last price), so a late update with an
older time never replaces a newer one. Each micro-batch writes the whole table
from this state. A run that was stopped while writing replays its last batch, so
the table is complete again whatever the stop left of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.numeric import utc_timestamp
from equilake.sources.tables import SCHEMAS
from equilake.sources.versions import read_latest, write_version

LATEST_SCHEMA = (
    "ticker string, board string, update_time timestamp, received_at timestamp, last double, bid double,"
    " offer double, market_price double"
)


def latest_per_key(updates: DataFrame) -> DataFrame:
    """Newest quote per (ticker, board) by update_time, received_at, then last price."""
    payload = ["update_time", "received_at", "last", "bid", "offer", "market_price"]
    best = updates.groupBy("ticker", "board").agg(
        F.max_by(F.struct(*payload), F.struct("update_time", "received_at", "last")).alias("q")
    )
    return best.select("ticker", "board", *[F.col(f"q.{c}").alias(c) for c in payload])


def latest_quotes_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Consume landed quote updates once and keep the latest-quote table current; returns the table."""
    reader = spark.readStream.schema(SCHEMAS["quote_updates"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = reader.parquet(landing).withColumn("update_time", utc_timestamp("update_time"))
    state = latest_per_key(updates)
    query = (
        state.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _batch_id: write_version(df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, table, LATEST_SCHEMA).select(
        "ticker", "board", "update_time", "last", "bid", "offer", "market_price"
    )
