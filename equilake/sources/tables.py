"""Typed reads of the landed tables.

Every input has a declared schema, so reads never infer types and Spark can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_LEVEL = T.ArrayType(_struct(("units", _L), ("nano", _I)))

SCHEMAS: dict[str, T.StructType] = {
    "raw_bars": _struct(
        ("ticker", _S), ("board", _S), ("currency", _S), ("trade_date", _S),
        ("num_trades", _L), ("shares", _L), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
        ("open_value", _D), ("close_value", _D), ("volume", _D), ("value", _D),
        ("market_cap", _D), ("monthly_cap", _D), ("loaded_at", _TS),
    ),
    "quote_updates": _struct(
        ("ticker", _S), ("board", _S), ("update_time", _S), ("received_at", _TS),
        ("last", _D), ("bid", _D), ("offer", _D), ("market_price", _D),
    ),
    "security_attrs": _struct(("ticker", _S), ("pos", _I), ("name", _S), ("title", _S), ("value", _S)),
    "instruments": _struct(
        ("instrument_id", _S), ("isin", _S), ("ticker", _S), ("board", _S), ("lot", _I), ("pos", _I),
    ),
    "payloads": _struct(("kind", _S), ("request_key", _S), ("page", _I), ("body", _S), ("fetched_at", _TS)),
    "reference_payloads": _struct(("kind", _S), ("request_key", _S), ("page", _I), ("body", _S), ("fetched_at", _TS)),
    "feed_c_pages": _struct(("ticker", _S), ("fetched_at", _TS), ("html", _S)),
    "fx_rates": _struct(("currency", _S), ("rate_date", _DATE), ("rate", _D)),
    "closure_days": _struct(("trade_date", _DATE), ("reason", _S)),
    "order_books": _struct(
        ("instrument_id", _S), ("taken_at", _TS), ("bids", _LEVEL), ("asks", _LEVEL),
        ("limit_ok", _B), ("market_ok", _B), ("api_ok", _B),
    ),
    "accounts": _struct(("account_id", _L), ("portfolio_id", _S), ("hedged", _B), ("capital", _D)),
    "published_weights": _struct(("portfolio_id", _S), ("as_of", _DATE), ("ticker", _S), ("weight", _D)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
