"""Landed API responses (JSON and XML bodies) turned into typed rows.

Responses arrive as rows ``(kind, request_key, page, body, fetched_at)``. A page
landed twice counts once, the latest fetch winning. All parsing is done by
Spark's JSON and XML expressions inside the tasks; no body is brought to the
driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions.numeric import utc_timestamp

BLOCKS_SCHEMA = "map<string, array<map<string, string>>>"

FEED_A_SCHEMA = (
    "struct<isinCode: string, securCode: string, id: bigint, securityName: string, exDividendDate: string,"
    " recordDate: string, size: double, closingPrice: double, rate: double, currency: string,"
    " previousDividends: array<struct<id: bigint, securityName: string, exDividendDate: string,"
    " recordDate: string, size: double, closingPrice: double, rate: double, currency: string>>>"
)

FEED_B_SCHEMA = (
    "struct<dividends: array<struct<dividend_net: struct<currency: string, units: bigint, nano: int>,"
    " close_price: struct<units: bigint, nano: int>, payment_date: string, declared_date: string,"
    " last_buy_date: string, record_date: string>>>"
)

CATALOG_SCHEMA = (
    "data struct<rows: struct<row: array<struct<_indexid: string, _shortname: string, _from: string,"
    " _till: string>>>>"
)

# Kinds of exchange reference responses that are loaded as pass-through tables.
REFERENCE_KINDS = ("code_list", "board_securities", "listing_history", "ticker_changes", "archive_links",
                   "split_history", "column_dictionary", "board_snapshot")


def latest_pages(payloads: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """One row per (kind, request_key, page): the latest fetch of that page."""
    rows = payloads if kinds is None else payloads.filter(F.col("kind").isin(list(kinds)))
    best = rows.groupBy("kind", "request_key", "page").agg(F.max(F.struct("fetched_at", "body")).alias("b"))
    return best.select("kind", "request_key", "page", F.col("b.body").alias("body"), F.col("b.fetched_at").alias("fetched_at"))


def _iso_date(text: F.Column) -> F.Column:
    return F.try_to_date(F.substring_index(text, "T", 1), "yyyy-MM-dd")


def _has_nested_records(body: F.Column) -> F.Column:
    """Whether an object inside the body's blocks opens another object or list, whatever its texts say."""
    structure = F.regexp_replace(body, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    return F.regexp_like(structure, F.lit(r"(?s)^\s*\{.*\{[^{}\[\]]*[\[{]"))


def payload_rows(payloads: DataFrame, kind: str, block: str | None = None) -> DataFrame:
    """Records of block-shaped bodies (block name -> list of flat records), one row each.

    Without ``block``, each request's block is the one with the most records on
    its lowest page, ignoring names that contain a dot (cursor blocks); a tie
    goes to the later key in the body. A body whose records hold nested
    objects or lists is not block-shaped and yields nothing.
    """
    pages = latest_pages(payloads, [kind]).withColumn("blocks", F.from_json("body", BLOCKS_SCHEMA))
    pages = pages.filter(F.col("blocks").isNotNull() & ~_has_nested_records(F.col("body")))
    if block is None:
        first = pages.groupBy("request_key").agg(F.min_by(F.struct("blocks", "body"), "page").alias("f"))
        keys = first.select(
            "request_key", F.col("f.blocks").alias("blocks"),
            F.posexplode(F.json_object_keys(F.col("f.body"))).alias("kpos", "block"),
        ).filter(~F.col("block").contains("."))
        keys = keys.withColumn("n", F.size(F.try_element_at(F.col("blocks"), F.col("block"))))
        chosen = keys.filter(F.col("n") >= 0).groupBy("request_key").agg(
            F.max_by("block", F.struct("n", "kpos")).alias("block")
        )
        pages = pages.join(chosen, "request_key")
    else:
        pages = pages.withColumn("block", F.lit(block))
    recs = pages.select(
        "request_key", "page", "block",
        F.posexplode(F.coalesce(F.try_element_at(F.col("blocks"), F.col("block")),
                                F.array().cast("array<map<string,string>>"))).alias("pos", "fields"),
    )
    return recs.select("request_key", "page", "pos", "block", "fields")


def field(name: str) -> F.Column:
    """A record field of ``payload_rows`` as text (null when absent)."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def candle_sessions(payloads: DataFrame, probe_tickers: Sequence[str] | None = None) -> DataFrame:
    """Weekdays on which any probe ticker has a daily candle."""
    rows = payload_rows(payloads, "candles")
    if probe_tickers is not None:
        rows = rows.filter(F.col("request_key").isin(list(probe_tickers)))
    day = F.try_to_date(F.substring(field("begin"), 1, 10), "yyyy-MM-dd")
    return rows.select(day.alias("trade_date")).filter(
        F.col("trade_date").isNotNull() & (F.weekday("trade_date") < 5)
    ).distinct()


def index_history(payloads: DataFrame, index_id: str = "ZXMAIN") -> DataFrame:
    """Daily closing level of one index; a date on several pages is taken from the highest page."""
    rows = payload_rows(payloads, "index").filter(field("SECID") == index_id)
    typed = rows.select(
        F.try_to_date(field("TRADEDATE"), "yyyy-MM-dd").alias("trade_date"),
        field("CLOSE").try_cast("double").alias("close"),
        "page",
    ).filter(F.col("trade_date").isNotNull())
    return typed.groupBy("trade_date").agg(F.max_by("close", "page").alias("close"))


def index_catalog(payloads: DataFrame) -> DataFrame:
    """Every index of the XML catalogue with its life span, ordered by start date."""
    docs = latest_pages(payloads, ["index_catalog"])
    rows = docs.select(F.explode(F.from_xml("body", CATALOG_SCHEMA)["data"]["rows"]["row"]).alias("r"))
    out = rows.select(
        F.col("r._indexid").alias("index_id"),
        F.col("r._shortname").alias("short_name"),
        F.try_to_date(F.col("r._from"), "yyyy-MM-dd").alias("valid_from"),
        F.try_to_date(F.col("r._till"), "yyyy-MM-dd").alias("valid_to"),
    )
    return out.orderBy("valid_from", "index_id")


def nested_dividends(payloads: DataFrame) -> DataFrame:
    """Feed A: the head dividend (pos 0) and each earlier dividend (pos 1, 2, ...) of every document.

    Documents with a top-level ``displayOptions`` key are skipped. The field
    ``exDividendDate`` is the last day to buy.
    """
    docs = latest_pages(payloads, ["feed_a"]).filter(
        ~F.array_contains(F.json_object_keys("body"), "displayOptions")
    )
    d = docs.select(F.from_json("body", FEED_A_SCHEMA).alias("d")).select("d.*")
    head = F.when(
        F.col("exDividendDate").isNotNull(),
        F.array(F.struct(F.col("securityName"), F.col("exDividendDate"), F.col("recordDate"), F.col("size"),
                         F.col("closingPrice"), F.col("rate"), F.col("currency"))),
    ).otherwise(F.array())
    prev = F.transform(
        F.coalesce(F.col("previousDividends"), F.array()),
        lambda p: F.struct(p["securityName"].alias("securityName"), p["exDividendDate"].alias("exDividendDate"),
                           p["recordDate"].alias("recordDate"), p["size"].alias("size"),
                           p["closingPrice"].alias("closingPrice"), p["rate"].alias("rate"),
                           p["currency"].alias("currency")),
    )
    rows = d.select(
        F.col("isinCode").alias("isin"), F.col("securCode").alias("ticker"),
        F.posexplode(F.concat(head, prev)).alias("i", "e"),
        F.size(head).alias("has_head"),
    )
    pos = F.when(F.col("has_head") == 1, F.col("i")).otherwise(F.col("i") + 1)
    return rows.select(
        "isin", "ticker", pos.cast("int").alias("pos"), F.col("e.securityName").alias("name"),
        _iso_date(F.col("e.exDividendDate")).alias("last_buy_date"),
        _iso_date(F.col("e.recordDate")).alias("record_date"),
        F.col("e.size").alias("amount"), F.col("e.closingPrice").alias("close"),
        F.col("e.rate").alias("yield"), F.col("e.currency").alias("currency"),
    )


def broker_dividends(payloads: DataFrame, as_of: dt.date = dt.date(2024, 12, 31), lookback_days: int = 10950) -> DataFrame:
    """Feed B: one row per dividend entry with fixed-point money and four UTC timestamps.

    Entries declared before ``as_of - lookback_days`` are dropped.
    """
    docs = latest_pages(payloads, ["feed_b"])
    rows = docs.select(
        F.col("request_key").alias("instrument_id"),
        F.posexplode(F.coalesce(F.from_json("body", FEED_B_SCHEMA)["dividends"], F.array())).alias("pos", "e"),
    )

    def ts(name: str) -> F.Column:
        return utc_timestamp(F.regexp_replace(F.col(f"e.{name}"), "Z$", ""), "yyyy-MM-dd'T'HH:mm:ss")

    out = rows.select(
        "instrument_id", F.col("pos").cast("int").alias("pos"),
        F.col("e.dividend_net.currency").alias("currency"),
        F.col("e.dividend_net.units").alias("amount_units"), F.col("e.dividend_net.nano").alias("amount_nano"),
        F.col("e.close_price.units").alias("close_units"), F.col("e.close_price.nano").alias("close_nano"),
        ts("payment_date").alias("payment_date"), ts("declared_date").alias("declared_date"),
        ts("last_buy_date").alias("last_buy_date"), ts("record_date").alias("record_date"),
    )
    cutoff = F.lit(as_of - dt.timedelta(days=lookback_days)).cast("timestamp")
    return out.filter(F.col("declared_date").isNull() | (F.col("declared_date") >= cutoff))


def reference_table(payloads: DataFrame, kinds: Sequence[str] = REFERENCE_KINDS) -> DataFrame:
    """Pass-through exchange reference tables (code lists, listings, changeovers, published splits,
    column dictionary) as (kind, request_key, page, pos, fields) rows; callers type the fields."""
    parts = [payload_rows(payloads, k).withColumn("kind", F.lit(k)) for k in kinds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "request_key", "page", "pos", "fields")
