"""Queries over the bar history: cleaning, filling, repair, coverage, securities and renames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equilake.operators import bars as B
from equilake.operators import securities as S
from equilake.plans import base
from equilake.sources.tables import read_table

# ---- reference SQL fragments (DuckDB dialect) --------------------------------------------

# NaN is recognised through its text form: DuckDB folds isnan() away using Parquet min/max statistics.
CLEAN_BARS_CTE = """
clean_bars AS (
  SELECT ticker, trade_date, currency, num_trades, shares, open, high, low, close,
         volume, value, market_cap, monthly_cap, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY loaded_at DESC, num_trades DESC, close DESC NULLS LAST,
                                          currency DESC NULLS LAST, shares DESC NULLS LAST, open DESC NULLS LAST,
                                          high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
                                          value DESC NULLS LAST, market_cap DESC NULLS LAST,
                                          monthly_cap DESC NULLS LAST) AS rn
    FROM (
      SELECT ticker, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date, currency,
             num_trades, shares, open, high, low, close,
             CASE WHEN CAST(volume AS VARCHAR) = 'nan' THEN 0 ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume,
             CASE WHEN CAST(value AS VARCHAR) = 'nan' THEN 0 ELSE TRY_CAST(trunc(value) AS BIGINT) END AS value,
             CASE WHEN CAST(market_cap AS VARCHAR) = 'nan' THEN 0 ELSE TRY_CAST(trunc(market_cap) AS BIGINT) END AS market_cap,
             CASE WHEN CAST(monthly_cap AS VARCHAR) = 'nan' THEN 0 ELSE TRY_CAST(trunc(monthly_cap) AS BIGINT) END AS monthly_cap,
             loaded_at
      FROM raw_bars
      WHERE board = 'MRKT' AND num_trades IS NOT NULL AND num_trades <> 0
    ) t
    WHERE trade_date IS NOT NULL
  ) r
  WHERE rn = 1
)"""

MASTER_CTE = """
attrs_latest AS (
  SELECT ticker, title, max(value) AS value
  FROM (SELECT *, rank() OVER (PARTITION BY ticker, title ORDER BY pos DESC) AS r FROM security_attrs) a
  WHERE r = 1
  GROUP BY ticker, title
),
master AS (
  SELECT ticker,
         max(CASE WHEN title = 'Полное наименование' THEN value END) AS name,
         max(CASE WHEN title = 'Вид/категория ценной бумаги' THEN value END) AS category,
         max(CASE WHEN title = 'Код типа инструмента' THEN value END) AS type,
         max(CASE WHEN title = 'Типа инструмента' THEN value END) AS asset_class,
         max(CASE WHEN title = 'Номер государственной регистрации' THEN value END) AS reg_number,
         max(CASE WHEN title = 'Код эмитента' THEN value END) AS issuer_code,
         coalesce(max(CASE WHEN title = 'ISIN код' THEN value END),
                  max(CASE WHEN title = 'Код ценной бумаги' THEN value END), ticker) AS isin
  FROM attrs_latest GROUP BY ticker
)"""

ENRICHED_CTE = """
enriched AS (
  SELECT b.*, m.category, m.type, m.asset_class, m.isin
  FROM clean_bars b LEFT JOIN master m ON b.ticker = m.ticker
)"""

FILLED_CTE = """
filled AS (
  SELECT * REPLACE (
    coalesce(last_value(nullif(shares, 0) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(nullif(shares, 0) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS shares)
  FROM clean_bars
)"""

REPAIRED_CTE = FILLED_CTE + """,
repaired0 AS (
  SELECT * REPLACE (coalesce(open, (high + low) / 2.0) AS open, coalesce(close, (high + low) / 2.0) AS close)
  FROM filled
),
repaired AS (
  SELECT * REPLACE (CAST(CASE WHEN market_cap = 0 THEN shares * close ELSE market_cap END AS DOUBLE) AS market_cap)
  FROM repaired0
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CLEAN_BARS_SQL = _with(CLEAN_BARS_CTE) + "SELECT * FROM clean_bars"
# Days whose landed response has at most one row are dropped before cleaning.
DAILY_BARS_INGEST_SQL = _with("""
answered_raw AS (
  SELECT * FROM raw_bars
  WHERE trade_date IN (SELECT trade_date FROM raw_bars GROUP BY trade_date HAVING count(*) >= 2)
)""", CLEAN_BARS_CTE.replace("FROM raw_bars", "FROM answered_raw")) + "SELECT * FROM clean_bars"
FILL_SHARES_SQL = _with(CLEAN_BARS_CTE, FILLED_CTE) + "SELECT ticker, trade_date, shares FROM filled"
REPAIR_BARS_SQL = _with(CLEAN_BARS_CTE, REPAIRED_CTE) + (
    "SELECT ticker, trade_date, open, close, shares, market_cap FROM repaired"
)
SECURITY_MASTER_SQL = _with(MASTER_CTE) + "SELECT * FROM master"
ENRICH_BARS_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE) + (
    "SELECT ticker, trade_date, close, shares, category, type, asset_class, isin FROM enriched"
)
INVESTABLE_CTE = """
investable AS (
  SELECT * FROM enriched
  WHERE asset_class = 'Акции' AND category <> 'Акция привилегированная ' AND NOT regexp_matches(ticker, 'RM|RX')
)"""
INVESTABLE_UNIVERSE_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE, INVESTABLE_CTE) + (
    "SELECT ticker, trade_date, close, category FROM investable"
)
DIVIDEND_UNIVERSE_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE) + """
, eq AS (
  SELECT isin, split_part(ticker, '-', 1) AS base,
         CASE WHEN strpos(ticker, '-') > 0 THEN substr(ticker, strpos(ticker, '-') + 1) ELSE '' END AS suffix
  FROM enriched WHERE asset_class = 'Акции'
)
SELECT DISTINCT 'isin' AS kind, isin AS value FROM eq WHERE suffix NOT IN ('RM', 'RX') AND isin IS NOT NULL
UNION
SELECT DISTINCT 'ticker' AS kind, base AS value FROM eq WHERE suffix NOT IN ('RM', 'RX') AND base IS NOT NULL"""

RENAMES_CTE = """
renames AS (
  SELECT isin, p_ticker AS old_ticker, ticker AS new_ticker, trade_date AS rename_date
  FROM (
    SELECT isin, ticker, trade_date, category, shares,
           lag(ticker) OVER w AS p_ticker, lag(trade_date) OVER w AS p_date,
           lag(category) OVER w AS p_category, lag(shares) OVER w AS p_shares
    FROM enriched
    WHERE isin IS NOT NULL AND shares IS NOT NULL AND shares <> 0
    WINDOW w AS (PARTITION BY isin ORDER BY trade_date, ticker)
  ) x
  WHERE ticker <> p_ticker AND trade_date > p_date AND category = p_category AND shares = p_shares
)"""
TICKER_RENAMES_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE, RENAMES_CTE) + "SELECT * FROM renames"
CANONICAL_CTE = """
canon_map AS (
  SELECT isin, arg_max(new_ticker, rename_date) AS canonical FROM renames GROUP BY isin
),
canonical AS (
  SELECT e.* REPLACE (coalesce(c.canonical, e.ticker) AS ticker), e.ticker AS original_ticker
  FROM enriched e LEFT JOIN canon_map c ON e.isin = c.isin
)"""
CANONICAL_TICKERS_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE, RENAMES_CTE, CANONICAL_CTE) + (
    "SELECT ticker, original_ticker, trade_date, isin, close FROM canonical"
)
DUPLICATE_KEYS_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE, RENAMES_CTE, CANONICAL_CTE) + (
    "SELECT ticker, trade_date, count(*) AS n FROM canonical GROUP BY ticker, trade_date HAVING count(*) > 1"
)
MISSING_SESSIONS_SQL = _with(CLEAN_BARS_CTE) + """
SELECT CAST(d AS DATE) AS trade_date
FROM (SELECT unnest(generate_series((SELECT min(trade_date) FROM clean_bars), DATE '2024-12-30', INTERVAL 1 DAY)) AS d) s
WHERE isodow(d) <= 5
  AND CAST(d AS DATE) NOT IN (SELECT trade_date FROM clean_bars)
  AND CAST(d AS DATE) NOT IN (SELECT trade_date FROM closure_days)"""


# ---- queries -----------------------------------------------------------------------------

def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """One typed market-wide bar per ticker and trading day."""
    return base.clean(spark, root)


def daily_bars_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of the days whose landed response has more than one row."""
    return B.daily_bars_ingest(read_table(spark, root, "raw_bars"))


def fill_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share counts filled from the ticker's neighbouring bars."""
    return B.fill_shares(base.clean(spark, root)).select("ticker", "trade_date", "shares")


def repair_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars with repaired open, close and capitalisation."""
    return B.repair_bars(base.clean(spark, root)).select("ticker", "trade_date", "open", "close", "shares", "market_cap")


# Reference SQL (DuckDB dialect): per (ticker, title) the value of the greatest
# pos (ties to the greater value), folded into one map per ticker.
SECURITY_ATTRIBUTES_SQL = """
WITH latest AS (
  SELECT ticker, title, value FROM (
    SELECT ticker, title, value,
           row_number() OVER (PARTITION BY ticker, title ORDER BY pos DESC, value DESC NULLS LAST) AS rn
    FROM security_attrs) a
  WHERE rn = 1
)
SELECT ticker, map_from_entries(list({'k': title, 'v': value} ORDER BY title)) AS attrs
FROM latest GROUP BY ticker"""


def security_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One title-to-value map per ticker."""
    return S.security_attributes(read_table(spark, root, "security_attrs"))


def security_master(spark: SparkSession, root: str) -> DataFrame:
    """The security master, one row per ticker."""
    return base.master(spark, root)


def enrich_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars with category, type, class and ISIN."""
    return base.enriched(spark, root).select(
        "ticker", "trade_date", "close", "shares", "category", "type", "asset_class", "isin"
    )


def investable_universe(spark: SparkSession, root: str) -> DataFrame:
    """Bars of ordinary equities."""
    return S.investable_universe(base.enriched(spark, root)).select("ticker", "trade_date", "close", "category")


def dividend_universe(spark: SparkSession, root: str) -> DataFrame:
    """ISINs and base tickers whose dividends are collected."""
    return S.dividend_universe(base.enriched(spark, root))


def ticker_renames(spark: SparkSession, root: str) -> DataFrame:
    """Rename events detected from the bar history."""
    return S.ticker_renames(base.enriched(spark, root))


def canonical(spark: SparkSession, root: str) -> DataFrame:
    bars = base.enriched(spark, root)
    return S.canonical_tickers(bars, S.ticker_renames(bars))


def canonical_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every bar of a renamed ISIN under its latest ticker."""
    return canonical(spark, root).select("ticker", "original_ticker", "trade_date", "isin", "close")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, trade_date) keys that repeat after renames."""
    from equilake.operators.quality import duplicate_keys as dup

    return dup(canonical(spark, root), ["ticker", "trade_date"])


def missing_sessions(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Weekdays without stored bars that are not known closures."""
    return B.missing_sessions(base.clean(spark, root), read_table(spark, root, "closure_days"), as_of=as_of)


def pending_keys(spark: SparkSession, root: str) -> DataFrame:
    """Tickers without attributes and dividend ISINs without instruments."""
    return S.pending_keys(
        base.clean(spark, root),
        read_table(spark, root, "security_attrs"),
        S.dividend_universe(base.enriched(spark, root)),
        read_table(spark, root, "instruments"),
    )


PENDING_KEYS_SQL = _with(CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE) + """
, eq AS (
  SELECT isin, CASE WHEN strpos(ticker, '-') > 0 THEN substr(ticker, strpos(ticker, '-') + 1) ELSE '' END AS suffix
  FROM enriched WHERE asset_class = 'Акции'
)
SELECT DISTINCT 'ticker' AS kind, ticker AS value FROM clean_bars
WHERE ticker NOT IN (SELECT ticker FROM security_attrs WHERE ticker IS NOT NULL)
UNION
SELECT DISTINCT 'isin' AS kind, isin AS value FROM eq
WHERE suffix NOT IN ('RM', 'RX') AND isin IS NOT NULL
  AND isin NOT IN (SELECT isin FROM instruments WHERE isin IS NOT NULL)"""
