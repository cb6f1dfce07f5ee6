"""Queries of the low-volatility strategy: liquidity, size, returns, volatility, ranks and the screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilake.operators import bars as B
from equilake.operators import factors as FA
from equilake.operators import portfolio as P
from equilake.operators import securities as S
from equilake.plans import base
from equilake.plans.history import (
    CLEAN_BARS_CTE, ENRICHED_CTE, INVESTABLE_CTE, MASTER_CTE, REPAIRED_CTE, _with,
)

DEFAULT_YEARS = 2.0


def returns_panel(spark: SparkSession, root: str) -> DataFrame:
    return FA.daily_returns(base.strategy_panel(spark, root))


def ranked(returns: DataFrame, years: float = DEFAULT_YEARS) -> DataFrame:
    return FA.with_cap_median(FA.volatility_rank(FA.downside_volatility(returns, years)))


def ranked_panel(spark: SparkSession, root: str, years: float = DEFAULT_YEARS) -> DataFrame:
    return ranked(returns_panel(spark, root), years)


def screen(spark: SparkSession, root: str, years: float = DEFAULT_YEARS, n: int = 40) -> DataFrame:
    return FA.low_vol_screen(ranked_panel(spark, root, years), n=n)


def rolling_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Mean volume and turnover over the trailing 50 calendar days."""
    rep = B.repair_bars(base.clean(spark, root))
    return FA.rolling_liquidity(rep).select("ticker", "trade_date", "avg_volume", "avg_turnover")


def market_cross_section(spark: SparkSession, root: str) -> DataFrame:
    """Per-date capitalisation and liquidity statistics of the investable universe."""
    return FA.market_cross_section(FA.rolling_liquidity(base.strategy_panel(spark, root)))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns and their downside part."""
    return returns_panel(spark, root).select("ticker", "trade_date", "ret", "downside")


def downside_volatility(spark: SparkSession, root: str, years: float = DEFAULT_YEARS) -> DataFrame:
    """Trailing downside volatility over the calendar lookback."""
    return FA.downside_volatility(returns_panel(spark, root), years).select(
        "ticker", "trade_date", "window_days", "vol"
    )


def volatility_rank(spark: SparkSession, root: str, years: float = DEFAULT_YEARS) -> DataFrame:
    """Per-date rank and score of downside volatility."""
    vols = FA.downside_volatility(returns_panel(spark, root), years)
    return FA.volatility_rank(vols).select("ticker", "trade_date", "vol", "rank", "score")


def low_vol_screen(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the 40 best-ranked larger-than-median securities."""
    return screen(spark, root).select("trade_date", "ticker", "rank", "vol", "market_cap")


def inverse_vol_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-volatility weights of each screened date."""
    return P.inverse_vol_weights(screen(spark, root)).select("trade_date", "ticker", "weight")


def latest_portfolio(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The current portfolio: the latest screened date's 15 best ranks with inverse-volatility weights."""
    return P.latest_portfolio(screen(spark, root), n=n)


def portfolio_of_history(history: DataFrame, n: int = 15) -> DataFrame:
    """The current portfolio from an adjusted history with asset classes and categories.

    Returns come from the fully adjusted close, so a split or dividend is none; capitalisation comes from
    unadjusted prices and share counts.
    """
    panel = B.repair_bars(S.investable_universe(history))
    return P.latest_portfolio(FA.low_vol_screen(ranked(FA.daily_returns(panel)), n=40), n=n)


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------

_PANEL = [CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE, INVESTABLE_CTE]

STRATEGY_PANEL_CTE = """
inv_filled AS (
  SELECT * REPLACE (
    coalesce(last_value(nullif(shares, 0) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(nullif(shares, 0) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS shares)
  FROM investable
),
panel0 AS (
  SELECT * REPLACE (coalesce(open, (high + low) / 2.0) AS open, coalesce(close, (high + low) / 2.0) AS close)
  FROM inv_filled
),
panel AS (
  SELECT * REPLACE (CAST(CASE WHEN market_cap = 0 THEN shares * close ELSE market_cap END AS DOUBLE) AS market_cap)
  FROM panel0
),
returns AS (
  SELECT *, least(ret, 0.0) AS downside FROM (
    SELECT *, coalesce(close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1, 0.0) AS ret
    FROM panel) r
)"""

VOL_CTE = """
vols AS (
  SELECT *, 730 AS window_days,
         CASE WHEN count(downside) OVER w >= 126 THEN stddev_samp(downside) OVER w END AS vol
  FROM returns
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date RANGE BETWEEN INTERVAL 729 DAYS PRECEDING AND CURRENT ROW)
),
ranked AS (
  SELECT *, 1 - rank / count(vol) OVER (PARTITION BY trade_date) AS score,
         sign(median(market_cap) OVER (PARTITION BY trade_date))
           * floor(abs(median(market_cap) OVER (PARTITION BY trade_date)) + 0.5) AS cap_median
  FROM (SELECT *, CASE WHEN vol IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY trade_date
                       ORDER BY vol ASC NULLS LAST, ticker) AS INTEGER) END AS rank FROM vols) v
),
screen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY rank) AS pick
    FROM ranked WHERE market_cap > cap_median AND rank IS NOT NULL AND vol > 0) s
  WHERE pick <= 40
)"""

DAILY_RETURNS_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE) + "SELECT ticker, trade_date, ret, downside FROM returns"
DOWNSIDE_VOLATILITY_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + (
    "SELECT ticker, trade_date, window_days, vol FROM vols"
)
VOLATILITY_RANK_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + (
    "SELECT ticker, trade_date, vol, rank, score FROM ranked"
)
LOW_VOL_SCREEN_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + (
    "SELECT trade_date, ticker, rank, vol, market_cap FROM screen"
)
INVERSE_VOL_WEIGHTS_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + (
    "SELECT trade_date, ticker, (1 / vol) / sum(1 / vol) OVER (PARTITION BY trade_date) AS weight FROM screen"
)
LATEST_PORTFOLIO_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + """
SELECT trade_date AS as_of, ticker, rank, vol, (1 / vol) / sum(1 / vol) OVER () AS weight
FROM screen WHERE trade_date = (SELECT max(trade_date) FROM screen) AND pick <= 15"""

LIQUIDITY_CTE = """
liq AS (
  SELECT *,
    avg(CAST(volume AS DOUBLE)) OVER w AS avg_volume,
    avg(close * CAST(volume AS DOUBLE)) OVER w AS avg_turnover
  FROM {src}
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date RANGE BETWEEN INTERVAL 49 DAYS PRECEDING AND CURRENT ROW)
)"""
ROLLING_LIQUIDITY_SQL = _with(CLEAN_BARS_CTE, REPAIRED_CTE, LIQUIDITY_CTE.format(src="repaired")) + (
    "SELECT ticker, trade_date, avg_volume, avg_turnover FROM liq"
)
_RHU = "sign({x}) * floor(abs({x}) + 0.5)"
MARKET_CROSS_SECTION_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, LIQUIDITY_CTE.format(src="panel")) + f"""
, caps AS (
  SELECT trade_date, market_cap,
         row_number() OVER (PARTITION BY trade_date ORDER BY market_cap) - 1 AS rn,
         count(*) OVER (PARTITION BY trade_date) AS n
  FROM liq WHERE market_cap IS NOT NULL
),
q AS (
  SELECT trade_date,
         max(CASE WHEN rn = floor((n - 1) * 0.7 + 0.5) THEN market_cap END) AS q70,
         max(CASE WHEN rn = floor((n - 1) * 0.9 + 0.5) THEN market_cap END) AS q90
  FROM caps GROUP BY trade_date
),
s AS (
  SELECT trade_date, median(market_cap) AS cap_median, avg(market_cap) AS cap_mean,
         median(avg_volume) AS vol_median, avg(avg_volume) AS vol_mean,
         median(avg_turnover) AS turn_median, avg(avg_turnover) AS turn_mean
  FROM liq GROUP BY trade_date
)
SELECT s.trade_date,
  {_RHU.format(x="cap_median")} AS cap_median, {_RHU.format(x="cap_mean")} AS cap_mean,
  {_RHU.format(x="q70")} AS cap_q70, {_RHU.format(x="q90")} AS cap_q90,
  {_RHU.format(x="vol_median")} AS vol_median, {_RHU.format(x="vol_mean")} AS vol_mean,
  {_RHU.format(x="turn_median")} AS turn_median, {_RHU.format(x="turn_mean")} AS turn_mean
FROM s LEFT JOIN q ON s.trade_date = q.trade_date"""
