"""Queries that follow published portfolios: client orders, the real track record, and names the order sheet leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators import backtest as BT
from equilake.operators import listings as L
from equilake.operators import portfolio as P
from equilake.operators import rebalancing as RB
from equilake.plans import reference as REF
from equilake.plans import trading as T
from equilake.plans.feeds import _DIV_BASE, PAYLOAD_ROWS_CTE, QUOTES_INGEST_SQL, dividend_adjust
from equilake.plans.history import _with, canonical
from equilake.plans.strategy import ROLLING_LIQUIDITY_SQL, rolling_liquidity, screen
from equilake.session import cut_lineage
from equilake.sources import payloads as PL
from equilake.sources.tables import read_table


def rebalance_orders(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell orders that bring every client account to its portfolio's current version."""
    orders, _ = RB.rebalance_orders(read_table(spark, root, "accounts"), T._weights(spark, root), T._quotes(spark, root))
    return orders


def order_sheet_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Screened stocks that the order sheet leaves out, with the reason."""
    day = P.latest_group(screen(spark, root).select("trade_date", "ticker", "rank", "vol"))
    return RB.untradable_candidates(day, read_table(spark, root, "instruments"), P.book_mid_price(read_table(spark, root, "order_books")))


def published_track_record(spark: SparkSession, root: str, index_id: str = "ZXMAIN", capital: float = BT.CAPITAL) -> DataFrame:
    """Daily value of each portfolio as it was published, beside the benchmark index on the same days."""
    bars = cut_lineage(dividend_adjust(spark, root).select("ticker", "trade_date", F.col("open_adj").alias("open")))
    held = cut_lineage(RB.adopted_versions(T._weights(spark, root)))
    panel = BT.holding_panel(held, BT.forward_open_gain(bars), bars.agg(F.max("trade_date").alias("end_date")))
    nav = cut_lineage(BT.portfolio_nav(panel, held.select("config_id", F.lit(capital).alias("capital")).distinct()))
    bench = BT.benchmark_curve(nav, PL.index_history(read_table(spark, root, "payloads"), index_id), capital)
    return nav.join(bench, ["config_id", "trade_date"]).select(F.col("config_id").alias("portfolio_id"), "trade_date", "nav", "bench")


def rebalance_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the clients' joint orders beside its usual trading, and what the spread will cost them."""
    return RB.rebalance_cost(rebalance_orders(spark, root), rolling_liquidity(spark, root), T._quotes(spark, root))


def performance_attribution(spark: SparkSession, root: str, index_id: str = "ZXMAIN") -> DataFrame:
    """Which holdings, and which index members left out, made each published version beat or trail the index."""
    periods = cut_lineage(L.name_periods(canonical(spark, root)))
    bars = dividend_adjust(spark, root).select("ticker", "trade_date", F.col("open_adj").alias("open"))
    gains = cut_lineage(BT.forward_open_gain(bars).select("ticker", "trade_date", "gain"))
    return RB.performance_attribution(RB.adopted_versions(T._weights(spark, root)), REF.index_composition(spark, root, periods, index_id), periods, gains)


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------

# Each account's allocation by the current version and, with the latest version's rows taken away, by the one before.
REBALANCE_ORDERS_SQL = f"""
WITH earlier AS (
  SELECT * FROM published_weights w WHERE as_of < (SELECT max(as_of) FROM published_weights m WHERE m.portfolio_id = w.portfolio_id)
),
moved AS (SELECT DISTINCT portfolio_id FROM ({T.PORTFOLIO_DIFF_SQL}) d WHERE rebalance),
wanted AS ({T.ACCOUNT_ALLOCATIONS_SQL}),
held AS ({T.ACCOUNT_ALLOCATIONS_SQL.replace("published_weights", "earlier")}),
able AS (
  SELECT account_id FROM accounts a JOIN moved USING (portfolio_id)
  WHERE capital > 0 AND account_id IN (SELECT account_id FROM wanted)
    AND (account_id IN (SELECT account_id FROM held) OR portfolio_id NOT IN (SELECT portfolio_id FROM earlier))
),
lines AS (
  SELECT account_id, ticker, coalesce(h.shares, 0) AS held, coalesce(w.shares, 0) AS wanted, coalesce(w.price, h.price) AS price
  FROM wanted w FULL JOIN held h USING (account_id, ticker)
)
SELECT account_id, ticker, CASE WHEN wanted > held THEN 'buy' ELSE 'sell' END AS side, held, wanted,
       abs(wanted - held) AS shares, price, abs(wanted - held) * price AS amount
FROM lines JOIN able USING (account_id) WHERE wanted <> held"""

ORDER_SHEET_REJECTS_SQL = T.ORDER_SHEET_SQL[: T.ORDER_SHEET_SQL.index("book AS (")] + """
latest AS (
  SELECT instrument_id, max(mid) AS mid FROM mids m
  WHERE taken_at = (SELECT max(taken_at) FROM mids x WHERE x.instrument_id = m.instrument_id) GROUP BY instrument_id
)
SELECT d.ticker, CAST(d.rank AS INTEGER) AS rank, p.instrument_id, CASE WHEN p.instrument_id IS NULL THEN 'instrument' ELSE 'book' END AS reason
FROM day d LEFT JOIN pick p ON d.ticker = p.ticker LEFT JOIN latest l ON l.instrument_id = p.instrument_id
WHERE l.mid IS NULL"""

ADOPTED_CTE = """
gains AS (
  SELECT ticker, trade_date, CASE WHEN open_adj <> 0 THEN lead(open_adj) OVER (PARTITION BY ticker ORDER BY trade_date) / open_adj END AS gain
  FROM div_adjusted
),
versions AS (
  SELECT portfolio_id, as_of, list_sort(list(DISTINCT ticker)) AS tickers, sum(weight) AS total
  FROM (SELECT DISTINCT * FROM published_weights) w GROUP BY ALL HAVING sum(weight) > 0
),
adopted AS (
  SELECT portfolio_id, as_of, total, coalesce(lead(as_of) OVER w, (SELECT max(trade_date) FROM gains)) AS until FROM (
    SELECT *, lag(tickers) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS before FROM versions) v
  WHERE before IS NULL OR before <> tickers WINDOW w AS (PARTITION BY portfolio_id ORDER BY as_of)
)"""

PUBLISHED_TRACK_RECORD_SQL = _with(*_DIV_BASE, PAYLOAD_ROWS_CTE.format(kind="index"), ADOPTED_CTE) + """,
held AS (
  SELECT DISTINCT a.portfolio_id, a.as_of, a.until, ticker, weight / total AS weight
  FROM adopted a JOIN published_weights p ON p.portfolio_id = a.portfolio_id AND p.as_of = a.as_of
),
days AS (SELECT DISTINCT portfolio_id, as_of, trade_date FROM held JOIN gains USING (ticker) WHERE trade_date > as_of AND trade_date <= until),
grown AS (
  SELECT portfolio_id, as_of, trade_date, weight * product(coalesce(gain, 1.0)) OVER (
           PARTITION BY portfolio_id, as_of, ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS part
  FROM days JOIN held USING (portfolio_id, as_of) LEFT JOIN gains USING (ticker, trade_date)
),
segments AS (SELECT portfolio_id, as_of, trade_date, sum(part) AS r FROM grown GROUP BY ALL),
navs AS (
  SELECT portfolio_id, trade_date, 1e6 * r * coalesce(product(CASE WHEN ends THEN r ELSE 1.0 END) OVER (
           PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS nav
  FROM (SELECT *, trade_date = max(trade_date) OVER (PARTITION BY portfolio_id, as_of) AS ends FROM segments) s
),
levels AS (
  SELECT CAST(try_strptime(e->>'$.TRADEDATE', '%Y-%m-%d') AS DATE) AS day, arg_max(TRY_CAST(e->>'$.CLOSE' AS DOUBLE), page) AS level
  FROM pl_flat WHERE e->>'$.SECID' = 'ZXMAIN' GROUP BY ALL
),
levelled AS (SELECT n.*, (SELECT arg_max(level, day) FROM levels WHERE day <= n.trade_date AND level IS NOT NULL) AS level FROM navs n)
SELECT portfolio_id, trade_date, nav,
       CASE WHEN lead(level) OVER (PARTITION BY portfolio_id ORDER BY trade_date) IS NOT NULL
            THEN 1e6 * lead(level) OVER (PARTITION BY portfolio_id ORDER BY trade_date)
                 / first_value(level IGNORE NULLS) OVER (PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
                 * CASE WHEN level IS NOT NULL THEN 1 END END AS bench
FROM levelled"""


REBALANCE_COST_SQL = f"""
WITH joint AS (
  SELECT ticker, count(DISTINCT account_id) AS accounts, CAST(coalesce(sum(shares) FILTER (side = 'buy'), 0) AS BIGINT) AS bought,
         CAST(coalesce(sum(shares) FILTER (side = 'sell'), 0) AS BIGINT) AS sold, sum(amount) AS amount
  FROM ({REBALANCE_ORDERS_SQL}) o GROUP BY ticker
),
volumes AS (SELECT ticker, arg_max(coalesce(avg_volume, 0), trade_date) AS usual FROM ({ROLLING_LIQUIDITY_SQL}) l GROUP BY ticker),
spreads AS (
  SELECT ticker, avg(2 * (offer - bid) / (offer + bid)) AS spread
  FROM (SELECT DISTINCT * FROM ({QUOTES_INGEST_SQL}) q) d WHERE bid > 0 AND offer >= bid GROUP BY ticker
)
SELECT ticker, accounts, bought, sold, amount, CASE WHEN usual <> 0 THEN (bought + sold) / usual END AS days, spread, amount * spread / 2 AS cost
FROM joint LEFT JOIN volumes USING (ticker) LEFT JOIN spreads USING (ticker)"""

PERFORMANCE_ATTRIBUTION_SQL = _with(*_DIV_BASE, REF.INDEX_RECORDS_CTE, REF.MEMBERS_CTE, ADOPTED_CTE) + f"""
, own AS (
  SELECT portfolio_id, as_of, ticker, sum(weight) AS weight FROM (
    SELECT a.portfolio_id, a.as_of, {REF.NAMED.format(t="p.ticker", d="a.as_of")} AS ticker, weight / total AS weight
    FROM adopted a JOIN (SELECT DISTINCT * FROM published_weights) p ON p.portfolio_id = a.portfolio_id AND p.as_of = a.as_of) o
  GROUP BY ALL
),
dated AS (
  SELECT portfolio_id, as_of, until, (SELECT max(trade_date) FROM members WHERE index_id = 'ZXMAIN' AND weight IS NOT NULL AND trade_date <= as_of) AS day
  FROM adopted
),
idx AS (
  SELECT portfolio_id, as_of, ticker, weight / 100 AS weight
  FROM dated JOIN members ON trade_date = day WHERE index_id = 'ZXMAIN' AND weight IS NOT NULL
),
sides AS (
  SELECT portfolio_id, as_of, ticker, coalesce(own.weight, 0) AS weight, coalesce(idx.weight, 0) AS index_weight
  FROM own FULL JOIN idx USING (portfolio_id, as_of, ticker)
),
grown AS (
  SELECT s.portfolio_id, s.as_of, s.ticker, s.weight, CASE WHEN day IS NOT NULL THEN index_weight END AS index_weight, coalesce(product(gain), 1) AS growth
  FROM sides s JOIN dated d ON d.portfolio_id = s.portfolio_id AND d.as_of = s.as_of
  LEFT JOIN gains g ON g.ticker = s.ticker AND g.trade_date > d.as_of AND g.trade_date <= d.until GROUP BY ALL
)
SELECT *, (weight - index_weight) * (growth - 1) AS effect FROM grown"""
