"""Queries that publish, compare, price and allocate portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.dates import parse_local_dates as parse_dates
from equilake.functions.numeric import round_half_up
from equilake.operators import bars as B
from equilake.operators import portfolio as P
from equilake.operators import quality as Q
from equilake.plans import base
from equilake.plans.feeds import FEED_C_CTE, dividend_adjust
from equilake.plans.history import CLEAN_BARS_CTE, REPAIRED_CTE, _with
from equilake.plans.strategy import _PANEL, STRATEGY_PANEL_CTE, VOL_CTE, screen
from equilake.session import run_dir
from equilake.sources import stores as STO
from equilake.sources.html import html_dividends as extract_html
from equilake.sources.tables import read_table

DEFAULT_BLOCKED = ("FYYB", "GKQQ")


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_weights")


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return P.quotes_ingest(read_table(spark, root, "quote_updates"))


def capped_weights(spark: SparkSession, root: str) -> DataFrame:
    """Published weights capped once at 10% (reset to 9.7%) and rescaled, with percentages."""
    return P.capped_weights(_weights(spark, root)).select("portfolio_id", "as_of", "ticker", "weight", "pct")


def weight_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Published versions whose weights do not sum to one within 0.01."""
    return P.weight_sum_check(_weights(spark, root))


def exclude_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Published weights without the blocked tickers."""
    return P.exclude_tickers(_weights(spark, root), DEFAULT_BLOCKED).select("portfolio_id", "as_of", "ticker", "weight")


def portfolio_diff(spark: SparkSession, root: str) -> DataFrame:
    """Sold, bought and kept tickers of each portfolio's latest version."""
    return P.portfolio_diff(_weights(spark, root))


def trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns of every ticker over its last 5, 21 and 63 bars."""
    return P.trailing_returns(B.repair_bars(base.clean(spark, root)))


def top_gainers(spark: SparkSession, root: str) -> DataFrame:
    """The three best tickers over 21 and 63 bars."""
    return P.top_gainers(P.trailing_returns(B.repair_bars(base.clean(spark, root))))


def rebalance_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per portfolio: rebalance flag, sold and bought names, and the gainers among its previous holdings."""
    diff = P.portfolio_diff(_weights(spark, root))
    names = base.master(spark, root).select("ticker", "name")
    gainers = P.holding_gainers(_weights(spark, root), trailing_returns(spark, root), names)
    return P.rebalance_report(diff, gainers, names, P.current_weights(_weights(spark, root)))


def holding_gainers(spark: SparkSession, root: str) -> DataFrame:
    """Top gainers of each portfolio's previous holdings and the hedge funds, from fully adjusted prices."""
    trailing = P.trailing_returns(dividend_adjust(spark, root), price="close_adj")
    return P.holding_gainers(_weights(spark, root), trailing, base.master(spark, root))


def hedge_blend(spark: SparkSession, root: str) -> DataFrame:
    """Current weights blended with the bond and gold sleeves."""
    return P.hedge_blend(P.current_weights(_weights(spark, root)))


def price_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Current weights with the latest quotes attached."""
    cur = P.current_weights(_weights(spark, root)).select("portfolio_id", "ticker", "weight")
    return P.price_portfolio(cur, _quotes(spark, root)).select(
        "portfolio_id", "ticker", "weight", "last", "offer", "market_price"
    )


def _priced_basis(spark: SparkSession, root: str) -> DataFrame:
    cur = P.current_weights(_weights(spark, root)).select("portfolio_id", "ticker", "weight")
    return P.price_basis(P.price_portfolio(cur, _quotes(spark, root)))


def price_basis(spark: SparkSession, root: str) -> DataFrame:
    """One price column per portfolio, and whether the market is closed."""
    return _priced_basis(spark, root).select("portfolio_id", "ticker", "basis", "price", "closed")


def book_mid_price(spark: SparkSession, root: str) -> DataFrame:
    """Mid price of every order-book snapshot."""
    return P.book_mid_price(read_table(spark, root, "order_books"))


def resolve_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instrument id and lot size of every current holding."""
    cur = P.current_weights(_weights(spark, root)).select("portfolio_id", "ticker")
    return P.resolve_instruments(cur, read_table(spark, root, "instruments")).select(
        "portfolio_id", "ticker", "instrument_id", "lot"
    )


def lot_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Whole-lot positions of every account in its portfolio at the last price and broker lot sizes."""
    cur = P.current_weights(_weights(spark, root)).select("portfolio_id", "ticker", "weight")
    priced = P.price_portfolio(cur, _quotes(spark, root)).withColumn("price", F.col("last"))
    lots = P.resolve_instruments(cur.select("portfolio_id", "ticker"), read_table(spark, root, "instruments"))
    assets = priced.join(lots.select("portfolio_id", "ticker", "lot"), ["portfolio_id", "ticker"], "left").withColumn(
        "lot", F.coalesce(F.col("lot"), F.lit(1))
    )
    accounts = read_table(spark, root, "accounts").select("account_id", "portfolio_id", "capital")
    joined = accounts.join(assets.select("portfolio_id", "ticker", "weight", "price", "lot"), "portfolio_id")
    alloc = P.lot_allocation(joined, min_lots=0)
    return alloc.select("account_id", "ticker", "lots", "shares", "weight_done", "cash_left", "feasible")


def account_allocations(spark: SparkSession, root: str) -> DataFrame:
    """Share counts for every account from its portfolio, hedge choice, capital and the live quotes."""
    alloc, _ = P.account_allocations(read_table(spark, root, "accounts"), _weights(spark, root), _quotes(spark, root))
    return alloc


def book_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mid price of each instrument's latest order-book snapshot."""
    mids = P.book_mid_price(read_table(spark, root, "order_books"))
    return mids.groupBy("instrument_id").agg(F.max_by("mid", "taken_at").alias("price"))


def order_sheet(spark: SparkSession, root: str, blocked: tuple[str, ...] = (), n: int = 20,
                capital: float = 300000.0) -> DataFrame:
    """Order sheet of one account: screened stocks with instruments, book prices, capped weights and lots."""
    day = P.latest_group(screen(spark, root).select("trade_date", "ticker", "rank", "vol"))
    resolved = P.resolve_instruments(day, read_table(spark, root, "instruments")).filter(
        F.col("instrument_id").isNotNull()
    )
    priced = resolved.join(book_prices(spark, root), "instrument_id").filter(F.col("price").isNotNull())
    kept = P.exclude_tickers(priced, blocked)
    top = P.top_n(kept, n, ["trade_date"], ["rank", "ticker"])
    weighted = P.capped_weights(P.inverse_vol_weights(top), keys=["trade_date"])
    assets = weighted.withColumn("capital", F.lit(capital)).withColumn("account_id", F.lit(0))
    alloc = P.lot_allocation(assets, min_lots=1)
    return alloc.select(
        "ticker", "instrument_id", "price", "weight", "lots", "shares", "weight_done",
        round_half_up(F.col("weight_done") - F.col("weight"), 4).alias("diff"),
        round_half_up(F.col("weight_done") * 100.0, 2).alias("pct_done"),
    )


def rejected_rows(spark: SparkSession, root: str, default_year: int = 2024) -> DataFrame:
    """Rows that break validation rules, one per offence."""
    html = extract_html(read_table(spark, root, "feed_c_pages"))

    def key2(a: str, b: str) -> F.Column:
        return F.concat_ws("|", F.col(a).cast("string"), F.col(b).cast("string"))

    dates = Q.offences("date", parse_dates(html, default_year=default_year).filter(~F.col("ok")), key2("ticker", "pos"))
    currency = Q.offences("currency", html.filter(~F.col("amount_text").rlike(r"\d")), key2("ticker", "pos"))
    cur = P.current_weights(_weights(spark, root)).select("portfolio_id", "ticker", "weight")
    inst = P.resolve_instruments(cur, read_table(spark, root, "instruments"))
    instrument = Q.offences("instrument", inst.filter(F.col("instrument_id").isNull()), key2("portfolio_id", "ticker"))
    books = P.book_mid_price(read_table(spark, root, "order_books"))
    iso = F.date_format(F.to_utc_timestamp(F.col("taken_at"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    book = Q.offences("book", books.filter(~F.col("ok")), F.concat_ws("|", F.col("instrument_id"), iso))
    basis = P.price_basis(P.price_portfolio(cur, _quotes(spark, root)))
    price = Q.offences("price", basis.filter(F.col("basis").isNull()), F.col("portfolio_id"))
    return Q.rejected_rows(dates, currency, instrument, book, price)


def weights_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest and previous published weights per portfolio, written as CSV and read back."""
    w = _weights(spark, root).distinct()
    two = STO.keep_versions(w, ["portfolio_id"], "as_of", 2)
    out = run_dir(spark, "weights")
    STO.write_csv(two.select("portfolio_id", "as_of", F.col("ticker").alias("Ticker"), F.col("weight").alias("Weight")),
                  out, ["portfolio_id", "as_of"])
    back = STO.read_csv(spark, out, "Ticker string, Weight double, portfolio_id string, as_of date")
    latest = back.groupBy("portfolio_id").agg(F.max("as_of").alias("_latest"))
    return back.join(latest, "portfolio_id").select(
        "portfolio_id",
        F.when(F.col("as_of") == F.col("_latest"), F.lit("current")).otherwise(F.lit("previous")).alias("version"),
        "as_of", "Ticker", "Weight",
    )


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------

_RHU2 = "sign({x}) * floor(abs({x}) * 100 + 0.5) / 100"
CAPPED_WEIGHTS_SQL = f"""
WITH c AS (SELECT portfolio_id, as_of, ticker, CASE WHEN weight > 0.1 THEN 0.097 ELSE weight END AS w
           FROM published_weights),
r AS (SELECT portfolio_id, as_of, ticker, w / sum(w) OVER (PARTITION BY portfolio_id, as_of) AS weight FROM c)
SELECT portfolio_id, as_of, ticker, weight, {_RHU2.format(x="weight * 100.0")} AS pct FROM r"""

WEIGHT_SUM_CHECK_SQL = """
SELECT portfolio_id, as_of, sum(weight) AS total FROM published_weights
GROUP BY portfolio_id, as_of HAVING abs(1 - sum(weight)) >= 0.01"""

EXCLUDE_TICKERS_SQL = """
SELECT portfolio_id, as_of, ticker, weight FROM published_weights WHERE ticker NOT IN ('FYYB', 'GKQQ')"""

VERSIONS_CTE = """
pw AS (SELECT DISTINCT * FROM published_weights),
versions AS (
  SELECT portfolio_id, as_of, row_number() OVER (PARTITION BY portfolio_id ORDER BY as_of DESC) AS version_no
  FROM (SELECT DISTINCT portfolio_id, as_of FROM pw) v
),
cur AS (SELECT pw.* FROM pw JOIN versions USING (portfolio_id, as_of) WHERE version_no = 1),
prev AS (SELECT pw.* FROM pw JOIN versions USING (portfolio_id, as_of) WHERE version_no = 2)"""

PORTFOLIO_DIFF_SQL = _with(VERSIONS_CTE) + """
, d AS (
  SELECT coalesce(c.portfolio_id, p.portfolio_id) AS portfolio_id, coalesce(c.ticker, p.ticker) AS ticker,
         CASE WHEN c.ticker IS NULL THEN 'sold' WHEN p.ticker IS NULL THEN 'bought' ELSE 'kept' END AS status,
         c.weight
  FROM cur c FULL OUTER JOIN prev p ON c.portfolio_id = p.portfolio_id AND c.ticker = p.ticker
)
SELECT portfolio_id, ticker, status, weight,
       max(CASE WHEN status <> 'kept' THEN 1 ELSE 0 END) OVER (PARTITION BY portfolio_id) = 1 AS rebalance
FROM d"""

WEIGHTS_SNAPSHOT_SQL = _with(VERSIONS_CTE) + """
SELECT portfolio_id, CASE version_no WHEN 1 THEN 'current' ELSE 'previous' END AS version, as_of,
       ticker AS Ticker, weight AS Weight
FROM pw JOIN versions USING (portfolio_id, as_of) WHERE version_no <= 2"""

HEDGE_BLEND_SQL = _with(VERSIONS_CTE) + """
, sleeves AS (SELECT * FROM (VALUES ('GKQQ', 0.3), ('GWJF', 0.2)) s(ticker, weight))
SELECT portfolio_id, ticker, weight * 0.5 AS weight FROM cur WHERE ticker NOT IN (SELECT ticker FROM sleeves)
UNION ALL
SELECT p.portfolio_id, s.ticker, s.weight FROM (SELECT DISTINCT portfolio_id FROM cur) p, sleeves s"""

LATEST_QUOTE_CTE = """
quotes AS (
  SELECT ticker, board, CAST(strptime(update_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS update_time,
         received_at, last, bid, offer, market_price
  FROM quote_updates WHERE board IN ('TQBR', 'TQTF')
),
latest_quote AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY update_time DESC, received_at DESC,
                                 last DESC NULLS LAST) AS rn FROM quotes) q
  WHERE rn = 1
)"""

PRICE_PORTFOLIO_SQL = _with(VERSIONS_CTE, LATEST_QUOTE_CTE) + """
SELECT c.portfolio_id, c.ticker, c.weight, q.last, q.offer, q.market_price
FROM cur c JOIN latest_quote q ON c.ticker = q.ticker"""

PRICE_BASIS_SQL = _with(VERSIONS_CTE, LATEST_QUOTE_CTE) + """
, pp AS (SELECT c.portfolio_id, c.ticker, q.last, q.offer, q.market_price
         FROM cur c JOIN latest_quote q ON c.ticker = q.ticker),
b AS (
  SELECT *, CASE WHEN count(offer) OVER w = count(*) OVER w THEN 'offer'
                 WHEN count(last) OVER w = count(*) OVER w THEN 'last'
                 WHEN count(market_price) OVER w = count(*) OVER w THEN 'market_price' END AS basis,
            count(offer) OVER w < count(*) OVER w AS closed
  FROM pp WINDOW w AS (PARTITION BY portfolio_id)
)
SELECT portfolio_id, ticker, basis,
       CASE basis WHEN 'offer' THEN offer WHEN 'last' THEN last WHEN 'market_price' THEN market_price END AS price,
       closed
FROM b"""

_RHU4 = "sign({x}) * floor(abs({x}) * 10000 + 0.5) / 10000"
BOOK_MID_PRICE_SQL = f"""
WITH m AS (
  SELECT instrument_id, taken_at,
         (CAST(bids[1].units AS DOUBLE) + CAST(bids[1].nano AS DOUBLE) / 1e9
          + CAST(asks[1].units AS DOUBLE) + CAST(asks[1].nano AS DOUBLE) / 1e9) / 2.0 AS raw_mid,
         limit_ok, market_ok, api_ok
  FROM order_books
)
SELECT instrument_id, taken_at, {_RHU4.format(x="raw_mid")} AS mid, raw_mid IS NOT NULL AS ok,
       limit_ok, market_ok, api_ok
FROM m"""

RESOLVE_INSTRUMENTS_SQL = _with(VERSIONS_CTE) + """
, pick AS (
  SELECT ticker, instrument_id, lot FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pos, instrument_id, lot) AS rn
    FROM (SELECT DISTINCT * FROM instruments) i WHERE board IN ('TQBR', 'TQPI', 'SPBRU')) x
  WHERE rn = 1
)
SELECT c.portfolio_id, c.ticker, p.instrument_id, p.lot FROM cur c LEFT JOIN pick p ON c.ticker = p.ticker"""

# Whole lots per account with no minimum holding: targets weight x capital
# (scaled down if they exceed the capital), whole lots of each, then one more
# lot per asset in order of the largest fractional lot while the running cost
# fits the cash left.
# Allocation steps over j (account_id, ticker, weight, price, lot, capital, unit,
# feasible, t0): scale, whole lots, then the extra lots by fractional part.
LOT_STEPS_CTE = """
s2 AS (
  SELECT *, CASE WHEN sum(t0) OVER (PARTITION BY account_id) > capital
                 THEN t0 * (CASE WHEN sum(t0) OVER (PARTITION BY account_id) <> 0
                                 THEN capital / sum(t0) OVER (PARTITION BY account_id) END)
                 ELSE t0 END AS target
  FROM j
),
s3 AS (SELECT *, coalesce(CASE WHEN unit <> 0 THEN target / unit END, 0.0) AS q FROM s2),
s4 AS (
  SELECT *, floor(q) AS base_lots, q - floor(q) AS frac,
         capital - sum(floor(q) * unit) OVER (PARTITION BY account_id) AS cash
  FROM s3
),
s5 AS (
  SELECT *, CAST(CASE WHEN feasible THEN base_lots + CASE WHEN sum(unit) OVER (
                   PARTITION BY account_id ORDER BY frac DESC, ticker ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   <= cash THEN 1 ELSE 0 END ELSE 0 END AS BIGINT) AS lots
  FROM s4
)"""

LOT_ALLOCATION_SQL = _with(VERSIONS_CTE, LATEST_QUOTE_CTE) + """
, pick AS (
  SELECT ticker, lot FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pos, instrument_id, lot) AS rn
    FROM (SELECT DISTINCT * FROM instruments) i WHERE board IN ('TQBR', 'TQPI', 'SPBRU')) x
  WHERE rn = 1
),
assets AS (
  SELECT c.portfolio_id, c.ticker, c.weight, q.last AS price, coalesce(p.lot, 1) AS lot
  FROM cur c JOIN latest_quote q ON c.ticker = q.ticker LEFT JOIN pick p ON c.ticker = p.ticker
),
j AS (
  SELECT a.account_id, s.ticker, s.weight, s.price, s.lot, a.capital, CAST(s.lot AS DOUBLE) * s.price AS unit,
         coalesce(a.capital IS NOT NULL AND a.capital > 0, false) AS feasible,
         CASE WHEN s.weight * a.capital > 0 THEN s.weight * a.capital ELSE 0.0 END AS t0
  FROM accounts a JOIN assets s ON a.portfolio_id = s.portfolio_id WHERE s.price IS NOT NULL
),""" + LOT_STEPS_CTE + """
SELECT account_id, ticker, lots, lots * lot AS shares,
       CASE WHEN capital <> 0 THEN lots * lot * price / capital END AS weight_done,
       capital - sum(lots * lot * price) OVER (PARTITION BY account_id) AS cash_left, feasible
FROM s5"""

# Every account's weight set (plain, or half stocks with the fixed bond and gold
# sleeves when hedged), priced on one column per set, allocated in single shares.
ACCOUNT_ALLOCATIONS_SQL = _with(VERSIONS_CTE, LATEST_QUOTE_CTE) + """
, sleeves AS (SELECT * FROM (VALUES ('GKQQ', 0.3), ('GWJF', 0.2)) s(ticker, weight)),
sets AS (
  SELECT portfolio_id, false AS hedged, ticker, weight FROM cur
  UNION ALL
  SELECT portfolio_id, true, ticker, weight * 0.5 FROM cur WHERE ticker NOT IN (SELECT ticker FROM sleeves)
  UNION ALL
  SELECT p.portfolio_id, true, s.ticker, s.weight FROM (SELECT DISTINCT portfolio_id FROM cur) p, sleeves s
),
pp AS (SELECT s.*, q.last, q.offer, q.market_price FROM sets s JOIN latest_quote q ON s.ticker = q.ticker),
b AS (
  SELECT *, CASE WHEN count(offer) OVER w = count(*) OVER w THEN 'offer'
                 WHEN count(last) OVER w = count(*) OVER w THEN 'last'
                 WHEN count(market_price) OVER w = count(*) OVER w THEN 'market_price' END AS basis
  FROM pp WINDOW w AS (PARTITION BY portfolio_id, hedged)
),
priced AS (
  SELECT portfolio_id, hedged, ticker, weight,
         CASE basis WHEN 'offer' THEN offer WHEN 'last' THEN last WHEN 'market_price' THEN market_price END AS price
  FROM b WHERE basis IS NOT NULL
),
j AS (
  SELECT a.account_id, s.ticker, s.weight, s.price, 1 AS lot, a.capital, s.price AS unit,
         coalesce(a.capital IS NOT NULL AND a.capital > 0, false) AS feasible,
         CASE WHEN s.weight * a.capital > 0 THEN s.weight * a.capital ELSE 0.0 END AS t0
  FROM accounts a JOIN priced s ON a.portfolio_id = s.portfolio_id AND a.hedged = s.hedged
  WHERE s.price IS NOT NULL
),""" + LOT_STEPS_CTE + """
SELECT account_id, ticker, price, lots AS shares,
       CASE WHEN capital <> 0 THEN lots * price / capital END AS weight_done, lots = 0 AS dropped
FROM s5"""

# One account's order sheet: the latest screen date's candidates with an
# instrument and a non-null mid of the instrument's latest book snapshot, the
# 20 best ranks, capped inverse-volatility weights, and whole lots of 300000
# with one lot of each asset reserved first.
ORDER_SHEET_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + f"""
, day AS (SELECT trade_date, ticker, rank, vol FROM screen WHERE trade_date = (SELECT max(trade_date) FROM screen)),
pick AS (
  SELECT ticker, instrument_id, lot FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pos, instrument_id, lot) AS rn
    FROM (SELECT DISTINCT * FROM instruments) i WHERE board IN ('TQBR', 'TQPI', 'SPBRU')) x
  WHERE rn = 1
),
mids AS (
  SELECT instrument_id, taken_at,
         {_RHU4.format(x="((CAST(bids[1].units AS DOUBLE) + CAST(bids[1].nano AS DOUBLE) / 1e9 + CAST(asks[1].units AS DOUBLE) + CAST(asks[1].nano AS DOUBLE) / 1e9) / 2.0)")} AS mid
  FROM order_books
),
book AS (
  SELECT instrument_id, mid AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY taken_at DESC) AS rn FROM mids) b
  WHERE rn = 1
),
priced AS (
  SELECT d.ticker, d.rank, d.vol, p.instrument_id, p.lot, b.price
  FROM day d JOIN pick p ON d.ticker = p.ticker JOIN book b ON b.instrument_id = p.instrument_id
  WHERE p.instrument_id IS NOT NULL AND b.price IS NOT NULL
),
top AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY rank, ticker) AS rn FROM priced) t WHERE rn <= 20),
w0 AS (SELECT *, (1.0 / vol) / sum(1.0 / vol) OVER () AS w FROM top),
w1 AS (SELECT *, CASE WHEN w > 0.1 THEN 0.097 ELSE w END AS wc FROM w0),
wt AS (SELECT *, wc / sum(wc) OVER () AS weight FROM w1),
m1 AS (
  SELECT ticker, instrument_id, weight, price, lot, 300000.0 AS capital, CAST(lot AS DOUBLE) * price AS unit,
         CAST(lot AS DOUBLE) * price AS reserved, sum(CAST(lot AS DOUBLE) * price) OVER () AS sum_reserved
  FROM wt
),
m2 AS (
  SELECT *, coalesce(capital > 0 AND capital >= sum_reserved, false) AS feasible,
         CASE WHEN weight * capital - reserved > 0 THEN weight * capital - reserved ELSE 0.0 END AS t0
  FROM m1
),
m3 AS (
  SELECT *, CASE WHEN sum(t0) OVER () > capital - sum_reserved
                 THEN t0 * (CASE WHEN sum(t0) OVER () <> 0 THEN (capital - sum_reserved) / sum(t0) OVER () END)
                 ELSE t0 END AS target
  FROM m2
),
m4 AS (SELECT *, coalesce(CASE WHEN unit <> 0 THEN target / unit END, 0.0) AS q FROM m3),
m5 AS (SELECT *, 1 + floor(q) AS base_lots, q - floor(q) AS frac, capital - sum((1 + floor(q)) * unit) OVER () AS cash
       FROM m4),
m6 AS (
  SELECT *, CAST(CASE WHEN feasible THEN base_lots + CASE WHEN sum(unit) OVER (
                   ORDER BY frac DESC, ticker ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= cash
                 THEN 1 ELSE 0 END ELSE 0 END AS BIGINT) AS lots
  FROM m5
),
done AS (SELECT *, lots * lot AS shares, lots * lot * price / capital AS weight_done FROM m6)
SELECT ticker, instrument_id, price, weight, lots, shares, weight_done,
       {_RHU4.format(x="(weight_done - weight)")} AS diff, {_RHU2.format(x="(weight_done * 100.0)")} AS pct_done
FROM done"""

# One row per distinct offence of five rules: feed C rows without three valid
# dates or without digits in the amount, portfolio tickers without an
# instrument, order-book snapshots without a mid, portfolios without a price basis.
REJECTED_ROWS_SQL = _with(FEED_C_CTE, VERSIONS_CTE, LATEST_QUOTE_CTE) + """
, pick AS (
  SELECT ticker, instrument_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pos, instrument_id, lot) AS rn
    FROM (SELECT DISTINCT * FROM instruments) i WHERE board IN ('TQBR', 'TQPI', 'SPBRU')) x
  WHERE rn = 1
),
pp AS (SELECT c.portfolio_id, q.last, q.offer, q.market_price FROM cur c JOIN latest_quote q ON c.ticker = q.ticker),
basis AS (
  SELECT portfolio_id,
         CASE WHEN count(offer) = count(*) THEN 'offer' WHEN count(last) = count(*) THEN 'last'
              WHEN count(market_price) = count(*) THEN 'market_price' END AS basis
  FROM pp GROUP BY portfolio_id
),
bm AS (
  SELECT instrument_id, taken_at,
         (CAST(bids[1].units AS DOUBLE) + CAST(bids[1].nano AS DOUBLE) / 1e9
          + CAST(asks[1].units AS DOUBLE) + CAST(asks[1].nano AS DOUBLE) / 1e9) / 2.0 AS raw_mid
  FROM order_books
)
SELECT DISTINCT 'date' AS rule, ticker || '|' || pos AS key FROM c_dates WHERE NOT ok
UNION ALL
SELECT DISTINCT 'currency', ticker || '|' || pos FROM c_html WHERE NOT regexp_matches(amount_text, '[0-9]')
UNION ALL
SELECT DISTINCT 'instrument', c.portfolio_id || '|' || c.ticker
FROM cur c LEFT JOIN pick p ON c.ticker = p.ticker WHERE p.instrument_id IS NULL
UNION ALL
SELECT DISTINCT 'book', instrument_id || '|' || strftime(taken_at, '%Y-%m-%dT%H:%M:%S') FROM bm WHERE raw_mid IS NULL
UNION ALL
SELECT DISTINCT 'price', portfolio_id FROM basis WHERE basis IS NULL"""

TRAILING_CTE = """
lagged AS (
  SELECT ticker, trade_date, close, lead(trade_date) OVER w AS nxt,
         lag(close, 5) OVER w AS p5, lag(close, 21) OVER w AS p21, lag(close, 63) OVER w AS p63,
         lag(trade_date, 5) OVER w AS d5, lag(trade_date, 21) OVER w AS d21, lag(trade_date, 63) OVER w AS d63
  FROM repaired WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
trailing_rets AS (
  SELECT ticker, trade_date AS last_date, 5 AS lag, close / nullif(p5, 0) AS ratio, d5 AS from_date FROM lagged WHERE nxt IS NULL
  UNION ALL
  SELECT ticker, trade_date, 21, close / nullif(p21, 0), d21 FROM lagged WHERE nxt IS NULL
  UNION ALL
  SELECT ticker, trade_date, 63, close / nullif(p63, 0), d63 FROM lagged WHERE nxt IS NULL
)"""
TRAILING_RETURNS_SQL = _with(CLEAN_BARS_CTE, REPAIRED_CTE, TRAILING_CTE) + "SELECT * FROM trailing_rets"
_RHU1 = "sign({x}) * floor(abs({x}) * 10 + 0.5) / 10"
TOP_GAINERS_SQL = _with(CLEAN_BARS_CTE, REPAIRED_CTE, TRAILING_CTE) + f"""
SELECT lag, ticker, ratio, {_RHU1.format(x="(ratio - 1) * 100.0")} AS pct FROM (
  SELECT *, row_number() OVER (PARTITION BY lag ORDER BY ratio DESC, ticker) AS rn
  FROM trailing_rets WHERE lag IN (21, 63) AND ratio > 1) t
WHERE rn <= 3"""
