"""Backtest queries: one configuration in detail, or the whole parameter grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.operators import backtest as BT
from equilake.operators import bars as B
from equilake.operators import factors as FA
from equilake.plans import base
from equilake.plans.feeds import PAYLOAD_ROWS_CTE
from equilake.plans.history import CLEAN_BARS_CTE, REPAIRED_CTE, _with
from equilake.plans.strategy import _PANEL, STRATEGY_PANEL_CTE, VOL_CTE
from equilake.session import cut_lineage, run_dir
from equilake.sources import payloads as PL
from equilake.sources import stores as ST
from equilake.sources.tables import read_table

DEFAULT_CONFIG = dict(years=(2.0,), sizes=(15,), frequencies=("M",))


class Backtest:
    """The backtest chain for a set of configurations, each intermediate built once.

    Features of every lookback come from one window pass over the panel. The
    screen (at most 40 rows per date and lookback), the gains, the holdings and
    the curves are materialised in the shared checkpoint folder because
    several branches read them.
    """

    def __init__(self, spark: SparkSession, root: str, years: Sequence[float] = BT.GRID_YEARS,
                 sizes: Sequence[int] = BT.GRID_SIZES, frequencies: Sequence[str] = BT.GRID_FREQUENCIES,
                 capital: float = BT.CAPITAL, screen_n: int = 40, guard_days: int = 8, halt_gap: int = 4):
        self.spark, self.root = spark, root
        self.years, self.sizes, self.frequencies = tuple(years), tuple(sizes), tuple(frequencies)
        self.capital, self.screen_n, self.guard_days, self.halt_gap = capital, screen_n, guard_days, halt_gap
        self.configs = BT.grid_configs(spark, self.years, self.sizes, self.frequencies, capital)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def gains(self) -> DataFrame:
        """Repaired bars of every ticker with the next-open gain."""
        return self._get("gains", lambda: cut_lineage(
            BT.forward_open_gain(B.repair_bars(base.clean(self.spark, self.root))).select(
                "ticker", "trade_date", "open", "gain")))

    @property
    def screened(self) -> DataFrame:
        """Screen rows plus one marker row per ranked date, for every lookback, in one pass."""
        def build():
            returns = FA.daily_returns(base.strategy_panel(self.spark, self.root))
            vols = FA.downside_volatility_grid(returns, self.years)
            ranked = FA.with_cap_median(FA.volatility_rank(vols, keys=["years"]), keys=["years"])
            ok = (F.col("market_cap") > F.col("cap_median")) & F.col("rank").isNotNull() & (F.col("vol") > 0)
            part = Window.partitionBy("years", "trade_date")
            w = part.orderBy(ok.desc(), F.col("rank"), F.col("ticker"))
            x = ranked.select("years", "trade_date", "ticker", "rank", "vol", "market_cap", ok.alias("ok"),
                              F.row_number().over(w).alias("rn"),
                              F.max(F.col("rank").isNotNull().cast("int")).over(part).alias("any_rank"))
            keep = (F.col("ok") & (F.col("rn") <= self.screen_n)) | ((F.col("rn") == 1) & (F.col("any_rank") == 1))
            return cut_lineage(x.filter(keep))
        return self._get("screened", build)

    @property
    def screen(self) -> DataFrame:
        return self.screened.filter(F.col("ok")).select("years", "trade_date", "ticker", "rank", "vol", "market_cap")

    @property
    def ranked_dates(self) -> DataFrame:
        return self.screened.filter(F.col("any_rank") == 1).select("years", "trade_date").distinct()

    @property
    def guarded(self) -> DataFrame:
        last_bars = self.gains.groupBy("ticker").agg(F.max("trade_date").alias("last_bar"))
        return BT.delisting_guard(self.screen, last_bars, self.guard_days, keys=["years"])

    @property
    def calendar(self) -> DataFrame:
        """Scheduled dates per configuration: (config_id, frequency, trade_date)."""
        cal = BT.rebalance_calendar(self.ranked_dates, self.frequencies, keys=["years"])
        return cal.join(F.broadcast(self.configs.select("config_id", "years", "frequency")), ["years", "frequency"])

    @property
    def holdings(self) -> DataFrame:
        """Candidate holdings of every date per (years, n): the n best guarded ranks with weights.

        Kept per lookback and size, not per configuration: the four
        frequencies share them, and they are joined to configurations only on
        the dates a configuration rebalances.
        """
        return self._get("holdings", lambda: cut_lineage(
            BT.holdings_by_size(self.guarded, self.sizes, keys=["years"]).select(
                "years", "n", "trade_date", "ticker", "rank", "vol", "weight")))

    def holdings_on(self, dates: DataFrame) -> DataFrame:
        """Holdings of configurations on given (config_id, trade_date) rows."""
        cfg = F.broadcast(self.configs.select("config_id", "years", "n"))
        return dates.join(cfg, "config_id").join(self.holdings, ["years", "n", "trade_date"]).select(
            "config_id", "trade_date", "ticker", "weight")

    @property
    def halts(self) -> DataFrame:
        cal = self.calendar
        return BT.halt_rebalance_dates(cal, self.holdings_on(cal.select("config_id", "trade_date")), self.gains,
                                       self.halt_gap)

    @property
    def schedule(self) -> DataFrame:
        dates = self.ranked_dates.join(F.broadcast(self.configs.select("config_id", "years")), "years").select(
            "config_id", "trade_date")
        return BT.rebalance_schedule(self.calendar, self.halts, dates)

    @property
    def effective(self) -> DataFrame:
        def build():
            at = self.holdings_on(self.schedule)
            return cut_lineage(BT.effective_rebalances(at))
        return self._get("effective", build)

    @property
    def panel(self) -> DataFrame:
        def build():
            end = self.gains.agg(F.max("trade_date").alias("end_date"))
            return BT.holding_panel(self.effective, self.gains.select("ticker", "trade_date", "gain"), end)
        return self._get("panel", build)

    @property
    def nav(self) -> DataFrame:
        return self._get("nav", lambda: cut_lineage(BT.portfolio_nav(self.panel, self.configs)))

    @property
    def metrics(self) -> DataFrame:
        m = BT.performance_metrics(self.nav, self.configs)
        return m.select("config_id", "years", "n", "frequency", "cagr", "stdev", "dd", "sharpe")


def _single(spark: SparkSession, root: str) -> Backtest:
    return Backtest(spark, root, **DEFAULT_CONFIG)


# Reference SQL (DuckDB dialect): the next bar's open over this bar's repaired open.
FORWARD_OPEN_GAIN_SQL = _with(CLEAN_BARS_CTE, REPAIRED_CTE) + """
SELECT ticker, trade_date, lead(open) OVER (PARTITION BY ticker ORDER BY trade_date) / nullif(open, 0) AS gain
FROM repaired"""


def forward_open_gain(spark: SparkSession, root: str) -> DataFrame:
    """Next-bar open-to-open gain per ticker and day."""
    return BT.forward_open_gain(B.repair_bars(base.clean(spark, root))).select("ticker", "trade_date", "gain")


# Reference SQL (DuckDB dialect): screen rows less than eight days before the
# ticker's last bar are dropped, unless that bar is the screen's last date.
DELISTING_GUARD_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + """
, last_bars AS (SELECT ticker, max(trade_date) AS last_bar FROM clean_bars GROUP BY ticker)
SELECT s.trade_date, s.ticker, s.rank, s.vol
FROM screen s LEFT JOIN last_bars l ON s.ticker = l.ticker
WHERE l.last_bar IS NULL OR l.last_bar - s.trade_date >= 8 OR l.last_bar = (SELECT max(trade_date) FROM screen)"""


def delisting_guard(spark: SparkSession, root: str) -> DataFrame:
    """Two-year screen candidates that keep trading for at least eight more days."""
    return _single(spark, root).guarded.select("trade_date", "ticker", "rank", "vol")


# Reference SQL (DuckDB dialect): dates of the two-year ranking whose period
# number (ISO week, month, quarter or year) differs from the next ranked date's;
# the final ranked date closes every frequency but the weekly one.
REBALANCE_CALENDAR_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE) + """
, rdates AS (SELECT DISTINCT trade_date FROM ranked WHERE rank IS NOT NULL),
freqs AS (SELECT * FROM (VALUES ('W'), ('M'), ('Q'), ('Y')) f(frequency)),
numbered AS (
  SELECT frequency, trade_date,
         CASE frequency WHEN 'W' THEN weekofyear(trade_date) WHEN 'M' THEN month(trade_date)
                        WHEN 'Q' THEN quarter(trade_date) ELSE year(trade_date) END AS num
  FROM rdates CROSS JOIN freqs
),
nexted AS (SELECT *, lead(num) OVER (PARTITION BY frequency ORDER BY trade_date) AS next_num FROM numbered)
SELECT frequency, trade_date FROM nexted
WHERE (next_num IS NULL AND frequency <> 'W') OR num <> next_num"""


# Halt-driven dates of the two-year, 15-name monthly configuration: for each
# monthly date with a successor r2, each of its 15 best guarded holdings whose
# last repaired bar before r2 is more than four days earlier adds that bar's date.
HALTS_CTE = """
rdates AS (SELECT DISTINCT trade_date FROM ranked WHERE rank IS NOT NULL),
cal AS (
  SELECT trade_date FROM (
    SELECT trade_date, month(trade_date) AS num, lead(month(trade_date)) OVER (ORDER BY trade_date) AS next_num
    FROM rdates) x
  WHERE next_num IS NULL OR num <> next_num
),
cal2 AS (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS r2 FROM cal),
last_bars AS (SELECT ticker, max(trade_date) AS last_bar FROM clean_bars GROUP BY ticker),
guarded AS (
  SELECT s.trade_date, s.ticker, s.rank, s.vol
  FROM screen s LEFT JOIN last_bars l ON s.ticker = l.ticker
  WHERE l.last_bar IS NULL OR l.last_bar - s.trade_date >= 8 OR l.last_bar = (SELECT max(trade_date) FROM screen)
),
hold AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY rank, ticker) AS rn FROM guarded) h
  WHERE rn <= 15
),
probes AS (SELECT h.ticker, c.r2 FROM hold h JOIN cal2 c ON h.trade_date = c.trade_date WHERE c.r2 IS NOT NULL),
found AS (
  SELECT p.ticker, p.r2,
         (SELECT max(b.trade_date) FROM repaired b WHERE b.ticker = p.ticker AND b.trade_date < p.r2) AS last_bar
  FROM probes p
),
halts AS (SELECT DISTINCT last_bar AS trade_date FROM found WHERE date_diff('day', last_bar, r2) > 4)"""
HALT_REBALANCE_DATES_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE, REPAIRED_CTE, HALTS_CTE) + "SELECT * FROM halts"
REBALANCE_SCHEDULE_SQL = _with(*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE, REPAIRED_CTE, HALTS_CTE) + """
SELECT DISTINCT trade_date FROM (SELECT trade_date FROM cal UNION SELECT trade_date FROM halts) u
WHERE trade_date IN (SELECT trade_date FROM rdates)"""

# The skip rule walks the schedule in order with a recursive CTE: a date is
# accepted when its holdings hold a ticker that the last accepted set lacks.
EFFECTIVE_CTE = """
sched AS (
  SELECT DISTINCT trade_date FROM (SELECT trade_date FROM cal UNION SELECT trade_date FROM halts) u
  WHERE trade_date IN (SELECT trade_date FROM rdates)
),
hold_w AS (
  SELECT h.trade_date, h.ticker, (1.0 / h.vol) / sum(1.0 / h.vol) OVER (PARTITION BY h.trade_date) AS weight
  FROM hold h JOIN sched USING (trade_date)
),
sets AS (
  SELECT trade_date, list(ticker ORDER BY ticker) AS tickers, row_number() OVER (ORDER BY trade_date) AS k
  FROM hold_w GROUP BY trade_date
),
walk AS (
  SELECT k, trade_date, tickers AS last, true AS accepted FROM sets WHERE k = 1
  UNION ALL
  SELECT s.k, s.trade_date,
         CASE WHEN len(list_filter(s.tickers, lambda t: NOT list_contains(w.last, t))) > 0 THEN s.tickers ELSE w.last END,
         len(list_filter(s.tickers, lambda t: NOT list_contains(w.last, t))) > 0
  FROM walk w JOIN sets s ON s.k = w.k + 1
),
eff AS (
  SELECT h.trade_date AS rebalance_date, h.ticker, h.weight
  FROM hold_w h JOIN walk w ON h.trade_date = w.trade_date WHERE w.accepted
)"""

# Segments (r, next accepted date], the last closed by the latest forward gain;
# panel dates are those on which a holding of the segment has a bar; then the
# buy-and-hold value from 1e6, each segment starting where the previous ended.
PANEL_NAV_CTE = """
fog AS (
  SELECT ticker, trade_date, lead(open) OVER (PARTITION BY ticker ORDER BY trade_date) / nullif(open, 0) AS gain
  FROM repaired
),
seg AS (
  SELECT r, coalesce(lead(r) OVER (ORDER BY r), (SELECT max(trade_date) FROM fog)) AS r2
  FROM (SELECT DISTINCT rebalance_date AS r FROM eff) a
),
pdates AS (
  SELECT DISTINCT s.r, f.trade_date
  FROM seg s JOIN eff e ON e.rebalance_date = s.r
  JOIN fog f ON f.ticker = e.ticker AND f.trade_date > s.r AND f.trade_date <= s.r2
),
hpanel AS (
  SELECT p.r AS rebalance_date, p.trade_date, e.ticker, e.weight, coalesce(f.gain, 1.0) AS gain
  FROM pdates p JOIN eff e ON e.rebalance_date = p.r
  LEFT JOIN fog f ON f.ticker = e.ticker AND f.trade_date = p.trade_date
),
grown AS (
  SELECT *, product(gain) OVER (PARTITION BY rebalance_date, ticker ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM hpanel
),
rr AS (SELECT rebalance_date, trade_date, sum(weight * cum) AS r_t FROM grown GROUP BY rebalance_date, trade_date),
ends AS (
  SELECT *, CASE WHEN trade_date = max(trade_date) OVER (PARTITION BY rebalance_date) THEN r_t ELSE 1.0 END AS e
  FROM rr
),
navs AS (
  SELECT trade_date, 1e6 * coalesce(product(e) OVER (ORDER BY trade_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) * r_t AS nav
  FROM ends
)"""

_BACKTEST_CTES = (*_PANEL, STRATEGY_PANEL_CTE, VOL_CTE, REPAIRED_CTE, HALTS_CTE, EFFECTIVE_CTE, PANEL_NAV_CTE)
_RECURSIVE = "WITH RECURSIVE " + ",".join(_BACKTEST_CTES) + "\n"
EFFECTIVE_REBALANCES_SQL = _RECURSIVE + "SELECT * FROM eff"
HOLDING_PANEL_SQL = _RECURSIVE + "SELECT * FROM hpanel"
PORTFOLIO_NAV_SQL = _RECURSIVE + "SELECT * FROM navs"
GAIN_MATRIX_SQL = _RECURSIVE + """
SELECT trade_date, map_from_entries(list({'k': ticker, 'v': gain} ORDER BY ticker)) AS gains
FROM hpanel GROUP BY trade_date"""
DRAWDOWN_SERIES_SQL = _RECURSIVE + """
SELECT trade_date, 1.0 - nav / max(nav) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS drawdown
FROM navs"""
NORMALIZED_EQUITY_SQL = _RECURSIVE + """
SELECT trade_date, nav / first_value(nav) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
       AS equity
FROM navs"""
PERFORMANCE_METRICS_SQL = _RECURSIVE + """
, x AS (
  SELECT trade_date, nav, nav / lag(nav) OVER (ORDER BY trade_date) - 1.0 AS ret,
         nav / max(nav) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1.0 AS dd_t
  FROM navs
),
a AS (
  SELECT date_diff('day', min(trade_date), max(trade_date)) / 365.0 AS years,
         arg_max(nav, trade_date) AS last_nav, stddev_samp(ret) * sqrt(252.0) AS stdev, min(dd_t) AS dd
  FROM x
),
m AS (SELECT *, CASE WHEN years > 0 THEN pow(last_nav / 1e6, 1.0 / years) - 1.0 END AS cagr FROM a)
SELECT years, cagr, stdev, dd, CASE WHEN stdev <> 0 THEN cagr / stdev END AS sharpe FROM m"""

# The index level on each equity-curve date is the latest level on or before
# it; the benchmark compounds next-row returns from 1e6 and is null from the
# first missing return on (so always on the last row).
BENCHMARK_CURVE_SQL = "WITH RECURSIVE " + ",".join((*_BACKTEST_CTES, PAYLOAD_ROWS_CTE.format(kind="index"))) + """,
ix AS (
  SELECT trade_date, close AS level FROM (
    SELECT CAST(try_strptime(e->>'$.TRADEDATE', '%Y-%m-%d') AS DATE) AS trade_date,
           TRY_CAST(e->>'$.CLOSE' AS DOUBLE) AS close,
           row_number() OVER (PARTITION BY CAST(try_strptime(e->>'$.TRADEDATE', '%Y-%m-%d') AS DATE)
                              ORDER BY page DESC) AS rn
    FROM pl_flat WHERE e->>'$.SECID' = 'ZXMAIN') t
  WHERE rn = 1 AND trade_date IS NOT NULL
),
bl AS (
  SELECT n.trade_date, (SELECT i.level FROM ix i WHERE i.trade_date <= n.trade_date AND i.level IS NOT NULL
                        ORDER BY i.trade_date DESC LIMIT 1) AS level
  FROM navs n
),
br AS (SELECT trade_date, CASE WHEN level <> 0 THEN lead(level) OVER (ORDER BY trade_date) / level END - 1.0 AS ret FROM bl)
SELECT trade_date,
       CASE WHEN sum(CASE WHEN ret IS NULL THEN 1 ELSE 0 END) OVER run = 0 THEN 1e6 * product(1.0 + ret) OVER run END
         AS bench
FROM br WINDOW run AS (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def rebalance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled rebalance dates of the two-year ranking for each frequency."""
    bt = Backtest(spark, root, years=(2.0,), sizes=(15,))
    return BT.rebalance_calendar(bt.ranked_dates, bt.frequencies, keys=["years"]).select("frequency", "trade_date")


def halt_rebalance_dates(spark: SparkSession, root: str) -> DataFrame:
    """Extra rebalance dates of the default configuration caused by trading halts."""
    return _single(spark, root).halts.select("trade_date")


def rebalance_schedule(spark: SparkSession, root: str) -> DataFrame:
    """All rebalance dates of the default configuration."""
    return _single(spark, root).schedule.select("trade_date")


def effective_rebalances(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rebalances of the default configuration with their holdings."""
    return _single(spark, root).effective.select("rebalance_date", "ticker", "weight")


def holding_panel(spark: SparkSession, root: str) -> DataFrame:
    """Holdings of the default configuration expanded over their holding periods."""
    return _single(spark, root).panel.select("rebalance_date", "trade_date", "ticker", "weight", "gain")


def portfolio_nav(spark: SparkSession, root: str) -> DataFrame:
    """Equity curve of the default configuration."""
    return _single(spark, root).nav.select("trade_date", "nav")


def gain_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Date by ticker gains of the default configuration's positions."""
    return BT.gain_matrix(_single(spark, root).panel).select("trade_date", "gains")


def performance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Growth, volatility, drawdown and Sharpe ratio of the default configuration."""
    m = BT.performance_metrics(_single(spark, root).nav, _single(spark, root).configs)
    return m.select(F.col("years_run").alias("years"), "cagr", "stdev", "dd", "sharpe")


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily drawdown of the default configuration."""
    return BT.drawdown_series(_single(spark, root).nav).select("trade_date", "drawdown")


def normalized_equity(spark: SparkSession, root: str) -> DataFrame:
    """Equity curve of the default configuration divided by its first value."""
    return BT.normalized_equity(_single(spark, root).nav).select("trade_date", "equity")


def benchmark_curve(spark: SparkSession, root: str, index_id: str = "ZXMAIN") -> DataFrame:
    """The benchmark index compounded from capital on the default configuration's dates."""
    levels = PL.index_history(read_table(spark, root, "payloads"), index_id)
    return BT.benchmark_curve(_single(spark, root).nav, levels).select("trade_date", "bench")


def run_grid(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Run the whole grid and store its metrics and curves under ``out`` (a fresh shared folder by default)."""
    out = out or run_dir(spark, "backtest")
    bt = Backtest(spark, root)
    ST.results_store(bt.metrics, bt.nav, out)
    return out


def backtest_grid(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of all 96 configurations, written to and read back from the results store."""
    metrics, _ = ST.read_results(spark, run_grid(spark, root))
    return metrics.select("config_id", "years", "n", "frequency", "cagr", "stdev", "dd", "sharpe")


def results_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored equity curves of all configurations."""
    _, curves = ST.read_results(spark, run_grid(spark, root))
    return curves


def strategy_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All configurations ordered by Sharpe ratio."""
    return BT.strategy_leaderboard(backtest_grid(spark, root)).select("config_id", "sharpe", "place")
