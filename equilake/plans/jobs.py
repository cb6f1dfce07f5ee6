"""Whole jobs: the weekly history build, the portfolio job and the weekly chain of both.

Each job writes its tables under an output folder (by default a fresh folder
under the shared ``spark.checkpoint.dir``) and returns its main result read
back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators import bars as B
from equilake.operators import portfolio as P
from equilake.operators import quality as Q
from equilake.operators import securities as S
from equilake.plans import base
from equilake.plans import strategy
from equilake.plans import trading
from equilake.plans.feeds import _RECONCILE_BASE, DIVIDEND_ADJUSTED_CTE, AdjustmentChain, freshness_check
from equilake.plans.history import CLEAN_BARS_CTE, _with
from equilake.session import cut_lineage, run_dir
from equilake.sources import payloads as PL
from equilake.sources import stores as STO
from equilake.sources.tables import read_table
from equilake.sources.versions import read_latest, write_version
from equilake.streaming.bars import append_days, read_history

PORTFOLIO_ID = "lowvol-15"


def _store_ctes(cutoff: str) -> tuple[str, ...]:
    """Reference SQL (DuckDB dialect) of a store whose bars were loaded before ``cutoff``, and to which later loads added absent days."""
    return (
        f"raw_stored AS (SELECT * FROM raw_bars WHERE loaded_at < TIMESTAMPTZ '{cutoff}')",
        f"raw_daily AS (SELECT * FROM raw_bars WHERE loaded_at >= TIMESTAMPTZ '{cutoff}')",
        CLEAN_BARS_CTE.replace("FROM raw_bars", "FROM raw_stored").replace("clean_bars AS (", "stored_bars AS (", 1),
        CLEAN_BARS_CTE.replace("FROM raw_bars", "FROM raw_daily").replace("clean_bars AS (", "daily_bars AS (", 1),
        """clean_bars AS (
  SELECT * FROM stored_bars UNION ALL
  SELECT * FROM daily_bars WHERE trade_date NOT IN (SELECT trade_date FROM stored_bars)
)""",
    )


INCREMENTAL_APPEND_SQL = _with(*_store_ctes("2022-01-01 00:00:00+00")) + "SELECT ticker, trade_date, close, volume, shares, loaded_at FROM clean_bars"

# Dividends that two feeds agree on, then open ones that another feed reported 1 to 29 days earlier.
GROWN_HISTORY_SQL = _with(*_store_ctes("2024-07-01 00:00:00+00"), *_RECONCILE_BASE[1:], """
open_rows AS (
  SELECT ticker, last_buy_date, ex_date, feed, amount FROM (
    SELECT ticker, last_buy_date, ex_date, a AS "A", b AS "B", c AS "C" FROM agreement WHERE NOT (ag_ab OR ag_ac OR ag_bc)) o
  UNPIVOT (amount FOR feed IN ("A", "B", "C")) WHERE amount <> 0
),
paid AS (
  SELECT ticker, last_buy_date, dividend AS amount FROM consensus WHERE dividend IS NOT NULL
  UNION ALL
  SELECT l.ticker, l.last_buy_date, arg_min(l.amount, strpos('AB AC BA BC CA CB', l.feed || e.feed))
  FROM open_rows l JOIN open_rows e ON l.ticker = e.ticker AND l.feed <> e.feed AND round(l.amount, 8) = round(e.amount, 8)
    AND date_diff('day', e.ex_date, l.ex_date) BETWEEN 1 AND 29
  GROUP BY l.ticker, l.last_buy_date
)""", DIVIDEND_ADJUSTED_CTE.replace("FROM deduped", "FROM paid")) + """
SELECT ticker, trade_date, s.close, s.split, d.dividend, open_adj, high_adj, low_adj, close_adj
FROM div_adjusted d JOIN split_adjusted s USING (ticker, trade_date)"""


def incremental_append(spark: SparkSession, root: str,
                       cutoff: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),
                       out: str | None = None) -> DataFrame:
    """Bars loaded before ``cutoff`` form the stored history; later loads add only days it lacks.

    Each load is a new version of the store that holds its own days, so stored days are never touched.
    """
    history = store_bars(spark, root, out or run_dir(spark, "bar-history"), cutoff)
    return history.select("ticker", "trade_date", "close", "volume", "shares", "loaded_at")


def store_bars(spark: SparkSession, root: str, store: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Add the landed bars of days that the store lacks, and return all it holds.

    With a ``cutoff``, bars loaded before it are stored first and later ones add only days still absent.
    """
    raw = read_table(spark, root, "raw_bars")
    loads = [raw]
    if cutoff:
        is_early = F.col("loaded_at") < F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
        loads = [raw.filter(is_early), raw.filter(~is_early)]
    for load in loads:
        append_days(B.clean_bars(load), store)
    return read_history(spark, store)


def grow_history(spark: SparkSession, root: str, out: str, cutoff: dt.datetime | None = None) -> tuple[DataFrame, AdjustmentChain]:
    """Add what has landed to the stores under ``out`` and rebuild the adjusted history from all they hold.

    Bars are kept in ``bars`` and security descriptions in ``master``, where only absent days and tickers
    are added. The history is written as a new version of ``adjusted``, which also has each bar's asset
    class and category; a repeated (ticker, trade_date) fails the run before that. Returns the history
    read back, and the chain of its intermediate tables.
    """
    bars = store_bars(spark, root, f"{out}/bars", cutoff)
    master = STO.upsert_in_place(spark, f"{out}/master", base.master(spark, root), ["ticker"])
    chain = AdjustmentChain(spark, root, bars, master, matched_by="ex_date")
    Q.fail_if_any(Q.duplicate_keys(chain.adjusted, ["ticker", "trade_date"]), "repeated bars in the adjusted history")
    history = chain.described_history
    write_version(history, f"{out}/adjusted")
    return read_latest(spark, f"{out}/adjusted", history.schema), chain


def grown_history(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), out: str | None = None) -> DataFrame:
    """The adjusted history of a bar store to which the days landed since ``cutoff`` were added."""
    history, _ = grow_history(spark, root, out or run_dir(spark, "grown"), cutoff)
    return history.select("ticker", "trade_date", "close", "split", "dividend", "open_adj", "high_adj", "low_adj", "close_adj")


def restated_history(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), out: str | None = None) -> DataFrame:
    """Tickers whose published adjusted prices change through the days landed since ``cutoff``."""
    out = out or run_dir(spark, "restated")
    is_early = F.col("loaded_at") < F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    earlier = B.clean_bars(read_table(spark, root, "raw_bars").filter(is_early))
    before = AdjustmentChain(spark, root, earlier, base.master(spark, root), matched_by="ex_date").history
    after, chain = grow_history(spark, root, out, cutoff)
    return Q.restatements(before, after, S.canonical_map(S.ticker_renames(chain.enriched)))


def make_clean_run(spark: SparkSession, root: str, out: str | None = None,
                   as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """The weekly history build; returns the adjusted history with asset classes and categories.

    Besides the stores of ``grow_history``, it writes reports: weekdays without stored bars, sessions
    that a probe ticker traded on but the store lacks, and keys that repeat after renames. All look at
    the whole store, so a run that only lands new days keeps all earlier ones.
    """
    out = out or run_dir(spark, "make-clean")
    history, chain = grow_history(spark, root, out)
    stored = read_history(spark, f"{out}/bars")
    reports = {
        "missing_sessions": B.missing_sessions(stored, read_table(spark, root, "closure_days"), as_of=as_of),
        "coverage_gaps": B.coverage_gaps(PL.candle_sessions(read_table(spark, root, "payloads")), stored, as_of),
        "duplicate_keys": Q.duplicate_keys(S.canonical_tickers(chain.enriched, S.ticker_renames(chain.enriched)), ["ticker", "trade_date"]),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out}/reports/{name}")
    return history


def publish_weights(spark: SparkSession, weights: DataFrame, path: str, portfolio_id: str = PORTFOLIO_ID) -> DataFrame:
    """Publish ``weights`` as the current version and keep exactly one previous version.

    The publication is a CSV table partitioned by (portfolio_id, slot), with
    slot ``current`` or ``previous``; the old current version becomes the
    previous one. Only this portfolio's two partitions are rewritten.
    Returns the published rows with their slot.
    """
    cols = ["as_of", "Ticker", "Weight", "rank", "vol"]
    new = weights.select("as_of", F.col("ticker").alias("Ticker"), F.col("weight").alias("Weight"), "rank", "vol")
    schema = "as_of date, Ticker string, Weight double, rank int, vol double, portfolio_id string, slot string"
    parts = [new.withColumn("slot", F.lit("current"))]
    if STO.table_exists(spark, path):
        old = STO.read_csv(spark, path, schema).filter(
            (F.col("portfolio_id") == portfolio_id) & (F.col("slot") == "current"))
        new_as_of = new.select(F.col("as_of").alias("_new_as_of")).distinct()
        older = old.join(new_as_of, F.col("as_of") != F.col("_new_as_of"), "left_semi")
        kept_prev = STO.read_csv(spark, path, schema).filter(
            (F.col("portfolio_id") == portfolio_id) & (F.col("slot") == "previous"))
        prev = older.select(*cols).withColumn("slot", F.lit("previous"))
        same_day = old.join(new_as_of, F.col("as_of") == F.col("_new_as_of"), "left_semi")
        prev = prev.unionByName(kept_prev.join(same_day.select("as_of").limit(1), how="left_semi").select(*cols, "slot"))
        parts.append(prev)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = cut_lineage(out.withColumn("portfolio_id", F.lit(portfolio_id)))
    STO.write_csv(out, path, ["portfolio_id", "slot"])
    return STO.read_csv(spark, path, schema).filter(F.col("portfolio_id") == portfolio_id)


def low_volatility_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The portfolio job: fails before publishing on a stale history, else publishes the latest portfolio.

    Also writes the portfolio diff against the previous version and the top
    gainers for the report. Returns the published portfolio.
    """
    out = out or run_dir(spark, "low-volatility")
    Q.fail_if_any(freshness_check(spark, root), "adjusted history is not fresh")
    weights = cut_lineage(strategy.latest_portfolio(spark, root))
    published = publish_weights(spark, weights, f"{out}/weights")
    versions = published.select(
        F.col("portfolio_id"), F.col("as_of"), F.col("Ticker").alias("ticker"), F.col("Weight").alias("weight"))
    P.portfolio_diff(versions).write.mode("overwrite").parquet(f"{out}/report/diff")
    P.top_gainers(P.trailing_returns(B.repair_bars(base.clean(spark, root)))).write.mode("overwrite").parquet(
        f"{out}/report/gainers")
    return weights.select("as_of", "ticker", "rank", "vol", "weight")


def publish_portfolio(spark: SparkSession, history: DataFrame, bars: DataFrame, out: str) -> DataFrame:
    """Publish the current portfolio of an adjusted history, with its changes since the previous version.

    Fails before publishing if the history ends before the stored ``bars``.
    """
    Q.fail_if_any(Q.freshness_check(history, bars), "adjusted history is not fresh")
    weights = cut_lineage(strategy.portfolio_of_history(history))
    published = publish_weights(spark, weights, f"{out}/weights")
    versions = published.select("portfolio_id", "as_of", F.col("Ticker").alias("ticker"), F.col("Weight").alias("weight"))
    P.portfolio_diff(versions).write.mode("overwrite").parquet(f"{out}/report/diff")
    return weights.select("as_of", "ticker", "rank", "vol", "weight")


def weekly_portfolio(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), out: str | None = None) -> DataFrame:
    """This week's portfolio from the whole stored history, however few days have landed since the last run."""
    out = out or run_dir(spark, "weekly-portfolio")
    history, _ = grow_history(spark, root, f"{out}/history", cutoff)
    return publish_portfolio(spark, history, read_history(spark, f"{out}/history/bars"), f"{out}/portfolio")


def weekly_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The scheduled week: history build with its reports, then the portfolio of the whole stored history."""
    out = out or run_dir(spark, "weekly")
    history = make_clean_run(spark, root, f"{out}/history")
    return publish_portfolio(spark, history, read_history(spark, f"{out}/history/bars"), f"{out}/portfolio")


def trading_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the accounts' allocations, the order sheet and all rejected rows; fail on rows that can't be traded.

    ``out`` must not hold an earlier run. It gets ``allocations``, ``unpriced`` (weight sets
    without a usable price), ``orders`` (CSV) and ``rejected``. Rejected rows of any rule but
    ``date`` raise ``QualityError`` once everything is written. Returns the allocations.
    """
    out = out or run_dir(spark, "trading")
    trading.rejected_rows(spark, root).write.parquet(f"{out}/rejected")
    allocations, unpriced = P.account_allocations(
        read_table(spark, root, "accounts"), read_table(spark, root, "published_weights"),
        P.quotes_ingest(read_table(spark, root, "quote_updates")))
    allocations.write.parquet(f"{out}/allocations")
    unpriced.write.parquet(f"{out}/unpriced")
    trading.order_sheet(spark, root).write.option("header", True).csv(f"{out}/orders")
    Q.fail_if_any(spark.read.parquet(f"{out}/rejected"), "rows that can't be traded", allowed_rules=("date",))
    return spark.read.parquet(f"{out}/allocations")
