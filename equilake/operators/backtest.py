"""Backtests of the low-volatility strategy over parameter grids, as table operators.

Every step is keyed by ``config_id`` (or by ``years`` before the size and
frequency are known), so one plan evaluates a whole grid: the features of all
lookbacks come from one window pass, and later steps partition by
configuration. No loop runs over dates, segments or configurations.

Timing: a portfolio chosen at the close of day ``r`` is bought at the next
bar's open; the value labelled ``t`` is measured at the open after ``t``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.functions.numeric import safe_ratio

GRID_YEARS = (0.25, 0.5, 1.0, 2.0, 5.0, 10.0)
GRID_SIZES = (10, 15, 20, 30)
GRID_FREQUENCIES = ("W", "M", "Q", "Y")
CAPITAL = 1e6


def format_years(years: float) -> str:
    """Shortest decimal form of a lookback: 0.25, 0.5, 1, 2, 5, 10."""
    return f"{years:g}"


def config_id(years: float, n: int, frequency: str) -> str:
    return f"{format_years(years)}_{n}_{frequency}"


def grid_configs(
    spark: SparkSession,
    years: Sequence[float] = GRID_YEARS,
    sizes: Sequence[int] = GRID_SIZES,
    frequencies: Sequence[str] = GRID_FREQUENCIES,
    capital: float = CAPITAL,
) -> DataFrame:
    """One row per configuration: (config_id, years, n, frequency, capital)."""
    for f in frequencies:
        if f not in GRID_FREQUENCIES:
            raise ValueError(f"unknown rebalance frequency {f!r}")
    rows = [(config_id(y, n, f), float(y), int(n), f, float(capital)) for y in years for n in sizes for f in frequencies]
    return spark.createDataFrame(rows, "config_id string, years double, n int, frequency string, capital double")


def forward_open_gain(bars: DataFrame) -> DataFrame:
    """``gain = next open / open`` per ticker; null on the last bar or when an open is missing."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return bars.withColumn("gain", safe_ratio(F.lead("open").over(w), F.col("open")))


def delisting_guard(screen: DataFrame, last_bars: DataFrame, days: int = 8, keys: Sequence[str] = ("years",)) -> DataFrame:
    """Drop candidates less than ``days`` before their last bar, unless that bar is the last eligible date.

    ``last_bars`` is (ticker, last_bar). The last eligible date is the
    screen's latest date within each group of ``keys``; it comes from a small
    aggregate broadcast back. ``days = 0`` disables the guard.
    """
    if days <= 0:
        return screen
    last_eligible = screen.groupBy(*keys).agg(F.max("trade_date").alias("last_eligible"))
    j = screen.join(F.broadcast(last_eligible), list(keys)).join(last_bars, "ticker", "left")
    near_end = F.datediff(F.col("last_bar"), F.col("trade_date")) < days
    keep = ~F.coalesce(near_end, F.lit(False)) | (F.col("last_bar") == F.col("last_eligible"))
    return j.filter(keep).drop("last_eligible", "last_bar")


def holdings_by_size(candidates: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ("years",)) -> DataFrame:
    """For each portfolio size ``n``: a date's ``n`` best ranks with inverse-volatility weights.

    Rows are replicated once per size they belong to (a row ranked 12th is in
    the 15, 20 and 30 portfolios) through a join with the broadcast list of sizes.
    """
    spark = candidates.sparkSession
    size_df = spark.createDataFrame([(int(n),) for n in sizes], "n int")
    w = Window.partitionBy(*keys, "trade_date").orderBy("rank", "ticker")
    picked = candidates.withColumn("pick", F.row_number().over(w)).filter(F.col("pick") <= max(sizes))
    rep = picked.join(F.broadcast(size_df), F.col("pick") <= F.col("n"))
    inv = F.lit(1.0) / F.col("vol")
    return rep.withColumn("weight", inv / F.sum(inv).over(Window.partitionBy(*keys, "n", "trade_date"))).drop("pick")


def ranked_dates(ranked: DataFrame, keys: Sequence[str] = ("years",)) -> DataFrame:
    """Dates with at least one non-null rank."""
    return ranked.filter(F.col("rank").isNotNull()).select(*keys, "trade_date").distinct()


def period_number(frequency: F.Column, date: F.Column) -> F.Column:
    """ISO week, month, quarter or year number of ``date`` for the frequency code W, M, Q or Y."""
    return (
        F.when(frequency == "W", F.weekofyear(date))
        .when(frequency == "M", F.month(date))
        .when(frequency == "Q", F.quarter(date))
        .when(frequency == "Y", F.year(date))
    )


def rebalance_calendar(dates: DataFrame, frequencies: Sequence[str], keys: Sequence[str] = ("years",)) -> DataFrame:
    """Dates whose period number differs from the next date's; the final date counts except for weekly.

    Periods are compared by number alone (a year boundary with equal week
    numbers is not a change).
    """
    for f in frequencies:
        if f not in GRID_FREQUENCIES:
            raise ValueError(f"unknown rebalance frequency {f!r}")
    spark = dates.sparkSession
    freq = spark.createDataFrame([(f,) for f in frequencies], "frequency string")
    d = dates.crossJoin(F.broadcast(freq)).withColumn("num", period_number(F.col("frequency"), F.col("trade_date")))
    w = Window.partitionBy(*keys, "frequency").orderBy("trade_date")
    nxt = F.lead("num").over(w)
    picked = F.when(nxt.isNull(), F.col("frequency") != "W").otherwise(F.col("num") != nxt)
    return d.withColumn("picked", picked).filter(F.col("picked")).select(*keys, "frequency", "trade_date")


def last_bar_before(probes: DataFrame, bars: DataFrame, probe_date: str = "probe_date") -> DataFrame:
    """For each probe (ticker, ``probe_date``, ...), the ticker's last bar date strictly before it.

    An as-of join done as one sort per ticker: probes and bars are unioned and
    a running ``last(bar_date, ignorenulls)`` is read at each probe. Probes
    sort before a bar of the same day, so that bar is not counted.
    """
    extra = [c for c in probes.columns if c not in ("ticker", probe_date)]
    p = probes.select("ticker", F.col(probe_date).alias("_d"), F.lit(0).alias("_k"),
                      F.lit(None).cast("date").alias("_bar"), F.struct(*extra).alias("_p"))
    b = bars.select("ticker", F.col("trade_date").alias("_d"), F.lit(1).alias("_k"),
                    F.col("trade_date").alias("_bar"), F.lit(None).cast(p.schema["_p"].dataType).alias("_p"))
    w = Window.partitionBy("ticker").orderBy("_d", "_k").rowsBetween(Window.unboundedPreceding, 0)
    u = p.unionByName(b).withColumn("last_bar", F.last("_bar", ignorenulls=True).over(w))
    return u.filter(F.col("_k") == 0).select("ticker", F.col("_d").alias(probe_date), "_p.*", "last_bar")


def halt_rebalance_dates(calendar: DataFrame, holdings: DataFrame, bars: DataFrame, gap: int = 4) -> DataFrame:
    """Extra rebalance dates: a holding whose last bar before the next scheduled date is over ``gap`` days earlier.

    ``calendar`` is (config_id, frequency, trade_date); ``holdings`` is
    (config_id, trade_date, ticker). One pass over the schedule; weekly
    schedules get none.
    """
    w = Window.partitionBy("config_id").orderBy("trade_date")
    cal = calendar.filter(F.col("frequency") != "W").withColumn("r2", F.lead("trade_date").over(w)).filter(
        F.col("r2").isNotNull()
    )
    probes = holdings.join(cal.select("config_id", "trade_date", "r2"), ["config_id", "trade_date"]).select(
        "ticker", F.col("r2").alias("probe_date"), "config_id"
    )
    found = last_bar_before(probes, bars)
    late = found.filter(F.datediff(F.col("probe_date"), F.col("last_bar")) > gap)
    return late.select("config_id", F.col("last_bar").alias("trade_date")).distinct()


def rebalance_schedule(calendar: DataFrame, halts: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct union of scheduled and halt-driven dates, limited to the configuration's ranked dates.

    ``dates`` is (config_id, trade_date) of ranked dates.
    """
    u = calendar.select("config_id", "trade_date").unionByName(halts.select("config_id", "trade_date")).distinct()
    return u.join(dates, ["config_id", "trade_date"], "left_semi")


def effective_rebalances(holdings: DataFrame) -> DataFrame:
    """Rebalances that add at least one ticker to the last accepted portfolio; the first is always accepted.

    ``holdings`` is (config_id, trade_date, ticker, weight) on schedule dates.
    The skip rule compares with the last *accepted* set, so it is a fold: each
    configuration's date-sorted ticker sets are folded with ``aggregate``. The
    folded array holds one entry per rebalance date of one configuration.
    """
    sets = holdings.groupBy("config_id", "trade_date").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    per_config = sets.groupBy("config_id").agg(
        F.array_sort(F.collect_list(F.struct("trade_date", "tickers"))).alias("steps")
    )
    init = F.struct(F.array().cast("array<string>").alias("last"), F.array().cast("array<date>").alias("acc"))

    def step(acc, x):
        take = (F.size(acc["acc"]) == 0) | (F.size(F.array_except(x["tickers"], acc["last"])) > 0)
        return F.when(take, F.struct(x["tickers"].alias("last"), F.concat(acc["acc"], F.array(x["trade_date"])).alias("acc"))).otherwise(acc)

    accepted = per_config.select("config_id", F.explode(F.aggregate("steps", init, step, lambda a: a["acc"])).alias("trade_date"))
    return holdings.join(accepted, ["config_id", "trade_date"]).withColumnRenamed("trade_date", "rebalance_date")


def _month_index(date: F.Column) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def holding_panel(effective: DataFrame, gains: DataFrame, end_date: DataFrame) -> DataFrame:
    """Accepted holdings expanded over (rebalance, next rebalance] with daily gains.

    ``gains`` is (ticker, trade_date, gain); ``end_date`` is a one-row
    (end_date) that closes the last segment. Panel dates of a segment are the
    dates on which any of its holdings has a bar; a holding without a bar that
    day, or with a null gain, gains 1. The range condition is evaluated after
    an equi-join on (ticker, month), so each holding only meets the bars of
    the months its segment covers. Each segment day's gains (at most one per
    holding) are folded into a map and joined back to the segment's holdings.
    """
    seg = effective.select("config_id", "rebalance_date").distinct()
    w = Window.partitionBy("config_id").orderBy("rebalance_date")
    seg = seg.withColumn("next_date", F.lead("rebalance_date").over(w)).crossJoin(F.broadcast(end_date)).withColumn(
        "seg_end", F.coalesce(F.col("next_date"), F.col("end_date"))
    ).drop("next_date", "end_date")
    held = effective.select("config_id", "rebalance_date", "ticker", "weight").join(seg, ["config_id", "rebalance_date"])
    first, last = _month_index(F.col("rebalance_date")), _month_index(F.col("seg_end"))
    # The segment table is small, so adaptive execution would fold it into one
    # partition and the expansion below (held rows x months x bars) would run
    # in one task. A fixed-count hash partitioning on the join key spreads it,
    # and a sort-merge join with the gains reuses it instead of shuffling again.
    parts = int(effective.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = held.withColumn("bucket", F.explode(F.sequence(first, F.greatest(last, first)))).repartition(
        parts, "ticker", "bucket")
    g = gains.select("ticker", "trade_date", "gain", _month_index(F.col("trade_date")).alias("bucket"))
    hits = buckets.join(g, ["ticker", "bucket"]).filter(
        (F.col("trade_date") > F.col("rebalance_date")) & (F.col("trade_date") <= F.col("seg_end"))
    )
    days = hits.groupBy("config_id", "rebalance_date", "trade_date").agg(
        F.map_from_entries(F.collect_list(F.struct("ticker", "gain"))).alias("day_gains")
    )
    panel = days.join(held.select("config_id", "rebalance_date", "ticker", "weight"), ["config_id", "rebalance_date"])
    gain = F.coalesce(F.try_element_at(F.col("day_gains"), F.col("ticker")), F.lit(1.0))
    return panel.select("config_id", "rebalance_date", "trade_date", "ticker", "weight", gain.alias("gain"))


def portfolio_nav(panel: DataFrame, configs: DataFrame) -> DataFrame:
    """Buy-and-hold value through successive segments, from each configuration's capital.

    Within a segment ``R(t) = sum(weight x product of gains up to t)``; the
    segment's value is its start value times ``R(t)``, and each segment starts
    from the previous one's last value. The start value is the product of the
    earlier segments' last ``R``: a running product over the configuration's
    dates of ``R`` on segment-end rows, up to the previous row, so nothing is
    divided back out. The panel is shuffled once by configuration; every later
    window and aggregate reuses that partitioning.
    """
    by_cfg = panel.repartition("config_id")
    w = Window.partitionBy("config_id", "rebalance_date", "ticker").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0)
    grown = by_cfg.withColumn("cum", F.product("gain").over(w))
    r = grown.groupBy("config_id", "rebalance_date", "trade_date").agg(F.sum(F.col("weight") * F.col("cum")).alias("R"))
    seg_last = F.col("trade_date") == F.max("trade_date").over(Window.partitionBy("config_id", "rebalance_date"))
    r = r.withColumn("_end", F.when(seg_last, F.col("R")).otherwise(F.lit(1.0)))
    before = Window.partitionBy("config_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("prior", F.coalesce(F.product("_end").over(before), F.lit(1.0)))
    nav = r.join(F.broadcast(configs.select("config_id", "capital")), "config_id")
    return nav.select("config_id", "trade_date", (F.col("capital") * F.col("prior") * F.col("R")).alias("nav"))


def performance_metrics(nav: DataFrame, configs: DataFrame) -> DataFrame:
    """Per configuration: years, CAGR from capital, annualised deviation of row returns, max drawdown, Sharpe.

    Configurations without a curve get null metrics.
    """
    w = Window.partitionBy("config_id").orderBy("trade_date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = nav.withColumn("ret", safe_ratio(F.col("nav"), F.lag("nav").over(w)) - F.lit(1.0)).withColumn(
        "dd_t", safe_ratio(F.col("nav"), F.max("nav").over(run)) - F.lit(1.0)
    )
    agg = x.groupBy("config_id").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.max_by("nav", "trade_date").alias("last_nav"),
        (F.stddev_samp("ret") * F.lit(math.sqrt(252.0))).alias("stdev"),
        F.min("dd_t").alias("dd"),
    )
    m = configs.join(agg, "config_id", "left")
    years = F.datediff(F.col("last_date"), F.col("first_date")) / F.lit(365.0)
    growth = safe_ratio(F.col("last_nav"), F.col("capital"))
    cagr = F.when(years > 0, F.pow(growth, F.lit(1.0) / years) - F.lit(1.0))
    return m.withColumn("years_run", years).withColumn("cagr", cagr).withColumn(
        "sharpe", safe_ratio(F.col("cagr"), F.col("stdev"))
    )


def drawdown_series(nav: DataFrame) -> DataFrame:
    """``1 - nav / running max`` per configuration (positive, unlike the metric ``dd``)."""
    run = Window.partitionBy("config_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return nav.withColumn("drawdown", F.lit(1.0) - safe_ratio(F.col("nav"), F.max("nav").over(run)))


def normalized_equity(nav: DataFrame) -> DataFrame:
    """``nav`` divided by the configuration's first ``nav`` (not by capital)."""
    first = Window.partitionBy("config_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return nav.withColumn("equity", safe_ratio(F.col("nav"), F.first("nav").over(first)))


def gain_matrix(panel: DataFrame) -> DataFrame:
    """Per configuration and date, a ``ticker -> gain`` map of the positions held that day."""
    return panel.groupBy("config_id", "trade_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("ticker", "gain")))).alias("gains")
    )


def benchmark_curve(nav: DataFrame, index_levels: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Index value compounded from ``capital`` over the portfolio's dates.

    A date without an index level takes the latest earlier level (as-of, via
    a running ``last`` over the union of both date lists); ``ret`` is the next
    row's level over this one's; the value is capital times the product of
    ``1 + ret`` from the first known level up to this row, null before that
    level and once a later return is missing (so the last row is null).
    """
    d = nav.select("config_id", "trade_date", F.lit(1).alias("_k"), F.lit(None).cast("double").alias("_lvl"))
    configs = nav.select("config_id").distinct()
    lv = index_levels.crossJoin(F.broadcast(configs)).select(
        "config_id", "trade_date", F.lit(0).alias("_k"), F.col("close").alias("_lvl"))
    w_all = Window.partitionBy("config_id").orderBy("trade_date", "_k").rowsBetween(Window.unboundedPreceding, 0)
    u = d.unionByName(lv).withColumn("level", F.last("_lvl", ignorenulls=True).over(w_all)).filter(F.col("_k") == 1)
    w = Window.partitionBy("config_id").orderBy("trade_date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("ret", safe_ratio(F.lead("level").over(w), F.col("level")) - F.lit(1.0))
    missing = F.sum((F.col("level").isNotNull() & F.col("ret").isNull()).cast("int")).over(run)
    bench = F.when(F.col("level").isNotNull() & (missing == 0), F.lit(capital) * F.product(F.lit(1.0) + F.col("ret")).over(run))
    return u.select("config_id", "trade_date", bench.alias("bench"))


def strategy_leaderboard(metrics: DataFrame) -> DataFrame:
    """Configurations with a Sharpe ratio, placed by Sharpe descending, ties by config_id."""
    w = Window.orderBy(F.col("sharpe").desc(), F.col("config_id"))
    return metrics.filter(F.col("sharpe").isNotNull()).withColumn("place", F.row_number().over(w).cast("int"))
