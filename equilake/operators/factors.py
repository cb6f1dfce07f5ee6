"""Liquidity, size and downside-volatility factors, ranks and the low-volatility screen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numeric import day_number, round_half_up, safe_ratio


def lookback_days(years: float) -> int:
    """Calendar length of a lookback: 365 x years, halves to even (0.25 y -> 91, 0.5 y -> 182)."""
    return int(round(365 * years))


def min_rows(years: float) -> int:
    """Rows a volatility window needs: 126, or 45 for lookbacks under half a year."""
    return 45 if years < 0.5 else 126


def _by_ticker_days() -> Window:
    return Window.partitionBy("ticker").orderBy("day")


def rolling_liquidity(bars: DataFrame, days: int = 50) -> DataFrame:
    """Mean volume and turnover (close x volume) over the calendar window (t - days, t] per ticker."""
    w = _by_ticker_days().rangeBetween(-(days - 1), 0)
    turnover = F.col("close") * F.col("volume").cast("double")
    return (
        bars.withColumn("day", day_number("trade_date"))
        .withColumn("avg_volume", F.avg(F.col("volume").cast("double")).over(w))
        .withColumn("avg_turnover", F.avg(turnover).over(w))
        .drop("day")
    )


def _nearest_rank_quantiles(df: DataFrame, value: str, qs: Sequence[float]) -> DataFrame:
    """Per date, the sorted value at zero-based position floor((n - 1) x q + 0.5) for each q."""
    vals = df.filter(F.col(value).isNotNull()).select("trade_date", value)
    w = Window.partitionBy("trade_date").orderBy(value)
    ranked = vals.withColumn("rn", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("trade_date"))
    )
    aggs = []
    for q in qs:
        pos = F.floor((F.col("n") - 1) * F.lit(q) + F.lit(0.5))
        aggs.append(F.max(F.when(F.col("rn") == pos, F.col(value))).alias(f"q{int(round(q * 100))}"))
    return ranked.groupBy("trade_date").agg(*aggs)


def market_cross_section(panel: DataFrame) -> DataFrame:
    """Per date over the investable panel: capitalisation median, mean, 0.7 and 0.9 quantiles,
    and median and mean of average volume and turnover, all rounded half up to whole numbers."""
    stats = panel.groupBy("trade_date").agg(
        F.median("market_cap").alias("cap_median"),
        F.avg("market_cap").alias("cap_mean"),
        F.median("avg_volume").alias("vol_median"),
        F.avg("avg_volume").alias("vol_mean"),
        F.median("avg_turnover").alias("turn_median"),
        F.avg("avg_turnover").alias("turn_mean"),
    )
    quants = _nearest_rank_quantiles(panel, "market_cap", (0.7, 0.9)).withColumnsRenamed(
        {"q70": "cap_q70", "q90": "cap_q90"}
    )
    out = stats.join(quants, "trade_date", "left")
    cols = ["cap_median", "cap_mean", "cap_q70", "cap_q90", "vol_median", "vol_mean", "turn_median", "turn_mean"]
    return out.select("trade_date", *[round_half_up(F.col(c)).alias(c) for c in cols])


def daily_returns(panel: DataFrame, price: str = "close_adj") -> DataFrame:
    """``ret`` = price / previous row's price - 1 per ticker (null becomes 0); ``downside`` = min(ret, 0)."""
    w = _by_ticker_days()
    ret = F.coalesce(safe_ratio(F.col(price), F.lag(price).over(w)) - F.lit(1.0), F.lit(0.0))
    return (
        panel.withColumn("day", day_number("trade_date"))
        .withColumn("ret", ret)
        .withColumn("downside", F.least(F.col("ret"), F.lit(0.0)))
    )


def _with_running_sums(returns: DataFrame) -> DataFrame:
    """Running count, sum and sum of squares of ``downside`` per ticker (one growing-frame pass)."""
    run = _by_ticker_days().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("downside")
    return returns.withColumns({
        "_n": F.count(x).over(run),
        "_s1": F.sum(x).over(run),
        "_s2": F.sum(x * x).over(run),
    })


def _vol_expr(years: float) -> F.Column:
    """Sample deviation of ``downside`` over (t - D, t] from running sums.

    A sliding range frame would re-aggregate the whole window for every row
    (rows x window length); instead the window totals are the running totals
    now minus the running totals at the last row on or before ``t - D``,
    read from a growing frame. The variance is clamped at 0 against rounding.
    """
    before = _by_ticker_days().rangeBetween(Window.unboundedPreceding, -lookback_days(years))

    def window_total(col: str) -> F.Column:
        return F.col(col) - F.coalesce(F.last(col).over(before), F.lit(0))

    n, s1, s2 = window_total("_n"), window_total("_s1"), window_total("_s2")
    var = (s2 - s1 * s1 / n) / (n - F.lit(1))
    return F.when(n >= min_rows(years), F.sqrt(F.greatest(var, F.lit(0.0))))


def downside_volatility(returns: DataFrame, years: float = 2.0) -> DataFrame:
    """Sample deviation of ``downside`` over the calendar window (t - D, t], D = lookback_days(years).

    Null unless the window holds enough rows (see ``min_rows``). Not annualised.
    """
    with_sums = _with_running_sums(returns)
    out = with_sums.withColumn("window_days", F.lit(lookback_days(years))).withColumn("vol", _vol_expr(years))
    return out.drop("_n", "_s1", "_s2")


def downside_volatility_grid(returns: DataFrame, years: Sequence[float]) -> DataFrame:
    """``downside_volatility`` for several lookbacks in one pass, stacked with a ``years`` column.

    All windows share the ticker partitioning and day ordering, so Spark runs
    them over one shuffle; the result is then unpivoted.
    """
    with_sums = _with_running_sums(returns)
    cols = {f"vol_{i}": _vol_expr(y) for i, y in enumerate(years)}
    wide = with_sums.withColumns(cols)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(float(y)).alias("years"), F.lit(lookback_days(y)).alias("window_days"),
                     F.col(f"vol_{i}").alias("vol"))
            for i, y in enumerate(years)
        ])
    )
    keep = list(returns.columns)
    return wide.select(*keep, stacked.alias("lb")).select(*keep, "lb.years", "lb.window_days", "lb.vol")


def volatility_rank(vols: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ordinal ascending rank of ``vol`` per date (ties by ticker), null for a null vol;
    ``score`` = 1 - rank / max rank. ``keys`` adds grouping columns such as a lookback."""
    part = [*keys, "trade_date"]
    w = Window.partitionBy(*part).orderBy(F.col("vol").asc_nulls_last(), F.col("ticker"))
    rank = F.when(F.col("vol").isNotNull(), F.row_number().over(w)).cast("int")
    top = F.count("vol").over(Window.partitionBy(*part))
    return vols.withColumn("rank", rank).withColumn("score", F.lit(1.0) - safe_ratio(F.col("rank"), top))


def with_cap_median(ranked: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds the date's rounded median capitalisation over the same panel rows.

    Computed as a window on the date partitioning that the rank already uses,
    so no separate aggregate and join-back are needed.
    """
    med = F.median("market_cap").over(Window.partitionBy(*keys, "trade_date"))
    return ranked.withColumn("cap_median", round_half_up(med))


def low_vol_screen(ranked: DataFrame, n: int = 40, keys: Sequence[str] = ()) -> DataFrame:
    """Per date, the ``n`` best-ranked rows with capitalisation strictly above the median,
    a rank and a positive volatility (zero volatility would give an infinite inverse weight)."""
    ok = ranked.filter(
        (F.col("market_cap") > F.col("cap_median")) & F.col("rank").isNotNull() & (F.col("vol") > 0)
    )
    w = Window.partitionBy(*keys, "trade_date").orderBy("rank")
    return ok.withColumn("pick", F.row_number().over(w)).filter(F.col("pick") <= n).drop("pick")
