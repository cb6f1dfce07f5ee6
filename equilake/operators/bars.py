"""Daily bars: cleaning, share-count filling, price repair and session coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_COLUMNS = [
    "ticker", "trade_date", "currency", "num_trades", "shares", "open", "high", "low", "close",
    "volume", "value", "market_cap", "monthly_cap", "loaded_at",
]

_WHOLE_NUMBER_COLUMNS = ("volume", "value", "market_cap", "monthly_cap")


def clean_bars(raw: DataFrame, board: str = "MRKT") -> DataFrame:
    """One typed bar per (ticker, trade_date) from the market-wide board.

    Keeps rows of ``board`` with a non-zero trade count, parses the ISO date
    (unparseable rows are dropped), turns NaN into 0 and truncates volume,
    value and both capitalisations to whole numbers. A repeated key keeps the
    row loaded last; ties go to more trades, then the higher close. The
    de-duplication is an aggregate, so it combines map-side before the
    shuffle and a hot ticker never lands in one task as a whole.
    """
    typed = (
        raw.filter((F.col("board") == board) & F.col("num_trades").isNotNull() & (F.col("num_trades") != 0))
        .withColumn("trade_date", F.try_to_date(F.col("trade_date"), "yyyy-MM-dd"))
        .filter(F.col("trade_date").isNotNull())
    )
    for name in _WHOLE_NUMBER_COLUMNS:
        typed = typed.withColumn(name, F.nanvl(F.col(name), F.lit(0.0)).try_cast("long"))
    return latest_bars(typed)


def daily_bars_ingest(raw: DataFrame, board: str = "MRKT", min_rows: int = 2) -> DataFrame:
    """Clean bars of the days whose landed daily response holds at least ``min_rows`` rows.

    A day's response is every landed row of that ``trade_date`` text, on any
    board. The exchange answers a day without trading with an empty or
    one-row response, and such a day yields no bars. The per-day row counts
    are a map-side combined aggregate with one row per calendar day, so the
    semi-join that applies them is broadcast by adaptive execution whatever
    the size of the bars; the remaining rows are cleaned as by ``clean_bars``.
    """
    answered = raw.groupBy("trade_date").count().filter(F.col("count") >= min_rows).select("trade_date")
    return clean_bars(raw.join(answered, "trade_date", "left_semi"), board)


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the latest loaded, then most trades, then highest close.

    The remaining columns break any further tie, so the choice is
    deterministic. Applying it again to its own output, or to a union with
    more rows, gives the same winner: it is the merge rule of the stored history.
    """
    order = ["loaded_at", "num_trades", "close"]
    rest = [c for c in BAR_COLUMNS if c not in order and c not in ("ticker", "trade_date")]
    best = bars.groupBy("ticker", "trade_date").agg(F.max(F.struct(*order, *rest)).alias("b"))
    return best.select("ticker", "trade_date", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS[2:]])


def fill_shares(bars: DataFrame) -> DataFrame:
    """Share count 0 becomes null, then is filled forward, else backward, per ticker.

    The backward fill only reaches rows before the first known value, so it is
    the first non-null value of the whole ticker: no frame ending at
    ``unboundedFollowing`` is needed.
    """
    shares = F.when(F.col("shares") != 0, F.col("shares"))
    by_ticker = Window.partitionBy("ticker").orderBy("trade_date")
    running = by_ticker.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("ticker")
    return bars.withColumn(
        "shares",
        F.coalesce(F.last(shares, ignorenulls=True).over(running), F.first(shares, ignorenulls=True).over(whole)),
    )


def repair_bars(bars: DataFrame) -> DataFrame:
    """Fill shares, repair a null open or close with the mid of high and low, and a zero capitalisation.

    A capitalisation of 0 becomes shares x repaired close; other values, null
    included, stay. The output keeps every bar column; ``market_cap`` is a double.
    """
    mid = (F.col("high") + F.col("low")) / F.lit(2.0)
    filled = fill_shares(bars)
    return (
        filled.withColumn("open", F.coalesce(F.col("open"), mid))
        .withColumn("close", F.coalesce(F.col("close"), mid))
        .withColumn(
            "market_cap",
            F.when(F.col("market_cap") == 0, F.col("shares").cast("double") * F.col("close")).otherwise(
                F.col("market_cap").cast("double")
            ),
        )
    )


def missing_sessions(
    bars: DataFrame,
    closures: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Weekdays in [start, end] that are neither stored trading days nor known closures.

    ``start`` defaults to the first stored day, ``end`` to the day before ``as_of``.
    The calendar is built on one row and exploded; the anti-joins are against
    distinct day lists whose size is bounded by the calendar, not the bars.
    """
    stored = bars.select("trade_date").distinct()
    bounds = stored.agg(F.min("trade_date").alias("first_day"))
    lo = F.lit(start).cast("date") if start else F.col("first_day")
    hi = F.lit(end or (as_of - dt.timedelta(days=1))).cast("date")
    calendar = bounds.select(
        F.explode(
            F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))
        ).alias("trade_date")
    ).filter(F.weekday("trade_date") < 5)
    return (
        calendar.join(stored, "trade_date", "left_anti")
        .join(closures.select("trade_date").distinct(), "trade_date", "left_anti")
    )


def coverage_gaps(sessions: DataFrame, bars: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Observed sessions that have no stored bars, leaving out ``as_of`` itself."""
    stored = bars.select("trade_date").distinct()
    return (
        sessions.select("trade_date")
        .distinct()
        .filter(F.col("trade_date") != F.lit(as_of))
        .join(stored, "trade_date", "left_anti")
    )
