"""Dividend feeds: cleaning, harmonisation, verification against bars, reconciliation and adjustment.

Three feeds report dividends differently: feed A and B by the last day to buy
(with the close of that day), feed C by the ex-date. The bars panel is the
large side; dividend events are small. Every join below puts a small event
table against the panel keyed by (ticker, date), which adaptive execution
turns into a broadcast join when the events are small, and a shuffle join on
the panel's ticker partitioning when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.money import decode_units_nano
from equilake.functions.numeric import round_half_up, safe_ratio, utc_date


def _not_eq(col: str, value) -> F.Column:
    return ~F.col(col).eqNullSafe(F.lit(value))


def decoded_broker(feed_b: DataFrame) -> DataFrame:
    """Feed B with amount and close decoded from units and nano."""
    return feed_b.withColumn("amount", decode_units_nano(F.col("amount_units"), F.col("amount_nano"))).withColumn(
        "close", decode_units_nano(F.col("close_units"), F.col("close_nano"))
    )


def dedupe_dividends(feed_a: DataFrame) -> DataFrame:
    """Feed A cleaned: no empty rows, one row per restated payout, tranches summed.

    Drops rows with a zero or null amount or close or a null last day to buy;
    keeps the lowest pos per (isin, record_date, amount); sums the amount of
    rows equal in every other reported column.
    """
    ok = feed_a.filter(
        F.col("amount").isNotNull() & (F.col("amount") != 0) & F.col("close").isNotNull() & (F.col("close") != 0)
        & F.col("last_buy_date").isNotNull()
    )
    first = ok.groupBy("isin", "record_date", "amount").agg(
        F.min(F.struct("pos", "ticker", "last_buy_date", "close", "currency")).alias("r")
    )
    keys = ["isin", "ticker", "last_buy_date", "record_date", "close", "currency"]
    flat = first.select("isin", "record_date", "amount", "r.ticker", "r.last_buy_date", "r.close", "r.currency")
    return flat.groupBy(*keys).agg(F.sum("amount").alias("amount"))


def feed_c_rows(parsed_dates: DataFrame, parsed_money: DataFrame) -> DataFrame:
    """Feed C rows with three valid dates, joined with their parsed currency and amount."""
    return parsed_dates.filter(F.col("ok")).join(
        parsed_money.select("ticker", "pos", "currency", "amount"), ["ticker", "pos"]
    )


def sum_tranches(feed_b: DataFrame, feed_c: DataFrame) -> DataFrame:
    """Parts of one payout added up: feed B by instrument, currency, close and four dates;
    feed C by ticker and its three dates. Identical rows are added, not removed."""
    b = decoded_broker(feed_b).select(
        F.lit("B").alias("feed"), F.col("instrument_id").alias("id"), "currency", "close",
        utc_date("last_buy_date").alias("date"), utc_date("record_date").alias("date2"),
        utc_date("payment_date").alias("date3"), utc_date("declared_date").alias("date4"), "amount",
    )
    c = feed_c.select(
        F.lit("C").alias("feed"), F.col("ticker").alias("id"), "currency", F.lit(None).cast("double").alias("close"),
        F.col("ex_date").alias("date"), F.col("record_date").alias("date2"), F.col("registry_date").alias("date3"),
        F.lit(None).cast("date").alias("date4"), "amount",
    )
    keys = ["feed", "id", "currency", "close", "date", "date2", "date3", "date4"]
    return b.unionByName(c).groupBy(*keys).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows"))


def listed_dividends(feed_b: DataFrame, instruments: DataFrame, board: str = "TQBR") -> DataFrame:
    """Feed B rows of instruments listed on ``board``: no ``usd`` rows, no zero amount or close."""
    d = decoded_broker(feed_b).filter(_not_eq("currency", "usd") & _not_eq("amount", 0.0) & _not_eq("close", 0.0))
    inst = instruments.filter(F.col("board") == board).select("instrument_id", "ticker", "isin").distinct()
    return d.join(inst, "instrument_id").select(
        "instrument_id", "pos", "ticker", "isin", utc_date("last_buy_date").alias("last_buy_date"),
        "amount", "close", "currency",
    )


def fx_convert(feed_c: DataFrame, rates: DataFrame, base: str = "RUB") -> DataFrame:
    """Foreign-currency amounts times the rate of exactly the ex-date; no rate gives a null amount."""
    r = rates.select("currency", F.col("rate_date").alias("ex_date"), "rate").distinct()
    j = feed_c.join(r, ["currency", "ex_date"], "left")
    amount = F.when(F.col("currency") == base, F.col("amount")).otherwise(F.col("amount") * F.col("rate"))
    return j.withColumn("amount_rub", amount)


def harmonize_dividends(a: DataFrame, b: DataFrame, c: DataFrame, c_amount: str = "amount") -> DataFrame:
    """The three feeds in one long shape (feed, ticker, date, close, amount).

    Amount and close are rounded to 4 places half away from zero first, then
    summed by (ticker, last day to buy, close) for A and B and by
    (ticker, ex-date) for C, whose close is null.
    """
    def ab(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"), "ticker", F.col("last_buy_date").alias("date"),
            round_half_up(F.col("close"), 4).alias("close"), round_half_up(F.col("amount"), 4).alias("amount"),
        )

    cc = c.select(
        F.lit("C").alias("feed"), "ticker", F.col("ex_date").alias("date"),
        F.lit(None).cast("double").alias("close"), round_half_up(F.col(c_amount), 4).alias("amount"),
    )
    both = ab(a, "A").unionByName(ab(b, "B")).unionByName(cc)
    return both.groupBy("feed", "ticker", "date", "close").agg(F.sum("amount").alias("amount"))


def verified_dividends(harmonized: DataFrame, adjusted: DataFrame, feed: str, tol: float = 0.005) -> DataFrame:
    """Feed A or B dividends whose close matches the raw or split-adjusted close of the last day to buy.

    When only the raw close matches, the amount is on the pre-split basis and
    is multiplied by the bar's split factor.
    """
    ev = harmonized.filter(F.col("feed") == feed)
    bars = adjusted.select("ticker", F.col("trade_date").alias("date"), F.col("close").alias("bar_close"),
                           "adj_close", "adj_factor")
    j = ev.join(bars, ["ticker", "date"])
    d_raw = safe_ratio(F.abs(F.col("close") - F.col("bar_close")), F.col("bar_close"))
    d_adj = safe_ratio(F.abs(F.col("close") - F.col("adj_close")), F.col("adj_close"))
    kept = j.withColumn("d_raw", d_raw).withColumn("d_adj", d_adj).filter(
        F.coalesce(F.col("d_raw") < tol, F.lit(False)) | F.coalesce(F.col("d_adj") < tol, F.lit(False))
    )
    amount = F.when(F.col("d_adj") > tol, F.col("amount") * F.col("adj_factor")).otherwise(F.col("amount"))
    return kept.select("feed", "ticker", F.col("date").alias("last_buy_date"), amount.alias("amount"), "close")


def traded_day_dividends(feed_c: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Feed C dividends whose ex-date is a bar with an adjusted close (semi-join; amount unchanged)."""
    bars = adjusted.filter(F.col("adj_close").isNotNull()).select("ticker", F.col("trade_date").alias("date"))
    return feed_c.join(bars, ["ticker", "date"], "left_semi").select(
        "ticker", F.col("date").alias("ex_date"), "amount"
    )


def with_ex_date(adjusted: DataFrame) -> DataFrame:
    """Each bar's ex-date: the ticker's next bar date (null on its last bar)."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return adjusted.withColumn("ex_date", F.lead("trade_date").over(w))


def align_dividend_feeds(panel: DataFrame, a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """The three feeds' amounts side by side on each ticker's last-buy bar.

    ``panel`` carries ``ex_date`` (``with_ex_date``). A and B attach on the
    last-buy date, C on the ex-date, all keyed by the last-buy bar; absent
    amounts are 0. Only bars with some non-zero amount are returned. Keeping
    the key on the last-buy bar means a dividend on a ticker's last bar stays
    there and never meets another ticker's rows.
    """
    ab = (
        a.select("ticker", "last_buy_date", F.lit("A").alias("feed"), "amount")
        .unionByName(b.select("ticker", "last_buy_date", F.lit("B").alias("feed"), "amount"))
        .groupBy("ticker", "last_buy_date")
        .agg(F.sum(F.when(F.col("feed") == "A", F.col("amount"))).alias("a"),
             F.sum(F.when(F.col("feed") == "B", F.col("amount"))).alias("b"))
    )
    cc = c.groupBy("ticker", "ex_date").agg(F.sum("amount").alias("c"))
    keys = panel.select("ticker", F.col("trade_date").alias("last_buy_date"), "ex_date")
    hit_ab = keys.join(ab, ["ticker", "last_buy_date"])
    hit_c = keys.join(cc, ["ticker", "ex_date"])
    both = hit_ab.join(hit_c, ["ticker", "last_buy_date", "ex_date"], "full")
    out = both.select(
        "ticker", "last_buy_date", "ex_date",
        *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in ("a", "b", "c")],
    )
    return out.filter((F.col("a") != 0) | (F.col("b") != 0) | (F.col("c") != 0))


PAIRS = (("a", "b", "AB"), ("a", "c", "AC"), ("b", "c", "BC"))


def dividend_consensus(aligned: DataFrame, tol: float = 0.1) -> DataFrame:
    """The first pair of feeds (A-B, A-C, B-C) that agree within ``tol`` gives their mean.

    Rows without agreement keep a null dividend and stay open for the lagged match.
    """
    dividend = F.lit(None).cast("double")
    pair = F.lit(None).cast("string")
    for x, y, name in reversed(PAIRS):
        X, Y = F.col(x), F.col(y)
        agree = (X != 0) & (Y != 0) & F.coalesce(safe_ratio(F.abs(X - Y), X + Y) < tol, F.lit(False))
        dividend = F.when(agree, (X + Y) / F.lit(2.0)).otherwise(dividend)
        pair = F.when(agree, F.lit(name)).otherwise(pair)
    return aligned.withColumn("dividend", dividend).withColumn("pair", pair)


# Priority of (later feed, earlier feed) pairs in the lagged match.
LAG_PRIORITY = ("AB", "AC", "BA", "BC", "CA", "CB")


def open_amounts(consensus: DataFrame, by: str = "last_buy_date") -> DataFrame:
    """Unresolved rows unpivoted to one (ticker, last_buy_date, day, feed, amount) per non-zero amount, ``day`` being column ``by``."""
    rows = consensus.filter(F.col("dividend").isNull())
    stacked = F.explode(F.array(*[F.struct(F.lit(f.upper()).alias("feed"), F.col(f).alias("amount"))
                                  for f in ("a", "b", "c")]))
    return rows.select("ticker", "last_buy_date", F.col(by).alias("day"), stacked.alias("s")).select(
        "ticker", "last_buy_date", "day", "s.feed", "s.amount"
    ).filter(F.col("amount") != 0)


def lagged_matches(consensus: DataFrame, max_days: int = 30, by: str = "last_buy_date") -> DataFrame:
    """Every pair of open amounts equal to 8 places, in different feeds, 1 to ``max_days - 1`` days apart in column ``by``.

    An equi-join on (ticker, rounded amount) with a date band, so each ticker
    only meets its own few open dividends.
    """
    o = open_amounts(consensus, by).withColumn("amt8", round_half_up(F.col("amount"), 8))
    later = o.select("ticker", "amt8", F.col("last_buy_date").alias("date"), F.col("day").alias("later_day"),
                     F.col("feed").alias("later_feed"), F.col("amount"))
    earlier = o.select("ticker", "amt8", F.col("last_buy_date").alias("earlier_date"), F.col("day").alias("earlier_day"),
                       F.col("feed").alias("earlier_feed"))
    gap = F.datediff(F.col("later_day"), F.col("earlier_day"))
    j = later.join(earlier, ["ticker", "amt8"]).filter(
        (F.col("later_feed") != F.col("earlier_feed")) & (gap >= 1) & (gap <= max_days - 1)
    )
    prio = F.array_position(F.array(*[F.lit(p) for p in LAG_PRIORITY]), F.concat("later_feed", "earlier_feed"))
    return j.withColumn("pair", F.concat("later_feed", "earlier_feed")).withColumn("priority", prio)


def lagged_dividend_match(consensus: DataFrame, max_days: int = 30, by: str = "last_buy_date") -> DataFrame:
    """Open dividends accepted because another feed reported the same amount 1 to 29 days earlier.

    The later row gets the amount; among several matches the pair priority
    AB, AC, BA, BC, CA, CB decides. ``n_matches`` counts the matches so that
    a row matched in more than one way can be reported.
    """
    m = lagged_matches(consensus, max_days, by)
    best = m.groupBy("ticker", "date").agg(
        F.min_by(F.struct("amount", "pair", "earlier_date"), F.struct("priority", "earlier_date")).alias("m"),
        F.count(F.lit(1)).alias("n_matches"),
    )
    return best.select(
        "ticker", F.col("date").alias("last_buy_date"), F.col("m.amount").alias("dividend"),
        F.col("m.pair").alias("pair"), F.col("m.earlier_date").alias("matched_date"), "n_matches",
    )


def reconcile_dividends(consensus: DataFrame, max_days: int = 30, by: str = "last_buy_date") -> DataFrame:
    """One accepted dividend per (ticker, last day to buy): pair consensus first, then lagged matches.

    A dividend that only one feed reports, with no match, is dropped.
    """
    agreed = consensus.filter(F.col("dividend").isNotNull()).select(
        "ticker", "last_buy_date", "dividend", F.col("pair").alias("source")
    )
    lagged = lagged_dividend_match(consensus, max_days, by).select(
        "ticker", "last_buy_date", "dividend", F.concat(F.lit("lag_"), F.col("pair")).alias("source")
    )
    return agreed.unionByName(lagged)


def dividend_adjust(adjusted: DataFrame, dividends: DataFrame, price_prefix: str = "adj_") -> DataFrame:
    """Back-adjust split-adjusted prices for dividends paid at each last day to buy.

    ``f = (close - dividend) / close`` on the last-buy bar; every price is
    multiplied by the product of ``f`` over this and all later bars of the
    ticker, computed on a growing frame of the date-descending order. A bar
    without a usable close has a null factor: its own adjusted prices are null
    and it counts as 1 for earlier bars.
    """
    d = dividends.groupBy("ticker", F.col("last_buy_date").alias("trade_date")).agg(
        F.sum("dividend").alias("_div")
    )
    j = adjusted.join(d, ["ticker", "trade_date"], "left").withColumn("dividend", F.coalesce(F.col("_div"), F.lit(0.0)))
    close = F.col(f"{price_prefix}close")
    f = safe_ratio(close - F.col("dividend"), close)
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_f", f).withColumn("_cum", F.product(F.coalesce(F.col("_f"), F.lit(1.0))).over(w))
    for p in ("open", "high", "low", "close"):
        j = j.withColumn(f"{p}_adj", F.when(F.col("_f").isNotNull(), F.col(f"{price_prefix}{p}") * F.col("_cum")))
    return j.drop("_div", "_f", "_cum")
