"""Listings, published splits and index compositions compared with the stored bars and portfolios.

Tickers change hands and names. Wherever two sources are compared, both sides are first brought to
the name that the bar history uses for a security, so that a rename never looks like a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numeric import safe_ratio
from equilake.sources.payloads import field
from equilake.sources.reference import read_as


def name_periods(canonical_bars: DataFrame) -> DataFrame:
    """Since when a traded ticker has stood for which canonical one: ``original_ticker, since, ticker``.

    Only the bars on which the answer changes are kept, which is one per ticker unless it was reused.
    """
    w = Window.partitionBy("original_ticker").orderBy("trade_date")
    before = F.lag("ticker").over(w)
    bars = canonical_bars.select("original_ticker", "trade_date", "ticker", before.alias("before"))
    return bars.filter(F.col("before").isNull() | (F.col("before") != F.col("ticker"))).select("original_ticker", F.col("trade_date").alias("since"), "ticker")


def under_canonical_names(rows: DataFrame, periods: DataFrame, date: str) -> DataFrame:
    """``rows`` with each ``ticker`` replaced by the name it stood for on ``date``; unknown ones stay."""
    names = periods.groupBy(F.col("original_ticker").alias("ticker")).agg(F.array_sort(F.collect_list(F.struct("since", F.col("ticker").alias("name")))).alias("_names"))
    current = F.try_element_at(F.filter("_names", lambda n: n["since"] <= F.col(date)), F.lit(-1))["name"]
    return rows.join(names, "ticker", "left").withColumn("ticker", F.coalesce(current, F.col("ticker"))).select(rows.columns)


def listing_coverage(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Each listed ticker's life span beside its stored bars, delisted tickers included.

    ``listings`` is the typed listing table, ``bars`` has (ticker, trade_date). ``sessions`` counts the
    market's trading days within the span and ``bars`` those on which the ticker traded; a gap between
    the two would distort a backtest. A calendar of running session counts turns each span into the
    difference of two look-ups, so no span is joined to the days it covers.
    """
    spans = listings.filter(F.col("SECID").isNotNull()).groupBy(F.col("SECID").alias("ticker")).agg(F.min("history_from").alias("listed_from"), F.max("history_till").alias("listed_till"))
    days = bars.select("trade_date").distinct()
    ends = days.agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    calendar = ends.select(F.explode(F.sequence(F.date_sub("first", 1), F.col("last"))).alias("day")).join(days.withColumnRenamed("trade_date", "day").withColumn("open", F.lit(1)), "day", "left")
    counted = calendar.select("day", F.coalesce(F.sum("open").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("count"))

    within = lambda day: F.greatest(F.date_sub("first", 1), F.least(day, F.col("last")))
    spans = spans.join(F.broadcast(ends)).withColumn("_until", within(F.col("listed_till"))).withColumn("_before", within(F.date_sub("listed_from", 1))).drop("first", "last")
    for end in ("_until", "_before"):
        spans = spans.join(counted.select(F.col("day").alias(end), F.col("count").alias(f"{end}_count")), end, "left")
    is_whole = F.col("listed_from").isNotNull() & F.col("listed_till").isNotNull()
    sessions = F.when(is_whole, F.greatest(F.coalesce(F.col("_until_count") - F.col("_before_count"), F.lit(0)), F.lit(0))).otherwise(0)
    spans = spans.select("ticker", "listed_from", "listed_till", sessions.cast("long").alias("sessions"))

    inside = F.col("trade_date").between(F.col("listed_from"), F.col("listed_till"))
    traded = bars.select("ticker", "trade_date").distinct().join(spans.select("ticker", "listed_from", "listed_till"), "ticker").groupBy("ticker").agg(
        F.min("trade_date").alias("first_bar"), F.max("trade_date").alias("last_bar"), F.count_if(inside).alias("bars"))
    return spans.join(traded, "ticker", "left").select("ticker", "listed_from", "listed_till", "first_bar", "last_bar", "sessions", F.coalesce("bars", F.lit(0)).alias("bars"))


def published_splits(splits: DataFrame, canonical_bars: DataFrame) -> DataFrame:
    """Published splits as ``ticker, trade_date, published``, placed on the first bar that they affect.

    ``splits`` is the typed table of splits; repeats count once, and records without a date, a ticker and
    positive share counts are ignored. The bar is the ticker's first on or after the published date; a
    split without one keeps its own ticker and date. Several on one bar multiply.
    """
    known = splits.select("tradedate", "secid", "before", "after").distinct().filter(F.col("tradedate").isNotNull() & F.col("secid").isNotNull() & (F.col("before") > 0) & (F.col("after") > 0))
    bars = canonical_bars.select(F.col("original_ticker").alias("secid"), "trade_date", "ticker")
    later = bars.join(known.select("secid", "tradedate").distinct(), "secid").filter(F.col("trade_date") >= F.col("tradedate"))
    bar = later.groupBy("secid", "tradedate").agg(F.min(F.struct("trade_date", "ticker")).alias("bar"))
    placed = known.join(bar, ["secid", "tradedate"], "left").select(
        F.coalesce("bar.ticker", "secid").alias("ticker"), F.coalesce("bar.trade_date", "tradedate").alias("trade_date"), (F.col("after") / F.col("before")).alias("ratio"))
    return placed.groupBy("ticker", "trade_date").agg(F.product("ratio").alias("published"))


def split_audit(inferred: DataFrame, published: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Splits inferred from share counts beside the published ones, with a status for every (ticker, trade_date).

    ``unpublished`` splits are only inferred, ``undetected`` ones only published; others ``agree`` within
    ``tolerance`` or ``differ``.
    """
    both = inferred.select("ticker", "trade_date", F.col("ratio").alias("inferred")).join(published, ["ticker", "trade_date"], "full")
    near = F.coalesce(F.abs(safe_ratio(F.col("inferred"), F.col("published")) - 1.0) < tolerance, F.lit(False))
    status = F.when(F.col("published").isNull(), "unpublished").when(F.col("inferred").isNull(), "undetected").when(near, "agree").otherwise("differ")
    return both.select("ticker", "trade_date", "inferred", "published", status.alias("status"))


def index_compositions(records: DataFrame, periods: DataFrame) -> DataFrame:
    """Index members under canonical names: ``index_id, trade_date, ticker, weight`` (percent).

    ``records`` are the landed records of index weights; repeats count once, and those without an index,
    ticker or valid date are ignored. A weight that is null or no number stays null. Weights that share
    a ticker after renaming are added.
    """
    members = records.select(field("indexid").alias("index_id"), read_as(field("tradedate"), "date").alias("trade_date"), field("secids").alias("ticker"), read_as(field("weight"), "double").alias("weight"))
    known = members.filter(F.col("index_id").isNotNull() & F.col("trade_date").isNotNull() & F.col("ticker").isNotNull()).distinct()
    return under_canonical_names(known, periods, "trade_date").groupBy("index_id", "trade_date", "ticker").agg(F.sum("weight").alias("weight"))


def index_reviews(compositions: DataFrame) -> DataFrame:
    """Every composition compared with its index's previous one: who joined, left or was kept, and both weights.

    Each member is counted on its own date and, as a previous member, on the next date of its index, so
    one aggregation compares all compositions without a join. In an index's first one all members joined.
    """
    dates = compositions.select("index_id", "trade_date").distinct()
    dates = dates.withColumn("next", F.lead("trade_date").over(Window.partitionBy("index_id").orderBy("trade_date")))
    nothing, weight = F.lit(None).cast("double"), F.col("weight")
    earlier = compositions.join(dates.filter(F.col("next").isNotNull()), ["index_id", "trade_date"]).select("index_id", F.col("next").alias("trade_date"), "ticker", nothing.alias("weight"), weight.alias("previous"), F.lit(False).alias("new"))
    both = compositions.select("index_id", "trade_date", "ticker", weight, nothing.alias("previous"), F.lit(True).alias("new")).unionByName(earlier)
    status = F.when(~F.bool_or(F.col("new")), "left").when(F.bool_and(F.col("new")), "joined").otherwise("kept")
    return both.groupBy("index_id", "trade_date", "ticker").agg(F.sum("weight").alias("weight"), F.sum("previous").alias("previous"), status.alias("status"))


def with_composition_date(versions: DataFrame, compositions: DataFrame) -> DataFrame:
    """``versions`` with the date of the latest index composition not after ``as_of``, or null."""
    # Indices are reviewed a few times a year, so the list of their dates is short whatever the input.
    reviews = compositions.select(F.col("trade_date").alias("composition_date")).distinct()
    reviews = reviews.withColumn("_next", F.lead("composition_date").over(Window.orderBy("composition_date")))
    is_latest = (F.col("as_of") >= F.col("composition_date")) & (F.col("_next").isNull() | (F.col("as_of") < F.col("_next")))
    return versions.join(F.broadcast(reviews), is_latest, "left").drop("_next")


def active_share(versions: DataFrame, compositions: DataFrame, periods: DataFrame) -> DataFrame:
    """Half the summed weight differences between each published portfolio version and the index of its time.

    ``versions`` is (portfolio_id, as_of, ticker, weight) with weights as shares of 1, ``compositions`` has
    the members of one index. A version is compared with the latest composition not after it; one
    without any keeps nulls. Weights aren't rescaled; an absent one is 0.
    """
    held = under_canonical_names(versions.select("portfolio_id", "as_of", "ticker", "weight").distinct(), periods, "as_of")
    members = compositions.filter(F.col("weight").isNotNull())
    dated = with_composition_date(held.select("portfolio_id", "as_of").distinct(), members)

    absent = F.lit(None).cast("double")
    indexed = dated.join(members.select(F.col("trade_date").alias("composition_date"), "ticker", "weight"), "composition_date").select("portfolio_id", "as_of", "ticker", absent.alias("own"), (F.col("weight") / 100).alias("index"))
    sides = held.select("portfolio_id", "as_of", "ticker", F.col("weight").alias("own"), absent.alias("index")).unionByName(indexed)
    per_ticker = sides.groupBy("portfolio_id", "as_of", "ticker").agg(F.sum("own").alias("own"), F.sum("index").alias("index"))
    difference = F.abs(F.coalesce("own", F.lit(0.0)) - F.coalesce("index", F.lit(0.0)))
    totals = per_ticker.groupBy("portfolio_id", "as_of").agg(F.count_if(F.col("own").isNotNull() & F.col("index").isNotNull()).alias("shared"), (F.sum(difference) / 2).alias("active_share"))
    known = F.col("composition_date").isNotNull()
    return dated.join(totals, ["portfolio_id", "as_of"]).select("portfolio_id", "as_of", "composition_date", F.when(known, F.col("shared")).alias("shared"), F.when(known, F.col("active_share")).alias("active_share"))
