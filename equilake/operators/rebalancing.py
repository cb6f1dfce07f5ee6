"""From one published portfolio version to the next: accepted versions, client orders and their cost, names left out, and what each stock added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numeric import safe_ratio
from equilake.operators import listings as L
from equilake.operators import portfolio as P


def adopted_versions(weights: DataFrame) -> DataFrame:
    """Published versions that a follower trades on, with weights that sum to 1.

    A version counts if it is its portfolio's first or holds other tickers than the one before; changed
    weights alone don't. Versions whose weights don't sum to more than 0 are left out beforehand.
    Returns ``config_id`` (the portfolio), ``rebalance_date, ticker, weight``.
    """
    versions = weights.select("portfolio_id", "as_of", "ticker", "weight").distinct().groupBy("portfolio_id", "as_of").agg(
        F.array_sort(F.collect_set("ticker")).alias("tickers"), F.sum("weight").alias("total"), F.collect_list(F.struct("ticker", "weight")).alias("held"))
    before = F.lag("tickers").over(Window.partitionBy("portfolio_id").orderBy("as_of"))
    usable = versions.filter(F.col("total") > 0).withColumn("before", before)
    adopted = usable.filter(F.col("before").isNull() | (F.col("before") != F.col("tickers")))
    return adopted.select(F.col("portfolio_id").alias("config_id"), F.col("as_of").alias("rebalance_date"), "total", F.inline("held")).select(
        "config_id", "rebalance_date", "ticker", (F.col("weight") / F.col("total")).alias("weight"))


def earlier_versions(weights: DataFrame) -> DataFrame:
    """All published rows but those of each portfolio's latest version."""
    latest = weights.groupBy("portfolio_id").agg(F.max("as_of").alias("_latest"))
    return weights.join(latest, "portfolio_id").filter(F.col("as_of") < F.col("_latest")).drop("_latest")


def rebalance_orders(accounts: DataFrame, weights: DataFrame, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders that move each account from its portfolio's previous version to the current one, and the accounts left out.

    Both versions are allocated with the account's capital, hedge choice and the latest quotes; the
    previous one stands in for real positions. Accounts of portfolios without bought or sold tickers
    and those without capital get no orders. If a version has weights but no usable price, the account
    is left out, since trading towards half a comparison would sell or buy everything; the second table
    names it (``account_id, portfolio_id, hedged``). Held plus bought minus sold shares equal those wanted.
    """
    earlier = earlier_versions(weights)
    moved = P.portfolio_diff(weights).filter("rebalance").select("portfolio_id").distinct()
    moved = moved.join(earlier.select("portfolio_id", F.lit(True).alias("was_held")).distinct(), "portfolio_id", "left")
    able = accounts.select("account_id", "portfolio_id", "hedged", "capital").filter(F.col("capital") > 0).join(moved, "portfolio_id")

    wanted, _ = P.account_allocations(able, weights, quotes)
    held, _ = P.account_allocations(able, earlier, quotes)
    nothing = lambda kind: F.lit(None).cast(kind)
    both = wanted.select("account_id", "ticker", F.col("shares").alias("wanted"), nothing("long").alias("held"), F.col("price").alias("new_price"), nothing("double").alias("old_price")).unionByName(
        held.select("account_id", "ticker", nothing("long").alias("wanted"), F.col("shares").alias("held"), nothing("double").alias("new_price"), F.col("price").alias("old_price")))
    lines = both.groupBy("account_id", "ticker").agg(*(F.max(c).alias(c) for c in ("wanted", "held", "new_price", "old_price")))
    known = lines.groupBy("account_id").agg(F.count("wanted").alias("n_wanted"), F.count("held").alias("n_held"))
    judged = able.join(known, "account_id", "left").withColumn("ready", (F.coalesce("n_wanted", F.lit(0)) > 0) & (F.col("was_held").isNull() | (F.coalesce("n_held", F.lit(0)) > 0)))

    change = F.col("wanted") - F.col("held")
    orders = lines.join(judged.filter("ready").select("account_id"), "account_id", "left_semi").fillna(0, ["wanted", "held"]).filter(change != 0)
    price = F.coalesce("new_price", "old_price")
    return orders.select(
        "account_id", "ticker", F.when(change > 0, "buy").otherwise("sell").alias("side"), "held", "wanted",
        F.abs(change).alias("shares"), price.alias("price"), (F.abs(change) * price).alias("amount"),
    ), judged.filter(~F.col("ready")).select("account_id", "portfolio_id", "hedged")


def untradable_candidates(candidates: DataFrame, instruments: DataFrame, books: DataFrame) -> DataFrame:
    """Screened stocks without a tradable ``instrument`` or without a price in their latest order ``book``.

    ``books`` has a ``mid`` per snapshot. An earlier snapshot never stands in for an empty latest one;
    of several with one time, a single price is enough. Returns ``ticker, rank, instrument_id, reason``.
    """
    resolved = P.resolve_instruments(candidates.select("ticker", "rank"), instruments)
    latest = books.groupBy("instrument_id").agg(F.max(F.struct("taken_at", "mid")).alias("book"))
    priced = resolved.join(latest, "instrument_id", "left")
    reason = F.when(F.col("instrument_id").isNull(), "instrument").when(F.col("book.mid").isNull(), "book")
    return priced.select("ticker", F.col("rank").cast("int").alias("rank"), "instrument_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def rebalance_cost(orders: DataFrame, liquidity: DataFrame, quotes: DataFrame) -> DataFrame:
    """What all clients' orders in a stock amount to, in days of usual trading and in half the usual spread.

    ``liquidity`` has the trailing ``avg_volume`` per ticker and date, of which the latest counts. The spread
    is relative to the mid price and averages all distinct quotes with a positive bid not above the offer.
    Without usual trading ``days`` is null; without such quotes ``spread`` and ``cost`` are.
    """
    side = lambda name: F.coalesce(F.sum(F.when(F.col("side") == name, F.col("shares"))), F.lit(0))
    joint = orders.groupBy("ticker").agg(F.countDistinct("account_id").alias("accounts"), side("buy").alias("bought"), side("sell").alias("sold"), F.sum("amount").alias("amount"))
    usual = liquidity.groupBy("ticker").agg(F.max_by("avg_volume", "trade_date").alias("usual"))
    two_sided = quotes.filter((F.col("bid") > 0) & (F.col("offer") >= F.col("bid"))).distinct()
    spreads = two_sided.groupBy("ticker").agg(F.avg((F.col("offer") - F.col("bid")) / ((F.col("offer") + F.col("bid")) / 2)).alias("spread"))
    return joint.join(usual, "ticker", "left").join(spreads, "ticker", "left").select(
        "ticker", "accounts", "bought", "sold", "amount", safe_ratio((F.col("bought") + F.col("sold")).cast("double"), F.col("usual")).alias("days"),
        "spread", (F.col("amount") * F.col("spread") / 2).alias("cost"))


def performance_attribution(adopted: DataFrame, compositions: DataFrame, periods: DataFrame, gains: DataFrame) -> DataFrame:
    """What each holding, and each index member left out, added to a version's result beyond the index.

    ``adopted`` comes from ``adopted_versions``, ``compositions`` has one index's members under canonical
    names, ``gains`` has every bar's growth to the next (``ticker, trade_date, gain``; null counts as none).
    A version holds until the next adopted one or the last bar. The effect of a ticker is its excess weight
    times its growth over that time; one held at its index weight has none. Without an index composition
    of the time, ``index_weight`` and ``effect`` are null.
    """
    versions = adopted.select(F.col("config_id").alias("portfolio_id"), F.col("rebalance_date").alias("as_of"), "ticker", "weight")
    held = L.under_canonical_names(versions, periods, "as_of")
    members = compositions.filter(F.col("weight").isNotNull())
    last = gains.agg(F.max("trade_date").alias("last"))
    following = F.lead("as_of").over(Window.partitionBy("portfolio_id").orderBy("as_of"))
    dated = L.with_composition_date(held.select("portfolio_id", "as_of").distinct(), members).crossJoin(F.broadcast(last))
    dated = dated.withColumn("until", F.coalesce(following, F.greatest("last", "as_of"))).drop("last")

    absent, version = F.lit(None).cast("double"), ["portfolio_id", "as_of"]
    indexed = dated.join(members.select(F.col("trade_date").alias("composition_date"), "ticker", "weight"), "composition_date")
    sides = held.select(*version, "ticker", "weight", absent.alias("index_weight")).unionByName(indexed.select(*version, "ticker", absent.alias("weight"), (F.col("weight") / 100).alias("index_weight")))
    weights = sides.groupBy(*version, "ticker").agg(*(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("weight", "index_weight")))
    weights = weights.join(dated, version).withColumn("index_weight", F.when(F.col("composition_date").isNotNull(), F.col("index_weight")))

    # Versions meet the bars month by month, so no bar is compared with versions of other years.
    months = F.sequence(F.trunc("as_of", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    spans = weights.select("ticker", "as_of", "until").distinct().withColumn("month", F.explode(months))
    inside = spans.join(gains.withColumn("month", F.trunc("trade_date", "month")), ["ticker", "month"]).filter((F.col("trade_date") > F.col("as_of")) & (F.col("trade_date") <= F.col("until")))
    growths = inside.groupBy("ticker", "as_of", "until").agg(F.product(F.coalesce("gain", F.lit(1.0))).alias("growth"))
    growth = F.coalesce("growth", F.lit(1.0))
    return weights.join(growths, ["ticker", "as_of", "until"], "left").select(
        *version, "ticker", "weight", "index_weight", growth.alias("growth"), ((F.col("weight") - F.col("index_weight")) * (growth - 1)).alias("effect"))
