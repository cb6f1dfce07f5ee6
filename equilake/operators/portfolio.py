"""Portfolio construction, publication checks, pricing and whole-lot allocation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numeric import round_half_up, safe_ratio, utc_timestamp

QUOTE_BOARDS = ("TQBR", "TQTF")
INSTRUMENT_BOARDS = ("TQBR", "TQPI", "SPBRU")
# Fixed sleeves of the hedged variant: the bond fund and the gold fund.
HEDGE_SLEEVES = {"GKQQ": 0.3, "GWJF": 0.2}


def latest_group(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Rows of the latest ``date_col``, computed in one pass over ``df``.

    Each date's rows are folded into one array (the callers' inputs hold a
    bounded number of rows per date, such as a top-40 screen), and a global
    ``max_by`` keeps the latest date's array, combining one partial row per
    task. Unlike a join to a separately computed maximum, the input plan runs
    once.
    """
    cols = [c for c in df.columns if c != date_col]
    per_day = df.groupBy(date_col).agg(F.collect_list(F.struct(*cols)).alias("_rows"))
    last = per_day.agg(F.max_by("_rows", date_col).alias("_rows"), F.max(date_col).alias(date_col))
    return last.select(date_col, F.inline("_rows"))


def inverse_vol_weights(selected: DataFrame, keys: Sequence[str] = ("trade_date",)) -> DataFrame:
    """``weight = (1 / vol) / sum(1 / vol)`` within each group of ``keys``."""
    inv = F.lit(1.0) / F.col("vol")
    return selected.withColumn("weight", inv / F.sum(inv).over(Window.partitionBy(*keys)))


def top_n(df: DataFrame, n: int, keys: Sequence[str], order: Sequence[str | F.Column] = ("rank",)) -> DataFrame:
    """The ``n`` first rows of each group by ``order`` (planned by Spark as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= n).drop("_pick")


def latest_portfolio(screen: DataFrame, n: int = 15) -> DataFrame:
    """The screen's latest date, its ``n`` best ranks and their inverse-volatility weights."""
    day = latest_group(screen.select("trade_date", "ticker", "rank", "vol"))
    picked = top_n(day, n, ["trade_date"])
    return inverse_vol_weights(picked).select(
        F.col("trade_date").alias("as_of"), "ticker", "rank", "vol", "weight"
    )


def capped_weights(
    weights: DataFrame, limit: float = 0.1, reset: float = 0.097, keys: Sequence[str] = ("portfolio_id", "as_of")
) -> DataFrame:
    """Weights above ``limit`` become ``reset``; the group is then rescaled once to sum to 1.

    A single pass: a rescaled weight may end above the limit again. ``pct`` is
    the percentage rounded half up to two places.
    """
    capped = F.when(F.col("weight") > limit, F.lit(reset)).otherwise(F.col("weight"))
    out = weights.withColumn("weight", capped)
    out = out.withColumn("weight", F.col("weight") / F.sum("weight").over(Window.partitionBy(*keys)))
    return out.withColumn("pct", round_half_up(F.col("weight") * 100.0, 2))


def weight_sum_check(weights: DataFrame, tol: float = 0.01, keys: Sequence[str] = ("portfolio_id", "as_of")) -> DataFrame:
    """Groups whose weights do not sum to 1 within ``tol`` (either direction)."""
    totals = weights.groupBy(*keys).agg(F.sum("weight").alias("total"))
    return totals.filter(F.abs(F.lit(1.0) - F.col("total")) >= tol)


def exclude_tickers(df: DataFrame, blocked: Iterable[str]) -> DataFrame:
    """Drop rows whose ticker is on the block list (exact match); weights are not rescaled."""
    blocked = list(blocked)
    if not blocked:
        return df
    return df.filter(~F.col("ticker").isin(blocked))


def versioned(weights: DataFrame) -> DataFrame:
    """Distinct published rows with ``version_no``: 1 for each portfolio's latest as_of, 2 for the one before."""
    rows = weights.distinct()
    versions = rows.select("portfolio_id", "as_of").distinct()
    w = Window.partitionBy("portfolio_id").orderBy(F.col("as_of").desc())
    versions = versions.withColumn("version_no", F.row_number().over(w)).filter(F.col("version_no") <= 2)
    return rows.join(versions, ["portfolio_id", "as_of"])


def current_weights(weights: DataFrame) -> DataFrame:
    """Distinct rows of each portfolio's latest published version."""
    return versioned(weights).filter(F.col("version_no") == 1).drop("version_no")


def portfolio_diff(weights: DataFrame) -> DataFrame:
    """Sold, bought and kept tickers between each portfolio's latest version and the one before.

    ``rebalance`` marks every row of a portfolio that sold or bought anything;
    a change of weight alone is not a rebalance.
    """
    v = versioned(weights)
    cur = v.filter(F.col("version_no") == 1).select("portfolio_id", "ticker", "weight")
    prev = v.filter(F.col("version_no") == 2).select("portfolio_id", "ticker", F.lit(True).alias("was_held"))
    both = cur.withColumn("is_held", F.lit(True)).join(prev, ["portfolio_id", "ticker"], "full")
    status = (
        F.when(F.col("is_held").isNull(), F.lit("sold"))
        .when(F.col("was_held").isNull(), F.lit("bought"))
        .otherwise(F.lit("kept"))
    )
    out = both.withColumn("status", status)
    changed = F.max((F.col("status") != "kept").cast("int")).over(Window.partitionBy("portfolio_id")) == 1
    return out.select("portfolio_id", "ticker", "status", "weight", changed.alias("rebalance"))


def trailing_returns(bars: DataFrame, lags: Sequence[int] = (5, 21, 63), price: str = "close") -> DataFrame:
    """At each ticker's last bar, the price ratio to ``lag`` rows earlier, with that row's date.

    All lags come from one window pass; only the last row of each ticker is kept.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    lagged = bars.select(
        "ticker", "trade_date", price,
        F.lead("trade_date").over(w).alias("_next"),
        *[F.lag(price, k).over(w).alias(f"_p{k}") for k in lags],
        *[F.lag("trade_date", k).over(w).alias(f"_d{k}") for k in lags],
    ).filter(F.col("_next").isNull())
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), safe_ratio(F.col(price), F.col(f"_p{k}")).alias("ratio"),
                 F.col(f"_d{k}").alias("from_date"))
        for k in lags
    ]))
    return lagged.select("ticker", F.col("trade_date").alias("last_date"), stacked.alias("s")).select(
        "ticker", "last_date", "s.lag", "s.ratio", "s.from_date"
    )


def top_gainers(trailing: DataFrame, k: int = 3, lags: Sequence[int] = (21, 63)) -> DataFrame:
    """Per horizon, the ``k`` largest ratios above 1 (ties by ticker), with the gain in percent to 0.1."""
    up = trailing.filter(F.col("lag").isin(list(lags)) & (F.col("ratio") > 1))
    best = top_n(up, k, ["lag"], [F.col("ratio").desc(), F.col("ticker")])
    return best.select("lag", "ticker", "ratio", round_half_up((F.col("ratio") - 1.0) * 100.0, 1).alias("pct"))


def holding_gainers(weights: DataFrame, trailing: DataFrame, names: DataFrame, k: int = 3,
                    lags: Sequence[int] = (21, 63), funds: Iterable[str] = tuple(HEDGE_SLEEVES)) -> DataFrame:
    """Per portfolio and horizon, the ``k`` best gainers among its previous holdings and the hedge funds.

    Only ratios above 1 count; ties go to the smaller ticker. ``names`` is (ticker, name);
    a ticker without one keeps a null name.
    """
    versions = versioned(weights)
    held = versions.filter(F.col("version_no") == 2).select("portfolio_id", "ticker")
    sleeves = versions.select("portfolio_id", F.explode(F.array(*[F.lit(t) for t in funds])).alias("ticker"))
    up = trailing.filter(F.col("lag").isin(list(lags)) & (F.col("ratio") > 1)).join(held.union(sleeves).distinct(), "ticker")
    place = F.row_number().over(Window.partitionBy("portfolio_id", "lag").orderBy(F.col("ratio").desc(), "ticker"))
    best = up.withColumn("place", place).filter(F.col("place") <= k)
    return best.join(names.select("ticker", "name"), "ticker", "left").select(
        "portfolio_id", "lag", "place", "ticker", "name", ((F.col("ratio") - 1.0) * 100.0).alias("pct")
    )


def hedge_blend(current: DataFrame, scale: float = 0.5, sleeves: dict[str, float] | None = None) -> DataFrame:
    """Scale the stock weights and add fixed sleeves; a sleeve replaces a holding of the same ticker."""
    sleeves = HEDGE_SLEEVES if sleeves is None else sleeves
    spark = current.sparkSession
    sleeve_rows = spark.createDataFrame(list(sleeves.items()), "ticker string, weight double")
    stocks = current.select("portfolio_id", "ticker", (F.col("weight") * scale).alias("weight")).join(
        F.broadcast(sleeve_rows.select("ticker")), "ticker", "left_anti"
    )
    portfolios = current.select("portfolio_id").distinct()
    added = portfolios.crossJoin(F.broadcast(sleeve_rows))
    return stocks.select("portfolio_id", "ticker", "weight").unionByName(added.select("portfolio_id", "ticker", "weight"))


def quotes_ingest(updates: DataFrame, boards: Sequence[str] = QUOTE_BOARDS) -> DataFrame:
    """Quote updates of the listed boards, with ``update_time`` read as a UTC timestamp; repeats kept."""
    return updates.filter(F.col("board").isin(list(boards))).select(
        "ticker", "board", utc_timestamp("update_time").alias("update_time"), "received_at",
        "last", "bid", "offer", "market_price",
    )


def latest_quotes(quotes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """The newest quote per key: greatest update_time, then received_at, then last price.

    A hash aggregate with ``max_by``: partial aggregation runs before the
    shuffle, so a ticker that carries a large share of all updates sends one
    partial row per task, not all its updates.
    """
    payload = [c for c in ("board", "update_time", "received_at", "last", "bid", "offer", "market_price")
               if c not in keys]
    best = quotes.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct("update_time", "received_at", "last")).alias("q")
    )
    return best.select(*keys, *[F.col(f"q.{c}").alias(c) for c in payload])


def price_portfolio(weights: DataFrame, quotes: DataFrame) -> DataFrame:
    """Inner join of portfolio weights to the latest quote of each ticker; weights are not rescaled."""
    latest = latest_quotes(quotes).select("ticker", "last", "offer", "market_price")
    return weights.join(latest, "ticker")


def price_basis(priced: DataFrame, keys: Sequence[str] = ("portfolio_id",)) -> DataFrame:
    """One price column for a whole portfolio: offer if none is null, else last, else market price.

    ``closed`` flags a portfolio with any null offer. This is a choice per
    portfolio, not a per-row fallback; no usable column gives a null basis.
    """
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)

    def full(c: str) -> F.Column:
        return F.count(c).over(w) == n

    basis = (
        F.when(full("offer"), F.lit("offer"))
        .when(full("last"), F.lit("last"))
        .when(full("market_price"), F.lit("market_price"))
    )
    out = priced.withColumn("basis", basis).withColumn("closed", ~full("offer"))
    price = (
        F.when(F.col("basis") == "offer", F.col("offer"))
        .when(F.col("basis") == "last", F.col("last"))
        .when(F.col("basis") == "market_price", F.col("market_price"))
    )
    return out.withColumn("price", price)


def level_price(level: F.Column) -> F.Column:
    """Price of a fixed-point book level: units + nano / 1e9."""
    return level["units"].cast("double") + level["nano"].cast("double") / F.lit(1e9)


def book_mid_price(books: DataFrame) -> DataFrame:
    """Mid of best bid and best ask, to 4 places; an empty or null side gives a null mid and ``ok`` false."""
    bid = level_price(F.get(F.col("bids"), 0))
    ask = level_price(F.get(F.col("asks"), 0))
    mid = round_half_up((bid + ask) / F.lit(2.0), 4)
    return books.select(
        "instrument_id", "taken_at", mid.alias("mid"), mid.isNotNull().alias("ok"), "limit_ok", "market_ok", "api_ok"
    )


def resolve_instruments(weights: DataFrame, instruments: DataFrame, boards: Sequence[str] = INSTRUMENT_BOARDS) -> DataFrame:
    """Instrument id and lot of each ticker: the first allowed-board row in response order.

    Unmatched tickers keep null instrument id and lot, for the rejected-rows report.
    """
    pick = (
        instruments.filter(F.col("board").isin(list(boards)))
        .groupBy("ticker")
        .agg(F.min(F.struct("pos", "instrument_id", "lot")).alias("i"))
        .select("ticker", F.col("i.instrument_id").alias("instrument_id"), F.col("i.lot").alias("lot"))
    )
    return weights.join(pick, "ticker", "left")


def lot_allocation(assets: DataFrame, min_lots: int = 0, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Whole-lot positions from weights, prices, lot sizes and capital, per account.

    Input columns: ``keys``, ticker, weight, price, lot, capital. Each account
    first reserves ``min_lots`` of every asset (infeasible if capital cannot
    cover them), then buys the whole lots that fit each target (scaled down if
    the targets exceed the cash left), then adds one lot at a time in order of
    the largest fractional lot while the running cost fits the leftover cash.
    Deterministic and never overspends. All steps are windows over one
    account's assets.
    """
    acct = Window.partitionBy(*keys)
    c = F.col("capital")
    unit = F.col("lot").cast("double") * F.col("price")
    df = assets.filter(F.col("price").isNotNull()).withColumn("unit", unit)
    df = df.withColumn("reserved", F.lit(float(min_lots)) * F.col("unit"))
    df = df.withColumn("sum_reserved", F.sum("reserved").over(acct))
    feasible = c.isNotNull() & (c > 0) & (c >= F.col("sum_reserved"))
    df = df.withColumn("feasible", F.coalesce(feasible, F.lit(False)))
    df = df.withColumn("t0", F.greatest(F.col("weight") * c - F.col("reserved"), F.lit(0.0)))
    df = df.withColumn("sum_t0", F.sum("t0").over(acct))
    avail = c - F.col("sum_reserved")
    df = df.withColumn(
        "target", F.when(F.col("sum_t0") > avail, F.col("t0") * safe_ratio(avail, F.col("sum_t0"))).otherwise(F.col("t0"))
    )
    q = safe_ratio(F.col("target"), F.col("unit"))
    df = df.withColumn("q", F.coalesce(q, F.lit(0.0)))
    df = df.withColumn("base_lots", F.lit(min_lots) + F.floor(F.col("q")))
    df = df.withColumn("frac", F.col("q") - F.floor(F.col("q")))
    df = df.withColumn("left", c - F.sum(F.col("base_lots") * F.col("unit")).over(acct))
    by_frac = acct.orderBy(F.col("frac").desc(), F.col("ticker")).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("cum", F.sum("unit").over(by_frac))
    extra = F.when(F.col("cum") <= F.col("left"), F.lit(1)).otherwise(F.lit(0))
    lots = F.when(F.col("feasible"), F.col("base_lots") + extra).otherwise(F.lit(0)).cast("long")
    df = df.withColumn("lots", lots).withColumn("shares", F.col("lots") * F.col("lot").cast("long"))
    df = df.withColumn("weight_done", safe_ratio(F.col("shares") * F.col("price"), c))
    df = df.withColumn("cash_left", c - F.sum(F.col("shares") * F.col("price")).over(acct))
    return df.drop("unit", "reserved", "sum_reserved", "t0", "sum_t0", "target", "q", "base_lots", "frac", "left", "cum")


def weight_sets(current: DataFrame) -> DataFrame:
    """Plain and hedged weight sets of each portfolio, keyed by (portfolio_id, hedged)."""
    plain = current.select("portfolio_id", "ticker", "weight").withColumn("hedged", F.lit(False))
    hedged = hedge_blend(current).withColumn("hedged", F.lit(True))
    return plain.unionByName(hedged)


def account_allocations(accounts: DataFrame, weights: DataFrame, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Share counts for every account, and the weight sets that have no usable price.

    Weight sets are priced once per (portfolio, hedged) and then joined to the
    accounts, so the work per account is a handful of window rows. Adaptive
    execution broadcasts the priced sets when they are small and splits a
    portfolio that holds most accounts when they are not.
    """
    sets = weight_sets(current_weights(weights))
    priced = price_basis(price_portfolio(sets, quotes), keys=("portfolio_id", "hedged"))
    usable = priced.filter(F.col("basis").isNotNull())
    rejected = priced.filter(F.col("basis").isNull()).select("portfolio_id", "hedged").distinct()
    assets = accounts.select("account_id", "portfolio_id", "hedged", "capital").join(
        usable.select("portfolio_id", "hedged", "ticker", "weight", "price"), ["portfolio_id", "hedged"]
    ).withColumn("lot", F.lit(1))
    alloc = lot_allocation(assets, min_lots=0)
    out = alloc.select(
        "account_id", "ticker", "price", "shares", "weight_done", (F.col("shares") == 0).alias("dropped")
    )
    return out, rejected


def _joined_sorted(values: F.Column, sort_key: F.Column | None = None) -> F.Column:
    """Comma-joined text of the non-null ``values`` of a group, ordered by ``sort_key`` (or by text)."""
    if sort_key is None:
        return F.array_join(F.array_sort(F.collect_list(values)), ", ")
    pairs = F.array_sort(F.collect_list(F.when(values.isNotNull(), F.struct(sort_key.alias("k"), values.alias("v")))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), ", ")


def rebalance_report(diff: DataFrame, gainers: DataFrame, names: DataFrame, current: DataFrame) -> DataFrame:
    """One row per portfolio: as_of, whether to rebalance, sold and bought names, and its own top gainers.

    ``diff`` comes from ``portfolio_diff``, ``gainers`` from ``holding_gainers``, and
    ``names`` is (ticker, name) from the security master.
    """
    label = F.format_string("%s (%s)", F.col("ticker"), F.coalesce(F.col("name"), F.col("ticker")))
    d = diff.join(names, "ticker", "left")
    per = d.groupBy("portfolio_id").agg(
        (F.max(F.col("rebalance").cast("int")) == 1).alias("rebalance"),
        _joined_sorted(F.when(F.col("status") == "sold", label)).alias("sold"),
        _joined_sorted(F.when(F.col("status") == "bought", label)).alias("bought"),
    )
    text = F.concat(label, F.format_string(" +%.1f%%", F.col("pct")))
    summary = gainers.groupBy("portfolio_id").agg(
        _joined_sorted(F.when(F.col("lag") == 21, text), F.col("place")).alias("gainers_21"),
        _joined_sorted(F.when(F.col("lag") == 63, text), F.col("place")).alias("gainers_63"),
    )
    as_of = current.groupBy("portfolio_id").agg(F.max("as_of").alias("as_of"))
    return per.join(as_of, "portfolio_id", "left").join(summary, "portfolio_id", "left").select(
        "portfolio_id", "as_of", "rebalance", "sold", "bought",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("gainers_21", "gainers_63")],
    )
