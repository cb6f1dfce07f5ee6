"""Stock-split inference from share-count jumps, and split back-adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numeric import safe_ratio
from equilake.operators.securities import EQUITY_CLASS

PRICES = ("open", "high", "low", "close")


def split_candidates(bars: DataFrame) -> DataFrame:
    """Share-count ratio and price fit of each equity bar against the ticker's previous bar.

    Equities are kept first; the previous bar is taken next, and only then are
    both bars required to have positive prices, a non-zero share count and the
    same currency. ``err`` is the mean over the four prices of
    ``|(previous price / price) / ratio - 1|``.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    cur = bars.filter(F.col("asset_class") == EQUITY_CLASS).select(
        "ticker", "trade_date", "shares", "currency", *PRICES,
        *[F.lag(c).over(w).alias(f"p_{c}") for c in ("shares", "currency", *PRICES)],
    )
    ok = F.lit(True)
    for c in PRICES:
        ok = ok & (F.col(c) > 0) & (F.col(f"p_{c}") > 0)
    ok = ok & F.col("shares").isNotNull() & (F.col("shares") != 0)
    ok = ok & F.col("p_shares").isNotNull() & (F.col("p_shares") != 0)
    ok = ok & (F.col("currency") == F.col("p_currency"))
    ratio = safe_ratio(F.col("shares"), F.col("p_shares"))
    fits = [F.abs(safe_ratio(safe_ratio(F.col(f"p_{c}"), F.col(c)), F.col("ratio")) - F.lit(1.0)) for c in PRICES]
    return (
        cur.filter(ok)
        .withColumn("ratio", ratio)
        .withColumn("err", (fits[0] + fits[1] + fits[2] + fits[3]) / F.lit(4.0))
        .select("ticker", "trade_date", "ratio", "err")
    )


def _is_round(x: F.Column, eps: float = 1e-9) -> F.Column:
    hundredths = F.abs(x * F.lit(100.0) - F.round(x * F.lit(100.0))) < F.lit(eps)
    whole = F.abs(safe_ratio(x, F.floor(x)) - F.lit(1.0)) < F.lit(eps)
    return hundredths | F.coalesce(whole, F.lit(False))


def detect_splits(candidates: DataFrame, min_ratio: float = 1.1, max_err: float = 0.3) -> DataFrame:
    """Forward and reverse splits: a large, round share-count ratio that the prices confirm.

    ``split`` is ``1 / ratio``: the factor that earlier prices are multiplied by.
    """
    r = F.col("ratio")
    inv = F.lit(1.0) / r
    keep = ((r > min_ratio) | (inv > min_ratio)) & (F.col("err") < max_err) & (_is_round(r) | _is_round(inv))
    return candidates.filter(keep).select("ticker", "trade_date", "ratio", inv.alias("split"))


def split_adjust(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Multiply each bar's prices by the product of the ticker's strictly later split factors.

    The product runs over a growing frame on the date-descending order, so
    every row is touched once per ticker instead of once per later row.
    """
    own = splits.select("ticker", "trade_date", F.col("split").alias("own_split"))
    later_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = bars.join(own, ["ticker", "trade_date"], "left").withColumn(
        "split", F.coalesce(F.col("own_split"), F.lit(1.0))
    )
    adjusted = joined.withColumn("adj_factor", F.coalesce(F.product("split").over(later_first), F.lit(1.0)))
    for c in PRICES:
        adjusted = adjusted.withColumn(f"adj_{c}", F.col(c) * F.col("adj_factor"))
    return adjusted.drop("own_split")
