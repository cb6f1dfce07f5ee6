"""Security descriptions, the security master, universes and ticker renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Russian attribute titles of the exchange's security description, by the
# master column each one fills.
MASTER_TITLES = {
    "name": "Полное наименование",
    "category": "Вид/категория ценной бумаги",
    "type": "Код типа инструмента",
    "asset_class": "Типа инструмента",
    "reg_number": "Номер государственной регистрации",
    "issuer_code": "Код эмитента",
}
ISIN_TITLE = "ISIN код"
CODE_TITLE = "Код ценной бумаги"

# Asset class of equities and the category of preferred shares (with its trailing space).
EQUITY_CLASS = "Акции"
PREFERRED_CATEGORY = "Акция привилегированная "

MASTER_COLUMNS = ["ticker", "name", "category", "type", "asset_class", "reg_number", "issuer_code", "isin"]


def security_attributes(rows: DataFrame) -> DataFrame:
    """One ``title -> value`` map per ticker; a repeated title keeps the value with the greatest pos.

    Both steps are hash aggregates: the first one per (ticker, title), the
    second folds a ticker's few titles into a map.
    """
    latest = rows.groupBy("ticker", "title").agg(F.max(F.struct("pos", "value")).alias("pv"))
    return latest.groupBy("ticker").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("title"), F.col("pv.value"))))).alias("attrs")
    )


def security_master(attributes: DataFrame) -> DataFrame:
    """Name, category, type, class, registration, issuer and ISIN per ticker, from the attribute maps.

    The ISIN falls back to the security code, then to the ticker. Values are
    copied exactly, trailing spaces included.
    """
    def attr(title: str):
        return F.try_element_at(F.col("attrs"), F.lit(title))

    cols = [attr(title).alias(col) for col, title in MASTER_TITLES.items()]
    isin = F.coalesce(attr(ISIN_TITLE), attr(CODE_TITLE), F.col("ticker")).alias("isin")
    return attributes.select("ticker", *cols, isin).select(*MASTER_COLUMNS)


def enrich_bars(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Left join of bars to the master on ticker: adds category, type, class and ISIN.

    The master has one row per ticker, so every bar stays exactly once. The
    join strategy is left to adaptive execution, which broadcasts the master
    when its measured size is under the broadcast threshold.
    """
    return bars.join(master.select("ticker", "category", "type", "asset_class", "isin"), "ticker", "left")


def investable_universe(bars: DataFrame, foreign_pattern: str = "RM|RX") -> DataFrame:
    """Ordinary equities: class ``Акции``, not preferred, and no ``RM``/``RX`` anywhere in the ticker.

    Null class or category drops the row. The ticker test is a substring
    match on purpose, so it is a parameter.
    """
    return bars.filter(
        (F.col("asset_class") == EQUITY_CLASS)
        & (F.col("category") != PREFERRED_CATEGORY)
        & ~F.col("ticker").rlike(foreign_pattern)
    )


def dividend_universe(bars: DataFrame, suffixes: tuple[str, ...] = ("RM", "RX")) -> DataFrame:
    """ISINs and base tickers of equities (preferred included) whose dividends are collected.

    The ticker is split at the first ``-``; lines whose suffix is listed are dropped.
    """
    dash = F.instr(F.col("ticker"), "-")
    eq = bars.filter(F.col("asset_class") == EQUITY_CLASS).select(
        "isin",
        F.split_part(F.col("ticker"), F.lit("-"), F.lit(1)).alias("base"),
        F.when(dash > 0, F.expr("substr(ticker, instr(ticker, '-') + 1)")).otherwise(F.lit("")).alias("suffix"),
    )
    kept = eq.filter(~F.col("suffix").isin(*suffixes))
    both = kept.select(
        F.explode(F.array(F.struct(F.lit("isin").alias("kind"), F.col("isin").alias("value")),
                          F.struct(F.lit("ticker").alias("kind"), F.col("base").alias("value")))).alias("kv")
    ).select("kv.kind", "kv.value")
    return both.filter(F.col("value").isNotNull()).distinct()


def ticker_renames(bars: DataFrame) -> DataFrame:
    """Rename events within an ISIN: the ticker changes on a later date with equal category and shares.

    Rows with zero or null shares are dropped first. The window is partitioned
    by ISIN, whose history is bounded by the number of trading days times the
    few lines an ISIN trades under.
    """
    w = Window.partitionBy("isin").orderBy("trade_date", "ticker")
    prev = bars.filter(F.col("isin").isNotNull() & F.col("shares").isNotNull() & (F.col("shares") != 0)).select(
        "isin", "ticker", "trade_date", "category", "shares",
        F.lag("ticker").over(w).alias("p_ticker"),
        F.lag("trade_date").over(w).alias("p_date"),
        F.lag("category").over(w).alias("p_category"),
        F.lag("shares").over(w).alias("p_shares"),
    )
    return prev.filter(
        (F.col("ticker") != F.col("p_ticker"))
        & (F.col("trade_date") > F.col("p_date"))
        & (F.col("category") == F.col("p_category"))
        & (F.col("shares") == F.col("p_shares"))
    ).select("isin", F.col("p_ticker").alias("old_ticker"), F.col("ticker").alias("new_ticker"),
             F.col("trade_date").alias("rename_date"))


def canonical_map(renames: DataFrame) -> DataFrame:
    """The ticker of each renamed ISIN's latest rename: one row per ISIN."""
    return renames.groupBy("isin").agg(F.max_by("new_ticker", F.struct("rename_date", "new_ticker")).alias("canonical"))


def canonical_tickers(bars: DataFrame, renames: DataFrame) -> DataFrame:
    """Every bar of a renamed ISIN takes the ISIN's latest ticker; ``original_ticker`` keeps the old one."""
    mapping = canonical_map(renames)
    return (
        bars.join(mapping, "isin", "left")
        .withColumn("original_ticker", F.col("ticker"))
        .withColumn("ticker", F.coalesce(F.col("canonical"), F.col("ticker")))
        .drop("canonical")
    )


def unique_canonical_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date) after renames: the larger share count, then the larger close wins."""
    cols = [c for c in bars.columns if c not in ("ticker", "trade_date", "shares", "close")]
    best = bars.groupBy("ticker", "trade_date").agg(F.max(F.struct("shares", "close", *cols)).alias("b"))
    return best.select("ticker", "trade_date", *[F.col(f"b.{c}").alias(c) for c in ["shares", "close", *cols]])


def pending_keys(bars: DataFrame, attribute_rows: DataFrame, universe: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keys still to fetch: tickers without attributes, and dividend ISINs without an instrument row."""
    tickers = bars.select(F.col("ticker").alias("value")).distinct().join(
        attribute_rows.select(F.col("ticker").alias("value")), "value", "left_anti"
    ).select(F.lit("ticker").alias("kind"), "value")
    isins = universe.filter(F.col("kind") == "isin").select("value").distinct().join(
        instruments.select(F.col("isin").alias("value")), "value", "left_anti"
    ).select(F.lit("isin").alias("kind"), "value")
    return tickers.unionByName(isins)


def members_as_of(membership: DataFrame, dates: DataFrame) -> DataFrame:
    """Members valid on each date: ``valid_from <= date <= valid_to``, a null end being open.

    ``membership`` holds its own columns and (valid_from, valid_to);
    ``dates`` holds ``trade_date``. The interval condition is checked after an
    equi-join on calendar year (each membership interval is exploded into the
    years it spans), so no side has to be broadcast and no date meets
    memberships of other years.
    """
    last_year = dates.agg(F.max(F.year("trade_date")).alias("_last_year"))
    spans = membership.crossJoin(F.broadcast(last_year)).withColumn(
        "_year",
        F.explode(F.sequence(F.year("valid_from"), F.coalesce(F.year("valid_to"), F.col("_last_year")))),
    ).drop("_last_year")
    d = dates.select("trade_date").distinct().withColumn("_year", F.year("trade_date"))
    j = spans.join(d, "_year").filter(
        (F.col("trade_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("trade_date") <= F.col("valid_to")))
    )
    return j.drop("_year")
