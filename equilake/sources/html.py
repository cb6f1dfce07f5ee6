"""Dividend tables of landed web pages, extracted with Spark's regular expressions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.dates import count_dates

FEED_C_TABLE_CLASS = "table pd-4-rem table-hover text-secondary text-center"


def _cell_text(cell: F.Column) -> F.Column:
    no_tags = F.regexp_replace(cell, r"<[^>]+>", " ")
    unescaped = F.regexp_replace(F.regexp_replace(no_tags, "&nbsp;", " "), "&amp;", "&")
    return F.trim(F.regexp_replace(unescaped, r"(?U)\s+", " "))


def html_dividends(pages: DataFrame, table_class: str = FEED_C_TABLE_CLASS) -> DataFrame:
    """Dividend rows of the first table with exactly ``table_class`` on each page.

    The header row is skipped; every later row with three or more cells gives
    (name, dates_text, amount_text). Pages without the table, or without any
    row whose second cell holds three dates, give nothing. A ticker landed
    more than once is read from its latest page.
    """
    latest = pages.groupBy("ticker").agg(F.max_by("html", "fetched_at").alias("html"))
    table_re = r"(?s)<table[^>]*\bclass\s*=\s*\"" + re.escape(table_class) + r"\"[^>]*>(.*?)</table>"
    table = F.regexp_extract(F.col("html"), table_re, 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)
    data_rows = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    exploded = latest.select("ticker", F.posexplode(data_rows).alias("pos", "tr"))
    cells = F.regexp_extract_all(F.col("tr"), F.lit(r"(?s)<t[dh][^>]*>(.*?)</t[dh]>"), 1)
    withcells = exploded.withColumn("cells", cells).filter(F.size("cells") >= 3)
    out = withcells.select(
        "ticker", F.col("pos").cast("int").alias("pos"),
        F.regexp_replace(_cell_text(F.get("cells", 0)), r"^\S+\s*", "").alias("name"),
        _cell_text(F.get("cells", 1)).alias("dates_text"),
        _cell_text(F.get("cells", 2)).alias("amount_text"),
    )
    good_page = F.max((count_dates(F.col("dates_text")) == 3).cast("int")).over(Window.partitionBy("ticker"))
    return out.withColumn("_good", good_page).filter(F.col("_good") == 1).drop("_good")
