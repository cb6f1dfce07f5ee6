"""Russian day-month-year texts (``5 мая 2021``, ``7 июня``) parsed into dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve Russian month names in the genitive case, January to December.
RU_MONTHS_GENITIVE = (
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
)

# One date: day, month name, optional four-digit year. (?U) makes \s and case
# folding Unicode-aware; Java's default classes would skip Cyrillic.
DATE_PATTERN = r"(?iU)(\d{1,2})\s+(" + "|".join(RU_MONTHS_GENITIVE) + r")(?:\s+(\d{4}))?"


def month_number(name: Column) -> Column:
    """Month number of a genitive month name, case-insensitive; null if unknown."""
    lookup = F.create_map(*[x for i, m in enumerate(RU_MONTHS_GENITIVE) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(name))


def count_dates(text: Column) -> Column:
    """Number of day-month(-year) dates found in ``text``."""
    return F.size(F.regexp_extract_all(text, F.lit(DATE_PATTERN), 0))


def nth_date(text: Column, n: int, default_year: int) -> Column:
    """The ``n``-th (0-based) date in ``text``; a missing year is ``default_year``; invalid days give null."""
    day = F.get(F.regexp_extract_all(text, F.lit(DATE_PATTERN), 1), n)
    month = month_number(F.get(F.regexp_extract_all(text, F.lit(DATE_PATTERN), 2), n))
    year_text = F.get(F.regexp_extract_all(text, F.lit(DATE_PATTERN), 3), n)
    year = F.when(F.coalesce(year_text, F.lit("")) == "", F.lit(str(default_year))).otherwise(year_text)
    return F.try_to_date(F.concat_ws("-", year, month.cast("string"), day), "yyyy-M-d")


def parse_local_dates(rows, text_col: str = "dates_text", default_year: int = 2024,
                      names: tuple[str, str, str] = ("record_date", "ex_date", "registry_date")):
    """Three dates (record, ex, registry) from each text; anything but three valid dates gives nulls and ok false."""
    text = F.col(text_col)
    parsed = [nth_date(text, i, default_year) for i in range(3)]
    ok = (count_dates(text) == 3) & parsed[0].isNotNull() & parsed[1].isNotNull() & parsed[2].isNotNull()
    out = rows.withColumn("ok", F.coalesce(ok, F.lit(False)))
    for name, value in zip(names, parsed):
        out = out.withColumn(name, F.when(F.col("ok"), value))
    return out
