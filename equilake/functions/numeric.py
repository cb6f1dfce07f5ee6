"""Numeric column helpers that behave the same on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int = 0) -> Column:
    """Round to ``places`` decimals, halves away from zero (as ``java.math.RoundingMode.HALF_UP``).

    Written as ``sign(x) * floor(|x| * 10^k + 0.5) / 10^k`` so the result does not
    depend on how an engine converts doubles to decimals.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a wall-clock text that is known to be UTC into a timestamp, independent of the session zone."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(pattern + "Z"))


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01: an integer axis for calendar range windows."""
    c = F.col(date) if isinstance(date, str) else date
    return F.unix_date(c)
