"""Money texts and fixed-point money pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Currency symbols in the order they are tested; text without a symbol is roubles.
CURRENCY_SYMBOLS = (("$", "USD"), ("€", "EUR"), ("₽", "RUB"))


def parse_money(df: DataFrame, col: str = "amount_text") -> DataFrame:
    """Currency and amount of texts such as ``12,50 ₽``, ``1 234,50 ₽``, ``$0.35``.

    All white space (Unicode included) is removed first. The amount is the
    first run of digits with at most one decimal separator, comma or dot.
    """
    text = F.regexp_replace(F.col(col), r"(?U)\s+", "")
    currency: Column = F.lit("RUB")
    for symbol, code in reversed(CURRENCY_SYMBOLS):
        currency = F.when(text.contains(symbol), F.lit(code)).otherwise(currency)
    number = F.regexp_extract(text, r"(\d+(?:[.,]\d+)?)", 1)
    amount = F.when(number != "", F.regexp_replace(number, ",", ".").try_cast("double"))
    return df.withColumn("currency", currency).withColumn("amount", amount)


def decode_units_nano(units: Column, nano: Column) -> Column:
    """``units + nano / 1e9`` as a double; a null part gives null."""
    return units.cast("double") + nano.cast("double") / F.lit(1e9)
