"""equilake: daily equity-market analytics on Apache Spark.

The package turns landed exchange data (daily bars, security attributes,
dividend feeds, quotes, order books) into an adjusted price history,
low-volatility portfolios, backtests over parameter grids and whole-lot
allocations for many accounts. Every operator is a DataFrame-in,
DataFrame-out transformation built from Spark's own functions.
"""

__all__ = ["session"]
