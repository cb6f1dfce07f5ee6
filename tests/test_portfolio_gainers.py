"""Gainers and report rows of portfolios, and additions to a dimension table, on small made-up inputs."""

import datetime as dt

from equilake.operators import portfolio as P
from equilake.session import run_dir
from equilake.sources.stores import upsert_in_place


def test_each_portfolio_reports_its_own_gainers(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    held = [("p", old, "AAAA"), ("p", old, "BBBB"), ("p", new, "CCCC"), ("q", old, "CCCC"), ("q", new, "CCCC"), ("r", new, "AAAA")]
    weights = spark.createDataFrame([(*h, 0.5) for h in held], "portfolio_id string, as_of date, ticker string, weight double")
    ratios = [("AAAA", 1.5), ("BBBB", 0.9), ("CCCC", 1.2), ("GWJF", 1.5)]
    trailing = spark.createDataFrame([(t, 21, x) for t, x in ratios], "ticker string, lag int, ratio double")
    names = spark.createDataFrame([("AAAA", "First"), ("CCCC", "Third")], "ticker string, name string")
    gainers = P.holding_gainers(weights, trailing, names)
    got = {(r.portfolio_id, r.place, r.ticker, r.name, round(r.pct, 6)) for r in gainers.collect()}
    assert got == {("p", 1, "AAAA", "First", 50.0), ("p", 2, "GWJF", None, 50.0), ("q", 1, "GWJF", None, 50.0),
                   ("q", 2, "CCCC", "Third", 20.0), ("r", 1, "GWJF", None, 50.0)}
    report = P.rebalance_report(P.portfolio_diff(weights), gainers, names, P.current_weights(weights)).collect()
    assert {r.portfolio_id: (r.rebalance, r.gainers_21, r.gainers_63) for r in report} == {
        "p": (True, "AAAA (First) +50.0%, GWJF (GWJF) +50.0%", ""),
        "q": (False, "GWJF (GWJF) +50.0%, CCCC (Third) +20.0%", ""),
        "r": (True, "GWJF (GWJF) +50.0%", ""),
    }


def test_new_keys_are_added_and_stored_rows_stay(spark):
    path, schema = run_dir(spark, "dimension"), "ticker string, name string"
    upsert_in_place(spark, path, spark.createDataFrame([("A", "old")], schema), ["ticker"])
    again = upsert_in_place(spark, path, spark.createDataFrame([("A", "new"), ("B", "b")], schema), ["ticker"])
    assert sorted(map(tuple, again.collect())) == [("A", "old"), ("B", "b")]
