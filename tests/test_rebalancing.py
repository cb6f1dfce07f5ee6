"""Client orders, the published track record and the order sheet's rejects."""

import datetime as dt

import pytest

from equilake.operators import rebalancing as RB
from equilake.plans import rebalancing as Q
from tests.oracle import assert_same

DAY = dt.date
CASES = [
    (Q.rebalance_orders, Q.REBALANCE_ORDERS_SQL),
    (Q.order_sheet_rejects, Q.ORDER_SHEET_REJECTS_SQL),
    (Q.published_track_record, Q.PUBLISHED_TRACK_RECORD_SQL),
    (Q.rebalance_cost, Q.REBALANCE_COST_SQL),
    (Q.performance_attribution, Q.PERFORMANCE_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)


def _orders(spark, weights, quotes, accounts):
    w = spark.createDataFrame(weights, "portfolio_id string, as_of date, ticker string, weight double")
    at = dt.datetime(2024, 1, 1)
    q = spark.createDataFrame([(t, "TQBR", at, at, p, p, p, p) for t, p in quotes], "ticker string, board string, update_time timestamp, received_at timestamp, last double, bid double, offer double, market_price double")
    a = spark.createDataFrame(accounts, "account_id long, portfolio_id string, hedged boolean, capital double")
    orders, left_out = RB.rebalance_orders(a, w, q)
    return {(r.account_id, r.ticker): (r.side, r.held, r.wanted, r.shares, r.amount) for r in orders.collect()}, sorted(r.account_id for r in left_out.collect())


def test_orders_lead_from_the_previous_version_to_the_current_one(spark):
    old, new = DAY(2024, 1, 1), DAY(2024, 1, 8)
    weights = [("P", old, "A", 0.5), ("P", old, "B", 0.5), ("P", new, "A", 0.5), ("P", new, "C", 0.5), ("first", new, "A", 1.0), ("same", old, "A", 1.0), ("same", new, "A", 0.5),
               ("dark", old, "X", 1.0), ("dark", new, "A", 1.0)]
    accounts = [(1, "P", False, 100.0), (2, "P", False, None), (3, "P", False, 0.0), (4, "first", False, 20.0), (5, "same", False, 100.0), (6, "dark", False, 100.0), (7, "none", False, 9.0)]
    orders, left_out = _orders(spark, weights, [("A", 10.0), ("B", 5.0), ("C", 25.0)], accounts)
    assert orders == {(1, "B"): ("sell", 10, 0, 10, 50.0), (1, "C"): ("buy", 0, 2, 2, 50.0), (4, "A"): ("buy", 0, 2, 2, 20.0)}
    assert left_out == [6]


def test_only_new_tickers_make_a_version_count(spark):
    rows = [("P", DAY(2024, 1, d), t, w) for d, held in ((1, {"A": 2.0, "B": 2.0}), (2, {"A": 1.0, "B": 3.0}), (3, {"A": 0.0}), (4, {"A": 1.0}), (5, {"A": 1.0, "B": 1.0})) for t, w in held.items()]
    got = RB.adopted_versions(spark.createDataFrame(rows, "portfolio_id string, as_of date, ticker string, weight double"))
    assert sorted((r.rebalance_date.day, r.ticker, r.weight) for r in got.collect()) == [(1, "A", 0.5), (1, "B", 0.5), (4, "A", 1.0), (5, "A", 0.5), (5, "B", 0.5)]


def test_cost_of_joint_orders(spark):
    orders = spark.createDataFrame([(1, "A", "buy", 30, 300.0), (2, "A", "sell", 10, 100.0), (2, "B", "buy", 5, 5.0)], "account_id long, ticker string, side string, shares long, amount double")
    liquidity = spark.createDataFrame([("A", DAY(2024, 1, 1), 1.0), ("A", DAY(2024, 1, 2), 80.0), ("B", DAY(2024, 1, 1), 5.0), ("B", DAY(2024, 1, 2), 0.0)], "ticker string, trade_date date, avg_volume double")
    quotes = spark.createDataFrame([("A", 9.0, 11.0), ("A", 9.0, 11.0), ("A", 10.0, 10.0), ("A", 12.0, 11.0), ("A", 0.0, 5.0), ("B", None, 5.0)], "ticker string, bid double, offer double")
    got = {r.ticker: tuple(r)[1:] for r in RB.rebalance_cost(orders, liquidity, quotes).collect()}
    assert got == {"A": (2, 30, 10, 400.0, 0.5, 0.1, 20.0), "B": (1, 5, 0, 5.0, None, None, None)}


def test_attribution_weighs_growth_by_excess_weight(spark):
    adopted = spark.createDataFrame([("P", DAY(2024, 1, 30), "old", 0.5), ("P", DAY(2024, 1, 30), "B", 0.5), ("P", DAY(2024, 3, 1), "B", 1.0), ("early", DAY(2023, 1, 1), "B", 1.0)], "config_id string, rebalance_date date, ticker string, weight double")
    index = spark.createDataFrame([("I", DAY(2024, 1, 1), "A", 25.0), ("I", DAY(2024, 1, 1), "B", 50.0), ("I", DAY(2024, 1, 1), "C", 25.0)], "index_id string, trade_date date, ticker string, weight double")
    names = spark.createDataFrame([("old", DAY(2023, 1, 1), "A")], "original_ticker string, since date, ticker string")
    gains = [("A", DAY(2024, 1, 30), 9.0), ("A", DAY(2024, 1, 31), 2.0), ("A", DAY(2024, 3, 1), 1.5), ("A", DAY(2024, 3, 2), 5.0), ("C", DAY(2024, 2, 1), 0.5), ("C", DAY(2024, 2, 2), None)]
    table = RB.performance_attribution(adopted, index, names, spark.createDataFrame(gains, "ticker string, trade_date date, gain double"))
    got = {(r.portfolio_id, r.as_of.month, r.ticker): (r.weight, r.index_weight, r.growth, r.effect) for r in table.collect()}
    assert got == {
        ("P", 1, "A"): (0.5, 0.25, 3.0, 0.5), ("P", 1, "B"): (0.5, 0.5, 1.0, 0.0), ("P", 1, "C"): (0.0, 0.25, 0.5, 0.125),
        ("P", 3, "A"): (0.0, 0.25, 5.0, -1.0), ("P", 3, "B"): (1.0, 0.5, 1.0, 0.0), ("P", 3, "C"): (0.0, 0.25, 1.0, 0.0),
        ("early", 1, "B"): (1.0, None, 1.0, None),
    }
