"""Publication, pricing and instrument queries against their reference SQL."""

import pytest

from equilake.plans import trading as T
from tests.oracle import assert_same

CASES = [
    (T.capped_weights, T.CAPPED_WEIGHTS_SQL),
    (T.weight_sum_check, T.WEIGHT_SUM_CHECK_SQL),
    (T.exclude_tickers, T.EXCLUDE_TICKERS_SQL),
    (T.portfolio_diff, T.PORTFOLIO_DIFF_SQL),
    (T.hedge_blend, T.HEDGE_BLEND_SQL),
    (T.price_portfolio, T.PRICE_PORTFOLIO_SQL),
    (T.price_basis, T.PRICE_BASIS_SQL),
    (T.book_mid_price, T.BOOK_MID_PRICE_SQL),
    (T.resolve_instruments, T.RESOLVE_INSTRUMENTS_SQL),
    (T.lot_allocation, T.LOT_ALLOCATION_SQL),
    (T.rejected_rows, T.REJECTED_ROWS_SQL),
    (T.order_sheet, T.ORDER_SHEET_SQL),
    (T.weights_snapshot, T.WEIGHTS_SNAPSHOT_SQL),
    (T.account_allocations, T.ACCOUNT_ALLOCATIONS_SQL),
    (T.trailing_returns, T.TRAILING_RETURNS_SQL),
    (T.top_gainers, T.TOP_GAINERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)


def test_allocations_never_overspend(spark, sf001):
    rows = T.account_allocations(spark, sf001).collect()
    assert rows
    spent = {}
    for r in rows:
        spent[r.account_id] = spent.get(r.account_id, 0.0) + r.shares * r.price
    import duckdb

    caps = dict(duckdb.sql(f"select account_id, capital from '{sf001}/accounts.parquet'").fetchall())
    for account, total in spent.items():
        if caps[account] is None or caps[account] <= 0:
            assert total == 0
        else:
            assert total <= caps[account] + 1e-6


def test_lot_allocation_whole_lots_within_capital(spark, sf001):
    rows = T.lot_allocation(spark, sf001).collect()
    assert rows and all(r.lots >= 0 and (r.cash_left is None or r.cash_left >= -1e-6) for r in rows)


def test_weights_snapshot_keeps_two_versions(spark, sf001):
    rows = T.weights_snapshot(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.portfolio_id, set()).add((r.version, r.as_of))
    assert per and all(len(v) == 2 and {x for x, _ in v} == {"current", "previous"} for v in per.values())
