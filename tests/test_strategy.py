"""Strategy queries against their reference SQL."""

import pytest

from equilake.plans import strategy as ST
from tests.oracle import assert_same

CASES = [
    (ST.rolling_liquidity, ST.ROLLING_LIQUIDITY_SQL),
    (ST.market_cross_section, ST.MARKET_CROSS_SECTION_SQL),
    (ST.daily_returns, ST.DAILY_RETURNS_SQL),
    (ST.downside_volatility, ST.DOWNSIDE_VOLATILITY_SQL),
    (ST.volatility_rank, ST.VOLATILITY_RANK_SQL),
    (ST.low_vol_screen, ST.LOW_VOL_SCREEN_SQL),
    (ST.inverse_vol_weights, ST.INVERSE_VOL_WEIGHTS_SQL),
    (ST.latest_portfolio, ST.LATEST_PORTFOLIO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)


def test_latest_portfolio_weights_sum_to_one(spark, sf001):
    rows = ST.latest_portfolio(spark, sf001).collect()
    assert 0 < len(rows) <= 15
    assert abs(sum(r.weight for r in rows) - 1) < 1e-12
