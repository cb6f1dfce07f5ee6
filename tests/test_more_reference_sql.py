"""Payload records, quotes, feeds A, B and C, splits and the backtest chain (guard, gains, calendar, schedule, skip rule, panel, value, drawdown, metrics) against their reference SQL, on the regular and the odd tables."""

import pytest

from equilake.plans import backtest as BK
from equilake.plans import feeds as FD
from equilake.plans import jobs as JB
from tests.oracle import assert_same

CASES = [
    (JB.incremental_append, JB.INCREMENTAL_APPEND_SQL),
    (FD.index_history, FD.INDEX_HISTORY_SQL),
    (FD.index_catalog, FD.INDEX_CATALOG_SQL),
    (FD.candle_sessions, FD.CANDLE_SESSIONS_SQL),
    (FD.coverage_gaps, FD.COVERAGE_GAPS_SQL),
    (FD.quotes_ingest, FD.QUOTES_INGEST_SQL),
    (FD.split_candidates, FD.SPLIT_CANDIDATES_SQL),
    (FD.nested_dividends, FD.NESTED_DIVIDENDS_SQL),
    (FD.dedupe_dividends, FD.DEDUPE_DIVIDENDS_SQL),
    (FD.broker_dividends, FD.BROKER_DIVIDENDS_SQL),
    (FD.html_dividends, FD.HTML_DIVIDENDS_SQL),
    (FD.parse_local_dates, FD.PARSE_LOCAL_DATES_SQL),
    (FD.parse_money, FD.PARSE_MONEY_SQL),
    (FD.fx_convert, FD.FX_CONVERT_SQL),
    (FD.sum_tranches, FD.SUM_TRANCHES_SQL),
    (FD.harmonize_dividends, FD.HARMONIZE_DIVIDENDS_SQL),
    (FD.traded_day_dividends, FD.TRADED_DAY_DIVIDENDS_SQL),
    (FD.align_dividend_feeds, FD.ALIGN_DIVIDEND_FEEDS_SQL),
    (FD.dividend_consensus, FD.DIVIDEND_CONSENSUS_SQL),
    (FD.decode_units_nano, FD.DECODE_UNITS_NANO_SQL),
    (FD.listed_dividends, FD.LISTED_DIVIDENDS_SQL),
    (FD.detect_splits, FD.DETECT_SPLITS_SQL),
    (FD.split_adjust, FD.SPLIT_ADJUST_SQL),
    (FD.verified_dividends, FD.VERIFIED_DIVIDENDS_SQL),
    (FD.dividend_adjust, FD.DIVIDEND_ADJUST_SQL),
    (FD.freshness_check, FD.FRESHNESS_CHECK_SQL),
    (BK.delisting_guard, BK.DELISTING_GUARD_SQL),
    (BK.forward_open_gain, BK.FORWARD_OPEN_GAIN_SQL),
    (BK.rebalance_calendar, BK.REBALANCE_CALENDAR_SQL),
    (BK.halt_rebalance_dates, BK.HALT_REBALANCE_DATES_SQL),
    (BK.rebalance_schedule, BK.REBALANCE_SCHEDULE_SQL),
    (BK.effective_rebalances, BK.EFFECTIVE_REBALANCES_SQL),
    (BK.holding_panel, BK.HOLDING_PANEL_SQL),
    (BK.portfolio_nav, BK.PORTFOLIO_NAV_SQL),
    (BK.gain_matrix, BK.GAIN_MATRIX_SQL),
    (BK.drawdown_series, BK.DRAWDOWN_SERIES_SQL),
    (BK.normalized_equity, BK.NORMALIZED_EQUITY_SQL),
    (BK.performance_metrics, BK.PERFORMANCE_METRICS_SQL),
    (BK.benchmark_curve, BK.BENCHMARK_CURVE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)
