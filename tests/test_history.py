"""Bar history queries against their reference SQL, on the regular and the odd tables."""

import pytest

from equilake.plans import history as H
from tests.oracle import assert_same

CASES = [
    (H.clean_bars, H.CLEAN_BARS_SQL),
    (H.daily_bars_ingest, H.DAILY_BARS_INGEST_SQL),
    (H.fill_shares, H.FILL_SHARES_SQL),
    (H.repair_bars, H.REPAIR_BARS_SQL),
    (H.security_attributes, H.SECURITY_ATTRIBUTES_SQL),
    (H.security_master, H.SECURITY_MASTER_SQL),
    (H.enrich_bars, H.ENRICH_BARS_SQL),
    (H.investable_universe, H.INVESTABLE_UNIVERSE_SQL),
    (H.dividend_universe, H.DIVIDEND_UNIVERSE_SQL),
    (H.ticker_renames, H.TICKER_RENAMES_SQL),
    (H.canonical_tickers, H.CANONICAL_TICKERS_SQL),
    (H.duplicate_keys, H.DUPLICATE_KEYS_SQL),
    (H.missing_sessions, H.MISSING_SESSIONS_SQL),
    (H.pending_keys, H.PENDING_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)
