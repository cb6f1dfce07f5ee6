"""Hand-worked cases for thresholds and edge rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from equilake.functions.dates import parse_local_dates
from equilake.functions.money import parse_money
from equilake.operators import backtest as BT
from equilake.operators import bars as B
from equilake.operators import dividends as D
from equilake.operators import factors as FA
from equilake.operators import portfolio as P
from equilake.operators import securities as S
from equilake.operators import splits as SP

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_fill_shares_forward_then_backward(spark):
    rows = [("A", day(i), s) for i, s in enumerate([0, 5, 0, 7, 0])] + [("Z", day(0), 0)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, shares long")
    got = {(r.ticker, r.trade_date): r.shares for r in B.fill_shares(df).collect()}
    assert [got[("A", day(i))] for i in range(5)] == [5, 5, 5, 7, 7]
    assert got[("Z", day(0))] is None


def test_clean_bars_dedupe_and_nan(spark):
    ts = dt.datetime(2024, 1, 2, 3, 0)
    rows = [
        ("AAA", "MRKT", "SUR", "2024-01-01", 5, 10, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, float("nan"), 1.5, 2.7, None, ts),
        ("AAA", "MRKT", "SUR", "2024-01-01", 6, 10, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, 3.9, 1.5, 2.7, 0.0, ts),
        ("AAA", "MRKT", "SUR", "2024-13-01", 6, 10, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, 3.9, 1.5, 2.7, 0.0, ts),
        ("AAA", "TQBR", "SUR", "2024-01-02", 6, 10, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, 3.9, 1.5, 2.7, 0.0, ts),
        ("AAA", "MRKT", "SUR", "2024-01-03", 0, 10, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, 3.9, 1.5, 2.7, 0.0, ts),
        ("BBB", "MRKT", "SUR", "2024-01-01", 1, 10, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, float("nan"), -1.5, 2.7, None, ts),
    ]
    from equilake.sources.tables import SCHEMAS

    out = B.clean_bars(spark.createDataFrame(rows, SCHEMAS["raw_bars"])).collect()
    by = {r.ticker: r for r in out}
    assert len(out) == 2
    assert by["AAA"].num_trades == 6 and by["AAA"].volume == 3
    assert by["BBB"].volume == 0 and by["BBB"].value == -1 and by["BBB"].monthly_cap is None


def test_split_detection_and_adjustment(spark):
    closes, shares = [100.0, 102.0, 51.0, 52.0], [1000, 1000, 2000, 2000]
    rows = [("T", day(i), "SUR", S.EQUITY_CLASS, shares[i], c, c, c, c) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, currency string, asset_class string, "
                                       "shares long, open double, high double, low double, close double")
    splits = SP.detect_splits(SP.split_candidates(bars))
    got = splits.collect()
    assert [(r.trade_date, r.ratio) for r in got] == [(day(2), 2.0)]
    adj = {r.trade_date: r for r in SP.split_adjust(bars, splits).collect()}
    assert [adj[day(i)].adj_factor for i in range(4)] == [0.5, 0.5, 1.0, 1.0]
    assert [adj[day(i)].adj_close for i in range(4)] == [50.0, 51.0, 51.0, 52.0]


@pytest.mark.parametrize("ratio,expected", [(6 / 5, True), (4 / 3, True), (7 / 3, False), (2.0, True)])
def test_round_ratio_rule(spark, ratio, expected):
    c = spark.createDataFrame([("T", day(1), ratio, 0.0)], "ticker string, trade_date date, ratio double, err double")
    assert (SP.detect_splits(c).count() == 1) is expected


def test_shares_double_price_flat_is_not_a_split(spark):
    rows = [("T", day(0), "SUR", S.EQUITY_CLASS, 1000, 10.0), ("T", day(1), "SUR", S.EQUITY_CLASS, 2000, 10.0)]
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, currency string, asset_class string, "
                                       "shares long, close double")
    bars = bars.withColumn("open", F.col("close")).withColumn("high", F.col("close")).withColumn("low", F.col("close"))
    cand = SP.split_candidates(bars).collect()
    assert cand[0].err == pytest.approx(0.5)
    assert SP.detect_splits(SP.split_candidates(bars)).count() == 0


def test_dividend_adjust(spark):
    adj = spark.createDataFrame([("T", day(i), c, c, c, c) for i, c in enumerate([100.0, 100.0, 95.0])],
                                "ticker string, trade_date date, adj_open double, adj_high double, adj_low double, "
                                "adj_close double")
    divs = spark.createDataFrame([("T", day(1), 5.0)], "ticker string, last_buy_date date, dividend double")
    got = sorted(D.dividend_adjust(adj, divs).collect(), key=lambda r: r.trade_date)
    assert [r.close_adj for r in got] == pytest.approx([95.0, 95.0, 95.0])


def test_verified_dividends_basis(spark):
    adj = spark.createDataFrame([("T", day(0), 100.0, 50.0, 0.5)],
                                "ticker string, trade_date date, close double, adj_close double, adj_factor double")
    h = spark.createDataFrame([("A", "T", day(0), c, 4.0) for c in (100.0, 50.0, 75.0)],
                              "feed string, ticker string, date date, close double, amount double")
    got = sorted((r.close, r.amount) for r in D.verified_dividends(h, adj, "A").collect())
    assert got == [(50.0, 4.0), (100.0, 2.0)]


def test_consensus_pairs(spark):
    cases = [(10, 11, 0), (10, 13, 12), (9, 11, 0), (10, 0, 0)]
    rows = [("T", day(i), None, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(cases)]
    df = spark.createDataFrame(rows, "ticker string, last_buy_date date, ex_date date, a double, b double, c double")
    got = {r.last_buy_date: r.dividend for r in D.dividend_consensus(df).collect()}
    assert got[day(0)] == pytest.approx(10.5) and got[day(1)] == pytest.approx(11.0)
    assert got[day(2)] is None and got[day(3)] is None


@pytest.mark.parametrize("gap,accepted", [(29, True), (30, False), (0, False)])
def test_lagged_match_window(spark, gap, accepted):
    rows = [("T", day(0), None, 0.0, 7.0, 0.0), ("T", day(gap), None, 7.0, 0.0, 0.0)] if gap else [
        ("T", day(0), None, 7.0, 0.0, 0.0)]
    df = D.dividend_consensus(spark.createDataFrame(
        rows, "ticker string, last_buy_date date, ex_date date, a double, b double, c double"))
    got = D.lagged_dividend_match(df).collect()
    assert (len(got) == 1) is accepted
    if accepted:
        assert got[0].last_buy_date == day(gap) and got[0].pair == "AB"


def test_align_keeps_last_bar_dividend_on_its_ticker(spark):
    panel = spark.createDataFrame([("X", day(0)), ("X", day(1)), ("Y", day(2)), ("Y", day(3))],
                                  "ticker string, trade_date date")
    panel = D.with_ex_date(panel)
    a = spark.createDataFrame([("X", day(1), 3.0)], "ticker string, last_buy_date date, amount double")
    b = spark.createDataFrame([("X", day(1), 3.0)], "ticker string, last_buy_date date, amount double")
    c = spark.createDataFrame([("Y", day(2), 3.0)], "ticker string, ex_date date, amount double")
    got = {(r.ticker, r.last_buy_date): r for r in D.align_dividend_feeds(panel, a, b, c).collect()}
    assert set(got) == {("X", day(1))}
    assert got[("X", day(1))].ex_date is None and got[("X", day(1))].c == 0.0


def test_returns_and_volatility(spark):
    closes = [100.0, 110.0, 99.0, 99.0]
    panel = spark.createDataFrame([("T", day(i), c) for i, c in enumerate(closes)],
                                  "ticker string, trade_date date, close_adj double")
    r = FA.daily_returns(panel)
    w = Window.partitionBy("ticker").orderBy("day").rangeBetween(-729, 0)
    v = r.withColumn("vol", F.when(F.count("downside").over(w) >= 4, F.stddev_samp("downside").over(w)))
    got = sorted(v.collect(), key=lambda x: x.trade_date)
    assert [x.downside for x in got] == pytest.approx([0, 0, -0.1, 0])
    assert [x.vol for x in got[:3]] == [None, None, None]
    assert got[3].vol == pytest.approx(0.05)


def test_volatility_rank_ties_and_nulls(spark):
    rows = [("A", day(0), 0.02), ("B", day(0), 0.01), ("C", day(0), 0.02), ("D", day(0), None)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, vol double")
    got = {r.ticker: (r.rank, r.score) for r in FA.volatility_rank(df).collect()}
    assert got["A"][0] == 2 and got["B"][0] == 1 and got["C"][0] == 3 and got["D"] == (None, None)
    assert got["A"][1] == pytest.approx(1 / 3) and got["B"][1] == pytest.approx(2 / 3) and got["C"][1] == 0


def test_inverse_vol_and_cap(spark):
    df = spark.createDataFrame([(day(0), t, v) for t, v in [("a", 0.01), ("b", 0.02), ("c", 0.04)]],
                               "trade_date date, ticker string, vol double")
    got = {r.ticker: r.weight for r in P.inverse_vol_weights(df).collect()}
    assert [got[k] for k in "abc"] == pytest.approx([4 / 7, 2 / 7, 1 / 7])
    w = spark.createDataFrame([("p", day(0), "t0", 0.3)] + [("p", day(0), f"t{i}", 0.0875) for i in range(1, 9)],
                              "portfolio_id string, as_of date, ticker string, weight double")
    capped = {r.ticker: r.weight for r in P.capped_weights(w).collect()}
    assert capped["t0"] == pytest.approx(0.121706, abs=1e-6)
    assert capped["t1"] == pytest.approx(0.109787, abs=1e-6)


def test_lot_allocation_largest_remainder(spark):
    rows = [(1, "a", 0.5, 120.0, 1, 1000.0), (1, "b", 0.3, 70.0, 1, 1000.0), (1, "c", 0.2, 30.0, 1, 1000.0),
            (2, "a", 1.0, 10.0, 1, None), (3, "a", 1.0, 600.0, 1, 500.0)]
    df = spark.createDataFrame(rows, "account_id long, ticker string, weight double, price double, lot int, capital double")
    got = {(r.account_id, r.ticker): r for r in P.lot_allocation(df).collect()}
    assert [got[(1, t)].shares for t in "abc"] == [4, 4, 7]
    assert got[(1, "a")].cash_left == pytest.approx(30.0)
    assert got[(2, "a")].feasible is False and got[(2, "a")].shares == 0
    infeasible = {r.account_id: r for r in P.lot_allocation(df, min_lots=1).collect() if r.account_id == 3}
    assert infeasible[3].feasible is False and infeasible[3].shares == 0


def test_price_basis_whole_portfolio(spark):
    rows = [("p", "a", 1.0, None, 1.1), ("p", "b", 2.0, 2.1, 2.2)]
    df = spark.createDataFrame(rows, "portfolio_id string, ticker string, last double, offer double, market_price double")
    got = {r.ticker: r for r in P.price_basis(df).collect()}
    assert {r.basis for r in got.values()} == {"last"} and got["b"].price == 2.0 and got["a"].closed


def test_hedge_blend_replaces_sleeve_holding(spark):
    rows = [("p", day(0), "GKQQ", 0.4), ("p", day(0), "X", 0.6)]
    df = spark.createDataFrame(rows, "portfolio_id string, as_of date, ticker string, weight double")
    got = {r.ticker: r.weight for r in P.hedge_blend(df).collect()}
    assert got == pytest.approx({"X": 0.3, "GKQQ": 0.3, "GWJF": 0.2})


def test_book_mid_and_empty_side(spark):
    lvl = "array<struct<units:long,nano:int>>"
    rows = [("i", dt.datetime(2024, 1, 1), [(100, 50_000_000)], [(100, 150_000_000)], True, True, True),
            ("j", dt.datetime(2024, 1, 1), [], [(1, 0)], True, False, True)]
    df = spark.createDataFrame(rows, f"instrument_id string, taken_at timestamp, bids {lvl}, asks {lvl}, "
                                     "limit_ok boolean, market_ok boolean, api_ok boolean")
    got = {r.instrument_id: r for r in P.book_mid_price(df).collect()}
    assert got["i"].mid == pytest.approx(100.1) and got["i"].ok
    assert got["j"].mid is None and not got["j"].ok


def test_russian_dates_and_money(spark):
    rows = [("T", 0, "5 мая 2021 6 Мая 2021 7 июня", "1 234,50 ₽"), ("T", 1, "31 февраля 2021 1 мая 2 мая", "0,9"),
            ("T", 2, "нет дат", "$0.35"), ("T", 3, "1 мая", "3 £")]
    df = spark.createDataFrame(rows, "ticker string, pos int, dates_text string, amount_text string")
    got = {r.pos: r for r in parse_money(parse_local_dates(df, default_year=2024)).collect()}
    assert (got[0].record_date, got[0].ex_date, got[0].registry_date) == (dt.date(2021, 5, 5), dt.date(2021, 5, 6),
                                                                         dt.date(2024, 6, 7))
    assert got[0].ok and not got[1].ok and got[1].record_date is None and not got[2].ok and not got[3].ok
    assert (got[0].currency, got[0].amount) == ("RUB", 1234.5)
    assert (got[1].currency, got[1].amount) == ("RUB", 0.9)
    assert (got[2].currency, got[2].amount) == ("USD", 0.35)
    assert got[3].currency == "RUB" and got[3].amount == 3.0


def test_effective_rebalances_skip_rule(spark):
    sets = ["ABC", "AB", "AC", "AD"]
    rows = [("c", day(i), t, 1.0 / len(s)) for i, s in enumerate(sets) for t in s]
    df = spark.createDataFrame(rows, "config_id string, trade_date date, ticker string, weight double")
    got = sorted({r.rebalance_date for r in BT.effective_rebalances(df).collect()})
    assert got == [day(0), day(3)]


def test_nav_and_metrics(spark):
    panel = [("c", day(0), day(1), "x", 0.5, 1.1), ("c", day(0), day(1), "y", 0.5, 1.0),
             ("c", day(0), day(2), "x", 0.5, 0.9), ("c", day(0), day(2), "y", 0.5, 1.1),
             ("c", day(2), day(3), "z", 1.0, 1.1)]
    df = spark.createDataFrame(panel, "config_id string, rebalance_date date, trade_date date, ticker string, "
                                      "weight double, gain double")
    cfg = spark.createDataFrame([("c", 100.0)], "config_id string, capital double")
    nav = BT.portfolio_nav(df, cfg)
    got = [r.nav for r in sorted(nav.collect(), key=lambda r: r.trade_date)]
    assert got == pytest.approx([105.0, 104.5, 114.95])
    m = BT.performance_metrics(nav, cfg).collect()[0]
    assert m.dd == pytest.approx(-0.004762, abs=1e-6)
    assert m.stdev == pytest.approx(1.175949, abs=1e-6)


def test_rebalance_calendar_rules(spark):
    dates = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    df = spark.createDataFrame([(2.0, d) for d in dates], "years double, trade_date date")
    got = {}
    for r in BT.rebalance_calendar(df, ["W", "M"]).collect():
        got.setdefault(r.frequency, []).append(r.trade_date)
    assert sorted(got["M"]) == [dt.date(2024, 1, 31), dt.date(2024, 2, 2)]
    assert "W" not in got
    with pytest.raises(ValueError):
        BT.rebalance_calendar(df, ["D"])


def test_last_bar_before_is_strict(spark):
    bars = spark.createDataFrame([("T", day(0)), ("T", day(5)), ("T", day(9))], "ticker string, trade_date date")
    probes = spark.createDataFrame([("T", day(9), "c"), ("T", day(3), "c")], "ticker string, probe_date date, config_id string")
    got = {r.probe_date: r.last_bar for r in BT.last_bar_before(probes, bars).collect()}
    assert got == {day(9): day(5), day(3): day(0)}
