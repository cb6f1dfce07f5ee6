"""Payload and page parsing checked against plain-Python parsing of the same landed rows."""

import datetime as dt
import json
import re

import duckdb
import pytest

from equilake.plans import feeds as FD


def _day(text):
    return dt.date.fromisoformat(text.split("T")[0]) if text else None


def _latest_pages(root, kind):
    rows = duckdb.sql(
        f"select request_key, page, body, fetched_at from '{root}/payloads.parquet' where kind = '{kind}'"
    ).fetchall()
    best = {}
    for key, page, body, fetched in rows:
        k = (key, page)
        if k not in best or (fetched, body) > best[k][0]:
            best[k] = ((fetched, body), body)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_dividends_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = set()
    for (_, _), body in _latest_pages(root, "feed_a").items():
        doc = json.loads(body)
        if "displayOptions" in doc:
            continue
        entries = ([doc] if doc.get("exDividendDate") else []) + list(doc.get("previousDividends") or [])
        start = 0 if doc.get("exDividendDate") else 1
        for i, e in enumerate(entries):
            want.add((doc.get("isinCode"), doc.get("securCode"), start + i, _day(e.get("exDividendDate")), e.get("size")))
    got = {(r.isin, r.ticker, r.pos, r.last_buy_date, r.amount) for r in FD.nested_dividends(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broker_dividends_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = set()
    for (key, _), body in _latest_pages(root, "feed_b").items():
        for i, e in enumerate(json.loads(body).get("dividends") or []):
            want.add((key, i, e["dividend_net"]["units"], e["dividend_net"]["nano"], e["close_price"]["units"]))
    got = {(r.instrument_id, r.pos, r.amount_units, r.amount_nano, r.close_units)
           for r in FD.broker_dividends(spark, root).collect()}
    assert got == want


def test_index_history_from_highest_page(spark, sf001):
    want = {}
    for (key, page), body in sorted(_latest_pages(sf001, "index").items()):
        for rec in json.loads(body)["history"]:
            if rec["SECID"] == "ZXMAIN":
                want[dt.date.fromisoformat(rec["TRADEDATE"])] = rec["CLOSE"]
    got = {r.trade_date: r.close for r in FD.index_history(spark, sf001).collect()}
    assert got == want


def test_html_rows_match_python(spark, sf001):
    cls = "table pd-4-rem table-hover text-secondary text-center"
    want = set()
    for ticker, html in duckdb.sql(f"select ticker, html from '{sf001}/feed_c_pages.parquet'").fetchall():
        m = re.search(r'<table class="' + re.escape(cls) + r'">(.*?)</table>', html, re.S)
        if not m:
            continue
        trs = re.findall(r"<tr>(.*?)</tr>", m.group(1), re.S)[1:]
        for i, tr in enumerate(trs):
            cells = re.findall(r"<td>(.*?)</td>", tr, re.S)
            if len(cells) >= 3:
                want.add((ticker, i, cells[0].split(" ", 1)[1], cells[1], cells[2]))
    got = {(r.ticker, r.pos, r.name, r.dates_text, r.amount_text) for r in FD.html_dividends(spark, sf001).collect()}
    assert got == want and got


def test_payload_rows_ignore_cursor_and_non_block_kinds(spark, sf001):
    rows = FD.PL.payload_rows(FD._payloads(spark, sf001), "index").select("block").distinct().collect()
    assert [r.block for r in rows] == ["history"]
    assert FD.PL.payload_rows(FD._payloads(spark, sf001), "feed_b").count() == 0
    assert FD.PL.payload_rows(FD._payloads(spark, sf001), "feed_a").count() == 0


def test_index_catalog_ordered(spark, sf001):
    rows = FD.index_catalog(spark, sf001).collect()
    assert [r.valid_from for r in rows] == sorted(r.valid_from for r in rows) and rows


def test_adjusted_history_keys_unique_and_fresh(spark, sf001):
    hist = FD.adjusted_history(spark, sf001)
    assert hist.groupBy("ticker", "trade_date").count().filter("count > 1").count() == 0
    assert FD.freshness_check(spark, sf001).count() == 0
