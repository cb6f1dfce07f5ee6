"""Reference responses, listing coverage, split audit, index reviews and active share."""

import datetime as dt
import json

import pytest

from equilake.operators import listings as L
from equilake.sources.payloads import payload_rows

DAY = dt.date


def _landed(spark, kind, block, records, indent=None):
    body = json.dumps({block: records}, indent=indent)
    return spark.createDataFrame([(kind, "key", 0, body, dt.datetime(2024, 1, 1))], "kind string, request_key string, page int, body string, fetched_at timestamp")


def test_indented_bodies_with_nested_records_yield_nothing(spark):
    nested = [{"a": 1, "b": {"c": 2}}]
    for indent in (None, 2):
        assert payload_rows(_landed(spark, "x", "block", nested, indent), "x").count() == 0
        assert payload_rows(_landed(spark, "x", "block", [{"a": "{[", "b": 2}], indent), "x").count() == 1


def test_split_audit_statuses(spark):
    bars = spark.createDataFrame([(t, o, DAY(2024, 1, d)) for t, o in (("NEW", "OLD"), ("B", "B")) for d in (2, 5, 9)], "ticker string, original_ticker string, trade_date date")
    splits = [(DAY(2024, 1, 3), "OLD", 1.0, 2.0), (DAY(2024, 1, 3), "OLD", 1.0, 2.0), (DAY(2024, 1, 4), "OLD", 1.0, 5.0), (DAY(2024, 1, 9), "B", 10.0, 1.0), (DAY(2024, 2, 1), "B", 1.0, 3.0), (None, "B", 1.0, 3.0), (DAY(2024, 1, 2), "B", 0.0, 3.0)]
    published = L.published_splits(spark.createDataFrame(splits, "tradedate date, secid string, before double, after double"), bars)
    inferred = spark.createDataFrame([("NEW", DAY(2024, 1, 5), 10.0), ("B", DAY(2024, 1, 9), 0.2), ("B", DAY(2024, 1, 5), 4.0)], "ticker string, trade_date date, ratio double")
    got = {(r.ticker, r.trade_date): (r.inferred, r.published, r.status) for r in L.split_audit(inferred, published).collect()}
    assert got == {("NEW", DAY(2024, 1, 5)): (10.0, 10.0, "agree"), ("B", DAY(2024, 1, 9)): (0.2, 0.1, "differ"), ("B", DAY(2024, 1, 5)): (4.0, None, "unpublished"), ("B", DAY(2024, 2, 1)): (None, 3.0, "undetected")}


def test_a_rename_is_no_review_change(spark):
    names = spark.createDataFrame([("OLD", DAY(2020, 1, 1), "NEW"), ("NEW", DAY(2022, 1, 1), "NEW")], "original_ticker string, since date, ticker string")
    rows = [("I", DAY(2021, 1, 1), "OLD", 60.0), ("I", DAY(2021, 1, 1), "GONE", None), ("I", DAY(2023, 1, 1), "NEW", 55.0), ("I", DAY(2023, 1, 1), "COME", 45.0)]
    records = spark.createDataFrame([({"indexid": i, "tradedate": str(d), "secids": t, "weight": w and str(w)},) for i, d, t, w in rows], "fields map<string,string>")
    got = {(r.trade_date.year, r.ticker): tuple(r)[3:] for r in L.index_reviews(L.index_compositions(records, names)).collect()}
    assert got == {(2021, "NEW"): (60.0, None, "joined"), (2021, "GONE"): (None, None, "joined"), (2023, "NEW"): (55.0, 60.0, "kept"), (2023, "GONE"): (None, None, "left"), (2023, "COME"): (45.0, None, "joined")}
