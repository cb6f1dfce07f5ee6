"""Restated prices, reference tables and index members."""

import datetime as dt
from equilake.plans import feeds, jobs

DAY = lambda n: dt.date(2024, 1, n)


def test_nothing_is_restated_without_later_bars(spark, sf001):
    rows = jobs.restated_history(spark, sf001, cutoff=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert len(rows) > 5 and all(r.changed == 0 for r in rows)


def test_reference_responses_are_loaded(spark, sf001):
    kinds = {r[0] for r in feeds.reference_table(spark, sf001).select("kind").distinct().collect()}
    assert {"listing", "changeover", "splits", "index_weights"} <= kinds


def test_index_members_hold_until_the_next_review(spark, sf001):
    members = feeds.members_as_of(spark, sf001)
    assert members.count() > 100
    assert members.filter("trade_date < valid_from or trade_date > valid_to").count() == 0
    assert members.groupBy("trade_date").agg({"valid_from": "min"}).join(members, "trade_date").filter("valid_from <> `min(valid_from)`").count() == 0
