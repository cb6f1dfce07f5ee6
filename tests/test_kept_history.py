"""Jobs and parsers that must not lose rows, on small made-up inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from equilake.operators.backtest import benchmark_curve
from equilake.plans import jobs
from equilake.session import run_dir
from equilake.sources.payloads import payload_rows
from equilake.sources.versions import read_latest, read_newest_days, write_version
from tests.oracle import assert_same


def _last_week_alone(spark, root):
    """The tables of ``root`` with the bars of its last five trading days only, as a later run would find them landed."""
    landed = run_dir(spark, "landed")
    for name in ("payloads", "closure_days", "security_attrs", "feed_c_pages", "fx_rates", "instruments", "raw_bars"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "raw_bars":
            days = sorted(r[0] for r in table.select("trade_date").distinct().collect())
            table = table.filter(F.col("trade_date") >= days[-5])
        table.write.parquet(f"{landed}/{name}.parquet")
    return landed


def test_a_week_later_the_portfolio_still_comes_from_the_whole_store(spark, sf001):
    out = run_dir(spark, "kept")
    first = jobs.weekly_refresh(spark, sf001, out).collect()
    days = lambda: read_latest(spark, f"{out}/history/adjusted", "ticker string, trade_date date")
    before = set(days().collect())
    again = jobs.weekly_refresh(spark, _last_week_alone(spark, sf001), out).collect()
    assert len(before) > 1000 and set(days().collect()) == before
    assert sorted(again) == sorted(first) and len(first) > 1
    assert {r.slot for r in spark.read.option("header", True).csv(f"{out}/portfolio/weights").collect()} == {"current"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grown_history_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(jobs.grown_history(spark, root), root, jobs.GROWN_HISTORY_SQL)


def test_a_write_that_stops_halfway_loses_no_stored_day(spark):
    day, schema = lambda n: dt.date(2024, 1, n), "ticker string, trade_date date, close double"
    bars = lambda rows: spark.createDataFrame([("A", day(d), c) for d, c in rows], schema)
    path = run_dir(spark, "store")
    stored = lambda: sorted((r.trade_date.day, r.close) for r in read_newest_days(spark, path, schema).collect())
    assert stored() == []
    write_version(bars([(1, 1.0), (2, 2.0)]), path, ["trade_date"])
    failing = bars([(n, float(n)) for n in range(2, 9)]).withColumn("close", F.when(F.dayofmonth("trade_date") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.lit(-1.0)))
    with pytest.raises(Exception, match="stopped"):
        write_version(failing, path, ["trade_date"])
    assert stored() == [(1, 1.0), (2, 2.0)]
    # A run killed outright leaves files behind, but no mark that they are complete.
    bars([(1, -1.0)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).partitionBy("trade_date").parquet(f"{path}/version=7")
    assert stored() == [(1, 1.0), (2, 2.0)]
    write_version(bars([(2, 2.5), (3, 3.0)]), path, ["trade_date"])
    assert stored() == [(1, 1.0), (2, 2.5), (3, 3.0)]


def test_texts_that_look_nested_are_kept(spark):
    flat = json.dumps({"rows": [{"a": "[old] x", "b": 1}, {"a": '{"quoted\\"} [', "b": None}], "rows.cursor": [{"n": 2}]})
    nested = json.dumps({"rows": [{"a": {"b": 1}}]})
    lists = json.dumps({"rows": [{"a": "x", "b": [1]}]})
    rows = [("k", key, 0, body, dt.datetime(2024, 1, 1)) for key, body in (("flat", flat), ("nested", nested), ("lists", lists))]
    got = payload_rows(spark.createDataFrame(rows, "kind string, request_key string, page int, body string, fetched_at timestamp"), "k").collect()
    assert [(r.request_key, r.fields["a"]) for r in sorted(got, key=lambda r: r.pos)] == [("flat", "[old] x"), ("flat", '{"quoted\\"} [')]


def test_benchmark_starts_at_the_first_known_level(spark):
    day = lambda n: dt.date(2024, 1, n)
    nav = spark.createDataFrame([(1, day(n)) for n in range(1, 6)], "config_id int, trade_date date")
    levels = spark.createDataFrame([(day(3), 100.0), (day(4), 110.0), (day(5), 121.0)], "trade_date date, close double")
    got = [r.bench for r in benchmark_curve(nav, levels, 1000.0).orderBy("trade_date").collect()]
    assert got[:2] == [None, None] and [round(x, 6) for x in got[2:4]] == [1100.0, 1210.0] and got[4] is None
