"""RSI that goes on from stored averages equals a run over the whole series. The prices are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketfold.operators import running_rsi
from marketfold.operators.bars import resolve_bars
from marketfold.operators.indicators import with_rsi
from marketfold.operators.running_rsi import RUNNING, continue_rsi
from marketfold.sinks import store
from marketfold.sources import tables
from marketfold.sources.klines import landed_bars
from marketfold.streaming import rsi as streamed
from tests.conftest import data_dir

T0, H = dt.datetime(2025, 11, 1), dt.timedelta(hours=1)


def _near(found, expected):
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == (value if value is None else pytest.approx(value, abs=1e-8)), key


def test_new_bars_need_only_the_last_averages(spark, monkeypatch):
    monkeypatch.setattr(running_rsi, "SPAN_BARS", 10)
    rng, periods, schema = random.Random(3), (3, 7), "symbol string, open_time timestamp, close decimal(18,8)"
    rows = [(s, T0 + k * H, None if rng.random() < 0.15 else Decimal(rng.randint(90, 110)))
            for s in "ab" for k in range(60) if rng.random() < 0.9] + [("late", T0 + 45 * H, Decimal(5)), ("late", T0 + 46 * H, Decimal(6))]
    whole = with_rsi(spark.createDataFrame(rows, schema), periods, "", "1h").collect()
    expected = {(r.symbol, r.open_time, p): r[f"rsi_{p}"] for r in whole for p in periods}
    running, found = spark.createDataFrame([], RUNNING), {}
    for first, end in ((0, 17), (17, 18), (18, 40), (40, 60)):
        part = [r for r in rows if first * H <= r[1] - T0 < end * H]
        bars, ends = continue_rsi(spark.createDataFrame(part, schema), running, periods, "1h")
        found |= {(r.symbol, r.open_time, p): v for r in bars.collect() for p, v in r.rsi.items()}
        last = {}
        for r in [*running.collect(), *ends.collect()]:
            last[r.symbol, r.period] = max(r, last.get((r.symbol, r.period), r), key=lambda s: s.open_time)
        running = spark.createDataFrame(list(last.values()), RUNNING)
    _near(found, expected)


def test_streamed_values_do_not_depend_on_the_order_of_landing(spark, scratch, monkeypatch):
    monkeypatch.setattr(running_rsi, "SPAN_BARS", 24)
    responses = tables.kline_responses(spark, data_dir("sf0.01")).filter("market = 'spot' and interval in ('1h', '1d')")
    few = [r.symbol for r in responses.select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    responses = responses.filter(F.col("symbol").isin(few)).cache()
    third = F.pmod(F.xxhash64("response_id"), F.lit(3))
    write = streamed.rsi_batch_writer(spark, f"{scratch}/rsi")
    for epoch, part in enumerate((2, 0, 0, 1, 2)):  # out of order, and some of them twice
        write(responses.filter(third == part), epoch)
    write(responses.limit(0), 5)
    stored = spark.read.schema(streamed.BARS).parquet(f"{scratch}/rsi/bars").collect()
    found = {(r.interval, r.symbol, r.open_time, p): v for r in stored for p, v in r.rsi.items()}
    assert len(found) == sum(len(r.rsi) for r in stored)
    expected = {}
    for interval, periods in streamed.PERIODS.items():
        bars = resolve_bars(landed_bars(responses, "spot", [interval]), ["symbol", "open_time"]).select("symbol", "open_time", "close")
        expected |= {(interval, r.symbol, r.open_time, p): r[f"rsi_{p}"] for r in with_rsi(bars, periods, "", interval).collect() for p in periods}
    assert expected
    _near(found, expected)


def test_a_table_of_daily_bars_alone_is_merged(spark, scratch):
    for close in (1, 2):
        bars = spark.createDataFrame([("1d", "X", close), ("1d", f"only {close}", close)], "interval string, symbol string, close int")
        store.upsert_by_day(spark, bars, f"{scratch}/t", ["interval", "symbol"], first_wins=False, partition_by=["interval"])
    found = spark.read.schema(bars.schema).parquet(f"{scratch}/t").collect()
    assert sorted((r.interval, r.symbol, r.close) for r in found) == [("1d", "X", 2), ("1d", "only 1", 1), ("1d", "only 2", 2)]
