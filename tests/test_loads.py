"""Loads keep what they can use and read only what they need. All rows are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketfold.plans import bars, ingest, trades
from marketfold.sinks import store
from marketfold.sources import funding, klines

T0 = dt.datetime(2025, 11, 1)
ODD_ITEMS = [5, None, "text", {}, [1], True]
RESPONSE = "response_id long, symbol string, endpoint string, market string, interval string, venue string, kind string, fetched_at timestamp, payload string"


def _response(spark, good, wrap=lambda items: items, **columns):
    """A response with odd items between copies of a good one."""
    items = [x for odd in ODD_ITEMS for x in (odd, good)]
    row = {"response_id": 1, "symbol": "X", "fetched_at": T0 + dt.timedelta(days=9), "payload": json.dumps(wrap(items))} | columns
    return spark.createDataFrame([tuple(row.get(c.split(" ")[0]) for c in RESPONSE.split(", "))], RESPONSE)


MS = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
TRADE = {"id": 7, "price": "1.5", "qty": "2", "quoteQty": "3", "time": MS, "isBuyerMaker": True, "isBestMatch": True}


@pytest.mark.parametrize(("decode", "good", "columns"), [
    (lambda r: klines.decode_option_bars(r).filter("volume = 1"), dict.fromkeys(klines.OPTION_BAR_KEYS, "1"), {}),
    (lambda r: klines.decode_positional_bars(r).filter("open = 2"), [MS, "2"], {}),
    (lambda r: funding.decode_venue_a(r).filter("symbol = 'S'"), {"symbol": "S"}, {"venue": "venue_a"}),
])
def test_good_items_load_beside_odd_ones(spark, decode, good, columns):
    found = decode(_response(spark, good, **columns)).collect()
    assert len(found) == (1 if columns.get("kind") else len(ODD_ITEMS))  # contracts are listed once
    assert columns.get("kind") or [r.pos for r in found] == list(range(1, 2 * len(ODD_ITEMS), 2))


def _bars(spark, day, symbols):
    at = T0 + dt.timedelta(days=day)
    return [(s, at, Decimal(day)) for s in symbols]


def test_a_reloaded_date_holds_only_its_new_bars(spark, scratch, monkeypatch):
    schema = "symbol string, open_time timestamp, close decimal(18,8)"
    load = lambda rows: monkeypatch.setattr(bars, "daily_bars", lambda *_: spark.createDataFrame(rows, schema).withColumn("date", F.to_date("open_time")))
    load(_bars(spark, 0, "AB") + _bars(spark, 1, "AB"))
    bars.daily_bar_update(spark, "", f"{scratch}/bars")
    load(_bars(spark, 1, "BC"))
    found = bars.daily_bar_update(spark, "", f"{scratch}/bars")
    assert sorted((r.date.day, r.symbol) for r in found.collect()) == [(1, "A"), (1, "B"), (2, "B"), (2, "C")]


KEYED = "symbol string, trade_id long, date date, note string"


def _day(day, symbols=20, trades=50, note="old"):
    return [(f"S{s}", s * 10**6 + day * trades + k, (T0 + dt.timedelta(days=day)).date(), note) for s in range(symbols) for k in range(trades)]


def test_appending_reads_only_partitions_that_can_hold_the_keys(spark, scratch):
    target, key = f"{scratch}/trades", ["symbol", "trade_id"]
    table = lambda rows: spark.createDataFrame(rows, KEYED).repartition(2)
    store.append_new_keys(spark, table([r for d in range(6) for r in _day(d)]), target, key, sort_by=key)
    odd = [(None, None, None, "odd"), ("S1", None, None, "odd"), (None, 4, dt.date(2025, 11, 2), "odd")]
    store.append_new_keys(spark, table(_day(6) + odd), target, key, sort_by=key)
    new = table(_day(6, note="again") + _day(7, note="new"))
    stored, ranges = spark.read.parquet(target), spark.read.parquet(f"{target}/{store.KEY_RANGES}")
    assert {r.date.day for r in store.stored_near(stored, ranges, new, key).select("date").distinct().collect()} == {7}
    added = store.append_new_keys(spark, new, target, key, sort_by=key)
    assert {r.note for r in added.collect()} == {"new"} and added.count() == 1000
    # odd keys are stored once as well, also when they come back in another partition
    again = odd[:2] + [(None, 4, dt.date(2025, 11, 5), "odd")] + [("S3", 3 * 10**6 + 5, dt.date(2025, 11, 9), "moved")]
    assert store.append_new_keys(spark, table(again), target, key, sort_by=key).count() == 0
    assert spark.read.parquet(target).filter("note = 'odd'").count() == 3


def test_tables_without_key_ranges_get_them(spark, scratch):
    target, key = f"{scratch}/trades", ["symbol", "trade_id"]
    spark.createDataFrame(_day(0), KEYED).write.partitionBy("date").parquet(target)
    assert store.append_new_keys(spark, spark.createDataFrame(_day(0) + _day(1), KEYED), target, key).count() == 1000
    assert store.append_new_keys(spark, spark.createDataFrame(_day(0) + _day(1), KEYED), target, key).count() == 0
