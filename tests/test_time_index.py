"""Lookups by time through the stored index, against a plain search over made-up trades."""

import datetime as dt
import random
from decimal import Decimal

from marketfold.operators import asof
from marketfold.plans import lookups, trades as trade_jobs
from marketfold.sinks import store
from marketfold.sinks.time_index import TIME_INDEX, open_index, trades_near
from tests.conftest import data_dir

T0 = dt.datetime(2025, 11, 1)
TRADE = "symbol string, trade_id long, trade_time timestamp, price decimal(18,8), qty decimal(26,8), date date"


def _trades(rng, first_id, hours, n):
    """Trades of quiet and busy hours, some of the same second, one of them without a time."""
    rows = []
    for k in range(n):
        at = None if k == 5 else T0 + dt.timedelta(hours=rng.choice(hours), seconds=rng.randint(0, 40) * 90)
        rows.append((rng.choice("aab"), first_id + k, at, Decimal(k), Decimal(1), (at or T0).date()))
    return rows


def _plain(rows, symbol, target, k):
    own = [r for r in rows if r[0] == symbol and r[2]]
    later = min(((r[2], r[1]) for r in own if r[2] >= target), default=(None, None))
    near = sorted((abs(r[2] - target), r[1]) for r in own) if later[1] else []
    return later[1], near[0][1] if near else None, [i for _, i in near[:k]]


def _check(spark, target, rows, probes):
    frame = spark.createDataFrame(probes, "probe_id long, symbol string, target_time timestamp")
    near, summary = trades_near(spark, target, frame)
    forward = {r.probe_id: r.trade_id for r in asof.forward_asof(near, frame, summary=summary).collect()}
    nearest = {r.probe_id: r.trade_id for r in asof.nearest(near, frame, summary=summary).collect()}
    near, summary = trades_near(spark, target, frame, 4)
    around = {}
    for r in asof.around(near, frame, 2, 1, summary=summary).collect():
        around.setdefault(r.probe_id, set()).add(r.trade_id)
    for i, symbol, at in probes:
        assert (forward[i], nearest[i], around.get(i, set())) == (*_plain(rows, symbol, at, 4)[:2], set(_plain(rows, symbol, at, 4)[2]))


def test_lookups_follow_loads_and_replaced_dates(spark, scratch):
    rng, target = random.Random(4), f"{scratch}/a table"
    probes = [(i, rng.choice("abc"), T0 + dt.timedelta(seconds=rng.randint(-9000, 90 * 3600))) for i in range(60)]
    rows = _trades(rng, 0, [0, 1, 9, 30], 150)
    store.write_by_day(spark.createDataFrame(rows, TRADE), target, sort_by=["symbol", "trade_id"])
    _check(spark, target, rows, probes)

    more = _trades(rng, 1000, [9, 50, 80], 100)  # also into stored dates
    store.append_new_keys(spark, spark.createDataFrame(more, TRADE), target, ["symbol", "trade_id"])
    _check(spark, target, rows + more, probes)

    day = dt.date(2025, 11, 2)
    new = [r for r in _trades(rng, 5000, [26, 40], 40) if r[5] == day]
    store.write_by_day(spark.createDataFrame(new, TRADE), target)
    _check(spark, target, [r for r in rows + more if r[5] != day] + new, probes)


def test_files_are_summarised_once_and_read_only_near_probes(spark, scratch):
    target = f"{scratch}/trades"
    rows = [("a", i, T0 + dt.timedelta(hours=i), Decimal(1), Decimal(1), (T0 + dt.timedelta(hours=i)).date()) for i in range(240)]
    store.write_by_day(spark.createDataFrame(rows, TRADE), target, sort_by=["symbol", "trade_id"])
    probe = spark.createDataFrame([(1, "a", T0 + dt.timedelta(hours=100, minutes=5))], "probe_id long, symbol string, target_time timestamp")
    near, summary = trades_near(spark, target, probe)
    assert {r.date for r in near.select("date").distinct().collect()} == {dt.date(2025, 11, 5)}
    assert asof.forward_asof(near, probe, summary=summary).first().trade_id == 101
    written = spark.read.parquet(f"{target}/{TIME_INDEX}").count()
    open_index(spark, target)
    assert spark.read.parquet(f"{target}/{TIME_INDEX}").count() == written == 240


def test_an_empty_history_finds_nothing(spark, scratch):
    rows = spark.createDataFrame([], TRADE)
    rows.write.parquet(f"{scratch}/none")
    probe = spark.createDataFrame([(1, "a", T0)], "probe_id long, symbol string, target_time timestamp")
    near, summary = trades_near(spark, f"{scratch}/none", probe, 3)
    assert asof.nearest(near, probe, summary=summary).first().trade_id is None
    assert asof.around(near, probe, summary=summary).count() == 0


def test_jobs_read_a_kept_history(spark, scratch):
    folder, history = data_dir("sf0.001"), f"{scratch}/history"
    trade_jobs.trade_history_resume(spark, folder, cutoff="2000-01-01 00:00:00", target=history)
    for job in (lookups.trade_id_at_time, lookups.nearest_trade, lookups.trades_around_time):
        kept, folded = job(spark, folder, history=history), job(spark, folder)
        assert sorted(map(str, kept.collect())) == sorted(map(str, folded.collect()))
