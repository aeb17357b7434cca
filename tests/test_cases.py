"""Hand-derived cases for the rules that decide results at the edges."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.functions.parse import to_flag
from marketfold.functions.times import epoch_any_unit, local_date
from marketfold.operators import asof, audit, bars, reconcile
from marketfold.operators.aggtrades import build_agg_trades
from marketfold.operators.dedup import prefer_millis
from marketfold.operators.indicators import with_rsi
from marketfold.sinks import store

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def utc(v):
    return v.astimezone(UTC).replace(tzinfo=None) if v is not None and v.tzinfo else v


def test_rsi_period_three(spark):
    closes = [10, 11, 13, 12, 12, 15]
    df = spark.createDataFrame(
        [("X", ts(2025, 1, 1, i), Decimal(c)) for i, c in enumerate(closes)],
        "symbol string, open_time timestamp, close decimal(18,8)")
    got = [r["rsi_3x"] for r in with_rsi(df, [3], "x", "1h").orderBy("open_time").collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == pytest.approx(72.727273, abs=1e-6)
    assert got[4] == pytest.approx(72.727273, abs=1e-6)
    assert got[5] == pytest.approx(90.4, abs=1e-9)


def test_rsi_rising_is_100_and_flat_is_null(spark):
    rows = [("UP", ts(2025, 1, 1, i), Decimal(10 + i)) for i in range(6)]
    rows += [("FLAT", ts(2025, 1, 1, i), Decimal(10)) for i in range(6)]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, close decimal(18,8)")
    out = {(r["symbol"], r["open_time"]): r["rsi_3x"] for r in with_rsi(df, [3], "x", "1h").collect()}
    assert out[("UP", dt.datetime(2025, 1, 1, 5))] == 100.0
    assert out[("FLAT", dt.datetime(2025, 1, 1, 5))] is None


@pytest.mark.parametrize("block_bars", [8192, 5, 1])
def test_rsi_with_null_closes_matches_pandas(spark, block_bars, monkeypatch):
    import marketfold.operators.indicators as ind
    monkeypatch.setattr(ind, "BLOCK_BARS", block_bars)
    rng = np.random.default_rng(7)
    closes = list(np.round(100 + rng.normal(0, 1, 60).cumsum(), 4))
    for i in (3, 4, 20, 21, 22, 40):
        closes[i] = None
    df = spark.createDataFrame(
        [("S", ts(2025, 1, 1) + dt.timedelta(hours=i), None if c is None else Decimal(str(c)))
         for i, c in enumerate(closes)],
        "symbol string, open_time timestamp, close decimal(18,8)")
    got = [r["rsi_5x"] for r in with_rsi(df, [5], "x", "1h").orderBy("open_time").collect()]
    s = pd.Series([np.nan if c is None else float(c) for c in closes])
    d = s.diff()
    g = d.clip(lower=0).ewm(alpha=1 / 5, min_periods=5, adjust=False).mean()
    lo = (-d.clip(upper=0)).ewm(alpha=1 / 5, min_periods=5, adjust=False).mean()
    exp = 100 - 100 / (1 + g / lo)
    for a, b in zip(got, exp):
        if np.isnan(b):
            assert a is None
        else:
            assert a == pytest.approx(b, abs=1e-9)


def _trades(spark, rows):
    return spark.createDataFrame(
        [(s, i, t, Decimal("1"), Decimal("1")) for s, i, t in rows],
        "symbol string, trade_id bigint, trade_time timestamp, price decimal(18,8), qty decimal(26,8)")


TRADES_1_TO_4 = [("A", 1, ts(2025, 1, 1, 0, 0, 1)), ("A", 2, ts(2025, 1, 1, 0, 0, 3)),
                 ("A", 3, ts(2025, 1, 1, 0, 0, 3)), ("A", 4, ts(2025, 1, 1, 0, 0, 9))]


@pytest.mark.parametrize("bucket", [3600, 2])
def test_forward_asof(spark, bucket):
    t = _trades(spark, TRADES_1_TO_4)
    p = spark.createDataFrame([(1, "A", ts(2025, 1, 1, 0, 0, 2)), (2, "A", ts(2025, 1, 1, 0, 0, 3)),
                               (3, "A", ts(2025, 1, 1, 0, 0, 10)), (4, "A", ts(2024, 1, 1)),
                               (5, "B", ts(2025, 1, 1))],
                              "probe_id bigint, symbol string, target_time timestamp")
    got = {r["probe_id"]: r["trade_id"] for r in asof.forward_asof(t, p, bucket).collect()}
    assert got == {1: 2, 2: 2, 3: None, 4: 1, 5: None}


@pytest.mark.parametrize("bucket", [3600, 2])
def test_nearest_and_around(spark, bucket):
    t = _trades(spark, TRADES_1_TO_4)
    p = spark.createDataFrame([(1, "A", ts(2025, 1, 1, 0, 0, 2)), (2, "A", ts(2025, 1, 1, 0, 0, 4)),
                               (3, "A", ts(2025, 1, 1, 0, 0, 10))],
                              "probe_id bigint, symbol string, target_time timestamp")
    near = {r["probe_id"]: (r["trade_id"], r["diff_ms"]) for r in asof.nearest(t, p, bucket).collect()}
    assert near[1] == (1, -1000)
    assert near[3] == (None, None)
    rows = asof.around(t, p.filter("probe_id = 2"), before=1, after=1, bucket_seconds=bucket).collect()
    assert sorted((r["trade_id"], r["offset_s"]) for r in rows) == [
        (1, Decimal("-3.00")), (2, Decimal("-1.00")), (3, Decimal("-1.00"))]


def test_prefer_millis(spark):
    rows = [("A", 1, "2025-01-01 14:30:25", 0), ("A", 1, "2025-01-01 14:30:25.123", 1),
            ("A", 1, "2025-01-01 14:30:25.456", 2), ("B", 1, "2025-01-01 14:30:25", 0),
            ("B", 1, "2025-01-01 14:30:25.123456", 1)]
    df = spark.createDataFrame(rows, "symbol string, trade_id bigint, time_text string, pos bigint").withColumn(
        "fetched_at", F.lit(ts(2025, 1, 2))).withColumn("batch", F.lit("b"))
    got = {r["symbol"]: r["time_text"] for r in prefer_millis(df, ["symbol", "trade_id"], "time_text").collect()}
    assert got == {"A": "2025-01-01 14:30:25.123", "B": "2025-01-01 14:30:25"}


def test_flags(spark):
    df = spark.createDataFrame([(" true ",), ("F",), ("1",), ("yes",), (None,)], "f string")
    assert [r[0] for r in df.select(to_flag("f")).collect()] == [True, False, True, None, None]


def test_epoch_units(spark):
    df = spark.createDataFrame([(1762214400080490.0,), (1762214400080.0,), (1762214400.5,), (-1.0,), (1e16,)], "n double")
    got = [utc(r[0]) for r in df.select(epoch_any_unit("n")).collect()]
    assert got[0] == got[1] == dt.datetime(2025, 11, 4, 0, 0, 0, 80000)
    assert got[2] == dt.datetime(2025, 11, 4, 0, 0, 0, 500000)
    assert got[3] is None and got[4] is None


def test_local_day_boundary(spark):
    df = spark.createDataFrame([(ts(2025, 11, 3, 15, 59, 59, 999000),), (ts(2025, 11, 3, 16),)], "t timestamp")
    assert [r[0] for r in df.select(local_date("t")).collect()] == [dt.date(2025, 11, 3), dt.date(2025, 11, 4)]


def test_coverage_slack(spark):
    start, end = "2025-11-03 00:00:00", "2025-11-03 01:00:00"
    t = _trades(spark, [("A", 1, ts(2025, 11, 3, 0, 0, 1)), ("A", 2, ts(2025, 11, 3, 0, 59, 59)),
                        ("B", 1, ts(2025, 11, 3, 0, 0, 1, 1000)), ("B", 2, ts(2025, 11, 3, 0, 59, 58, 999000))])
    got = {r["symbol"]: (r["missing_head"], r["missing_tail"]) for r in audit.coverage_check(t, start, end).collect()}
    assert got == {"A": (False, False), "B": (True, True)}


def test_day_completeness(spark):
    # Local midnight of 2025-11-04 is 2025-11-03 16:00 UTC.
    t = _trades(spark, [("A", 1, ts(2025, 11, 3, 16, 0, 0, 900000)), ("A", 2, ts(2025, 11, 4, 15, 59, 59)),
                        ("B", 1, ts(2025, 11, 3, 16, 0, 0)), ("B", 2, ts(2025, 11, 4, 15, 59, 58, 999000))])
    t = t.withColumn("date", local_date("trade_time"))
    got = {r["symbol"]: r["complete"] for r in audit.day_completeness(t).collect()}
    assert got == {"A": True, "B": False}


@pytest.mark.parametrize("width", [1 << 20, 2, 1])
def test_id_gaps_across_buckets(spark, width):
    t = _trades(spark, [("A", 1, ts(2025, 1, 1)), ("A", 1001, ts(2025, 1, 1)), ("A", 2002, ts(2025, 1, 1)),
                        ("A", 2003, ts(2025, 1, 1))])
    rows = audit.id_gaps(t, 1000, width).collect()
    assert [(r.prev_id, r.trade_id, r.gap, r.largest_gap) for r in rows] == [(1001, 2002, 1001, 1001)]


@pytest.mark.parametrize("width", [1 << 20, 3, 1])
def test_agg_trade_runs_match_brute_force(spark, width):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        rows.append(("S", int(i), ts(2025, 1, 1, 0, 0, int(i // 7)), Decimal(int(rng.integers(0, 2))),
                     Decimal("1.5"), None if i % 13 == 0 else bool(rng.integers(0, 2))))
    df = spark.createDataFrame(rows, "symbol string, trade_id bigint, trade_time timestamp, price decimal(18,8), "
                                     "qty decimal(26,8), is_buyer_maker boolean")
    got = [(r.run_no, r.first_trade_id, r.last_trade_id, r.trades)
           for r in build_agg_trades(df, width).orderBy("run_no").collect()]
    exp, run, start = [], 0, None
    for i, r in enumerate(rows):
        key = (r[2], r[3], r[5])
        if i == 0 or key != prev:
            if start is not None:
                exp.append((run, start, rows[i - 1][1], rows[i - 1][1] - start + 1))
            run += 1
            start = r[1]
        prev = key
    exp.append((run, start, rows[-1][1], rows[-1][1] - start + 1))
    assert got == exp


def test_reconciliation_summary(spark):
    cols = "symbol string, day date, trade_id bigint, price decimal(18,8), qty decimal(26,8), " \
           "quote_qty decimal(26,8), trade_time timestamp, is_buyer_maker boolean, is_best_match boolean"
    d, t0 = dt.date(2025, 11, 4), ts(2025, 11, 4)
    left = spark.createDataFrame([("A", d, i, Decimal(1), Decimal(1), Decimal(1), t0, True, None) for i in (1, 2, 3)], cols)
    right = spark.createDataFrame([("A", d, i, Decimal(2 if i == 3 else 1), Decimal(1), Decimal(1), t0, True, None)
                                   for i in (2, 3, 4)], cols)
    m = reconcile.matched(left, right)
    s = reconcile.summary(m).first()
    assert (s.left_count, s.right_count, s.count_match, s.id_match, s.data_match, s.overall_match) == (
        3, 3, True, False, False, False)
    sides = sorted((r.side, r.trade_id) for r in reconcile.one_sided(m).collect())
    assert sides == [("only_api", 4), ("only_archive", 1)]
    assert [(r.trade_id, r.differs) for r in reconcile.differing(m).collect()] == [(3, "price")]


def test_closed_by_daily_cutoff(spark):
    b = spark.createDataFrame([("X", ts(2025, 4, 13), "1d"), ("X", ts(2025, 4, 14), "1d")],
                              "symbol string, open_time timestamp, interval string")
    # 2025-04-15 07:59 and 08:00 local are 2025-04-14 23:59 and 2025-04-15 00:00 UTC.
    before = [r.open_time for r in bars.closed_by(b, "2025-04-14 23:59:00").collect()]
    at = [r.open_time for r in bars.closed_by(b, "2025-04-15 00:00:00").collect()]
    assert before == [dt.datetime(2025, 4, 13)] and len(at) == 2


def test_upsert_rules(spark, scratch):
    cols = "symbol string, open_time timestamp, close decimal(18,8), date date"
    old = spark.createDataFrame([("X", ts(2025, 1, 1), Decimal(10), dt.date(2025, 1, 1)),
                                 ("Y", ts(2025, 1, 1), Decimal(5), dt.date(2025, 1, 1)),
                                 ("X", ts(2025, 1, 2), Decimal(7), dt.date(2025, 1, 2))], cols)
    new = spark.createDataFrame([("X", ts(2025, 1, 1), Decimal(11), dt.date(2025, 1, 1))], cols)
    for first_wins, expect in ((False, 11), (True, 10)):
        path = f"{scratch}/bars-{first_wins}"
        store.upsert_by_day(spark, old, path, ["symbol", "open_time"], first_wins=True)
        store.upsert_by_day(spark, new, path, ["symbol", "open_time"], first_wins=first_wins)
        store.upsert_by_day(spark, new, path, ["symbol", "open_time"], first_wins=first_wins)
        got = {(r.symbol, r.open_time.day): r.close for r in spark.read.parquet(path).collect()}
        assert got == {("X", 1): Decimal(expect), ("Y", 1): Decimal(5), ("X", 2): Decimal(7)}


def test_local_day_from_as_of(spark):
    import os
    from marketfold.plans import trades as jobs
    from tests.conftest import data_dir
    d = data_dir("sf0.01")
    # 2025-11-05 00:30 UTC is 08:30 local on 11-05, so "yesterday" is 11-04.
    a = jobs.local_day_trades(spark, d, as_of="2025-11-05 00:30:00")
    b = jobs.local_day_trades(spark, d, day="2025-11-04")
    assert a.count() == b.count() > 0
    assert os.path.isdir(d)


def test_upsert_with_rule_per_series(spark, scratch):
    cols = "market string, interval string, symbol string, open_time timestamp, close decimal(18,8), date date"
    key = ["market", "interval", "symbol", "open_time"]
    rule = (F.col("market") == "spot") & (F.col("interval") == "1m")
    d = dt.date(2025, 1, 1)
    old = spark.createDataFrame([("spot", "1m", "X", ts(2025, 1, 1), Decimal(10), d),
                                 ("spot", "1h", "X", ts(2025, 1, 1), Decimal(10), d)], cols)
    new = spark.createDataFrame([("spot", "1m", "X", ts(2025, 1, 1), Decimal(11), d),
                                 ("spot", "1h", "X", ts(2025, 1, 1), Decimal(11), d)], cols)
    path = f"{scratch}/bars"
    store.upsert_by_day(spark, old, path, key, first_wins=rule, partition_by=["market", "interval", "date"])
    store.upsert_by_day(spark, new, path, key, first_wins=rule, partition_by=["market", "interval", "date"])
    got = {r.interval: r.close for r in spark.read.parquet(path).collect()}
    assert got == {"1m": Decimal(10), "1h": Decimal(11)}


def test_vwap_bars_edges(spark):
    from marketfold.operators.bars import vwap_bars
    rows = [
        ("X", 1, ts(2025, 1, 1, 0, 0, 1), Decimal("10"), Decimal("1"), Decimal("10")),
        ("X", 2, ts(2025, 1, 1, 0, 0, 59), Decimal("20"), Decimal("3"), Decimal("60")),
        ("X", 3, ts(2025, 1, 1, 0, 0, 30), None, Decimal("100"), Decimal("100")),   # null price: ignored
        ("X", 4, ts(2025, 1, 1, 0, 1, 0), Decimal("5"), Decimal("0"), Decimal("0")),  # zero volume bar
    ]
    df = spark.createDataFrame(rows, "symbol string, trade_id bigint, trade_time timestamp, price decimal(18,8), "
                                     "qty decimal(26,8), quote_qty decimal(26,8)")
    got = {(r["open_time"].replace(tzinfo=None) if r["open_time"].tzinfo else r["open_time"]): r
           for r in vwap_bars(df, ["1m"]).collect()}
    first = got[utc(ts(2025, 1, 1, 0, 0))]
    assert first["vwap"] == pytest.approx(17.5)
    assert first["trade_count"] == 2 and first["volume"] == Decimal("4")
    assert got[utc(ts(2025, 1, 1, 0, 1))]["vwap"] is None


def test_book_imbalance_edges(spark):
    from marketfold.operators.depth import book_imbalance
    t1, t2 = ts(2025, 1, 1, 0), ts(2025, 1, 1, 1)
    rows = [
        ("X", t1, "bid", 1, Decimal("100"), Decimal("1"), 7),
        ("X", t1, "bid", 2, Decimal("99"), Decimal("2"), 7),
        ("X", t1, "ask", 1, Decimal("101"), Decimal("3"), 7),
        ("X", t1, "ask", 11, Decimal("120"), Decimal("50"), 7),   # beyond the depth: left out
        ("X", t2, "bid", 1, Decimal("100"), Decimal("2"), 8),     # no asks at all
        ("X", t2, "bid", 2, Decimal("99"), None, 8),              # unreadable quantity
    ]
    df = spark.createDataFrame(rows, "symbol string, snapshot_time timestamp, side string, level int, "
                                     "price decimal(18,8), qty decimal(26,8), last_update_id bigint")
    got = {r["last_update_id"]: r for r in book_imbalance(df, 10).collect()}
    a = got[7]
    assert (a["best_bid"], a["best_ask"], a["spread"], a["mid_price"]) == (
        Decimal("100"), Decimal("101"), Decimal("1"), Decimal("100.5"))
    assert (a["bid_qty"], a["ask_qty"], a["imbalance"]) == (Decimal("3"), Decimal("3"), 0.0)
    b = got[8]
    assert b["best_ask"] is None and b["spread"] is None and b["mid_price"] is None
    assert (b["bid_qty"], b["ask_qty"], b["imbalance"]) == (Decimal("2"), Decimal("0"), 1.0)


def test_daily_funding_summary_edges(spark):
    from marketfold.operators.funding import daily_funding_summary
    rows = [
        ("v", "X", ts(2025, 1, 1, 0), 0.0001),
        ("v", "X", ts(2025, 1, 1, 8), None),       # blank rate: counted as an entry only
        ("v", "X", ts(2025, 1, 1, 15, 59), 0.0003),
        ("v", "X", ts(2025, 1, 1, 15, 59), 0.0002),  # same time: the higher rate is the latest
        ("v", "X", ts(2025, 1, 1, 16), -0.0001),    # 00:00 local: the next day
    ]
    df = spark.createDataFrame(rows, "venue string, symbol string, funding_time timestamp, funding_rate double")
    got = {r["date"]: r for r in daily_funding_summary(df).collect()}
    d1 = got[dt.date(2025, 1, 1)]
    assert (d1["entries"], d1["rates"]) == (4, 3)
    assert d1["mean_rate"] == pytest.approx(0.0002)
    assert (d1["min_rate"], d1["max_rate"], d1["last_rate"]) == (0.0001, 0.0003, 0.0003)
    assert d1["total_rate"] == pytest.approx(0.0006)
    d2 = got[dt.date(2025, 1, 2)]
    assert (d2["entries"], d2["rates"], d2["last_rate"]) == (1, 1, -0.0001)


@pytest.mark.parametrize("bucket", [7, 3600])
def test_asof_lookups_match_brute_force(spark, bucket):
    import random
    rng = random.Random(11)
    base = ts(2025, 1, 1)
    trades_, tid = [], {"A": 100, "B": 5}
    for sym in ("A", "B"):
        sec = 0
        for _ in range(150):
            sec += rng.choice([0, 0, 1, 2, 5, 40])   # many shared seconds, some long gaps
            tid[sym] += rng.choice([1, 1, 3])
            trades_.append((sym, tid[sym], base + dt.timedelta(seconds=sec), Decimal("1"), Decimal("1")))
    probes_ = [(i, rng.choice(["A", "B", "C"]), base + dt.timedelta(seconds=rng.randint(-20, 1500)))
               for i in range(80)]
    t = spark.createDataFrame(trades_, "symbol string, trade_id bigint, trade_time timestamp, "
                                       "price decimal(18,8), qty decimal(26,8)")
    p = spark.createDataFrame(probes_, "probe_id bigint, symbol string, target_time timestamp")

    def forward(sym, at):
        c = [(tt, i) for s, i, tt, _, _ in trades_ if s == sym and tt >= at]
        return min(c) if c else None

    def backward(sym, at):
        c = [(tt, -i) for s, i, tt, _, _ in trades_ if s == sym and tt <= at]
        return (max(c)[0], -max(c)[1]) if c else None

    got_f = {r["probe_id"]: r["trade_id"] for r in asof.forward_asof(t, p, bucket).collect()}
    got_n = {r["probe_id"]: r["trade_id"] for r in asof.nearest(t, p, bucket).collect()}
    for pid, sym, at in probes_:
        f = forward(sym, at)
        assert got_f[pid] == (f[1] if f else None), pid
        b = backward(sym, at)
        if f is None:
            want = None
        elif b is None:
            want = f[1]
        else:
            df_, db_ = abs(f[0] - at), abs(b[0] - at)
            want = b[1] if (db_ < df_ or (db_ == df_ and b[1] < f[1])) else f[1]
        assert got_n[pid] == want, pid
