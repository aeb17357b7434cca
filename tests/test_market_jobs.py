"""Funding basis, liquidity bands, implied volatility, history repair, page and old bar
imports, and rejects, on small made-up tables with results worked out by hand."""

import io
import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.operators import asof, volatility
from marketfold.operators.depth import liquidity_bands
from marketfold.operators.funding import rates_in_force
from marketfold.plans import ingest, trades

T0 = datetime(2025, 11, 1)
TRADE = "symbol string, trade_id long, trade_time timestamp, price decimal(18,8)"


def test_volatility_is_found_again_from_its_value():
    rng = np.random.default_rng(3)
    n = 4000
    spot, call = rng.uniform(10, 1e5, n), rng.random(n) < 0.5
    strike, years, vol = spot * np.exp(rng.normal(0, 0.3, n)), rng.uniform(1e-3, 2, n), rng.uniform(0.01, 9.9, n)
    price = volatility.value(spot, strike, years, call, vol)
    got = volatility.solve(price, spot, strike, years, call)
    extra = price - np.maximum(np.where(call, spot - strike, strike - spot), 0)
    clear = extra > 1.001e-6 * spot
    back = volatility.value(spot[clear], strike[clear], years[clear], call[clear], got[clear])
    assert np.allclose(back, price[clear], rtol=1e-9) and np.isnan(got[extra < 0.999e-6 * spot]).all()


def test_volatility_is_missing_where_none_fits():
    assert np.isnan(volatility.solve([200, 5, 5, 5, 0], [100] * 5, [100, 100, 0, 50, 100], [1, 0, 1, 1, 1], [True] * 5)).all()


def test_latest_price_equals_a_search_of_all_trades(spark):
    rng = np.random.default_rng(5)
    rows = [("AB"[i % 2], i, T0 + timedelta(minutes=int(rng.integers(0, 900))), None if i % 7 == 0 else Decimal(i)) for i in range(120)]
    points = [(i, "ABC"[i % 3], T0 + timedelta(minutes=int(rng.integers(-100, 1200)))) for i in range(150)] + [(999, "A", None), (998, None, T0)]
    df = spark.createDataFrame(points, "n long, s string, at timestamp")
    got = {r.n: r.p for r in asof.with_latest_price(df, spark.createDataFrame(rows, TRADE), "s", "at", "p").collect()}
    for n, symbol, at in points:
        seen = [(t, i, p) for s, i, t, p in rows if s == symbol and p is not None and at is not None and t <= at]
        assert got[n] == (max(seen)[2] if seen else None)
    assert len(got) == len(points)


def test_bands_include_their_edge_and_skip_one_sided_books(spark):
    levels = [("A", T0, "bid", "99.9"), ("A", T0, "bid", "99.5"), ("A", T0, "bid", "99.49999999"), ("A", T0, "ask", "100.1"),
              ("A", T0, "ask", "100.1"), ("A", T0, "ask", None), ("B", T0, "bid", "5")]
    df = spark.createDataFrame([(s, t, side, p and Decimal(p), Decimal(2)) for s, t, side, p in levels],
                               "symbol string, snapshot_time timestamp, side string, price decimal(18,8), qty decimal(26,8)")
    got = {(r.side, r.band_bps): (r.levels, r.qty, round(r.notional, 6)) for r in liquidity_bands(df).collect()}
    assert got == {("bid", 10): (1, 2, 199.8), ("bid", 50): (2, 4, 398.8), ("bid", 100): (3, 6, 597.8),
                   **{("ask", b): (2, 4, 400.4) for b in (10, 50, 100)}}


def test_rate_in_force_is_older_than_the_end_of_the_hour(spark):
    def hour(h):
        return T0 + timedelta(hours=h)
    bars = spark.createDataFrame([("XUSDT", hour(0)), ("XUSDT", hour(1)), ("XUSDT", hour(9)), ("XUSD", hour(1))], "symbol string, open_time timestamp")
    rates = [("venue_a", "XUSD_PERP", hour(1), 0.1, 1), ("venue_a", "XUSD_PERP", hour(1), 0.2, 2), ("venue_a", "XUSD_PERP", hour(3), None, 3),
             ("venue_b", "X", hour(0), 0.5, 4), ("venue_b", "x", hour(1), 0.6, 5), (None, "X", hour(1), 0.7, 6)]
    rates = spark.createDataFrame([(*r[:4], T0, r[4], 0) for r in rates],
                                  "venue string, symbol string, funding_time timestamp, funding_rate double, fetched_at timestamp, response_id long, pos int")
    got = {(r.symbol, r.open_time): (r.venue_a_rate, r.venue_b_rate) for r in rates_in_force(bars, rates).collect()}
    assert got == {("XUSDT", hour(0)): (None, 0.5), ("XUSDT", hour(1)): (0.1, 0.5), ("XUSDT", hour(9)): (0.1, 0.5), ("XUSD", hour(1)): (None, None)}


@pytest.fixture()
def landed(spark, scratch):
    """Stored trade 1; pages with trades 1, 2 and one without an ID; archive lines for 2 and 3."""
    def item(i, price):
        return {"id": i, "price": price, "qty": "1", "quoteQty": "1", "time": 1761955200123, "isBuyerMaker": True, "isBestMatch": True}
    stored = spark.createDataFrame([("A", 1, T0, Decimal(10), T0, "b", 0)], f"{TRADE}, fetched_at timestamp, batch string, pos long")
    for name, kind in (("qty", "decimal(26,8)"), ("quote_qty", "decimal(26,8)"), ("is_buyer_maker", "boolean"), ("is_best_match", "boolean")):
        stored = stored.withColumn(name, F.lit(None).cast(kind))
    pages = [(1, "A", T0, json.dumps([item(1, "20"), item(2, "x"), item("?", "1")])), (2, "A", T0, '{"code":1,"msg":"no"}'),
             (3, "A", T0 + timedelta(1), json.dumps([item(2, "21")])), (4, "A", T0, "[]"), (5, "A", T0, None)]
    lines = [(i, "a-trades-2025-11-01.csv", i, f"{t},30,1,1,{ms},true,true") for i, t, ms in ((7, 2, 1761955200000), (8, 3, 1761955200000), (9, 4, "?"), (10, "", 1761955200000))]
    stored.write.parquet(f"{scratch}/spot_trades.parquet")
    spark.createDataFrame(pages, "response_id long, symbol string, fetched_at timestamp, payload string").write.parquet(f"{scratch}/trade_responses.parquet")
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/archive_lines.parquet")
    return scratch


def test_repair_adds_each_missing_trade_once(spark, landed):
    for _ in range(2):
        got = trades.trade_history_repair(spark, landed, target=f"{landed}/added").collect()
        assert sorted((r.trade_id, r.source, r.price) for r in got) == [(1, "stored", 10), (2, "page", None), (3, "archive", 30)]


def test_pages_load_the_first_copy_and_report_items_without_id(spark, landed):
    got = ingest.spot_trade_download(spark, landed, target=f"{landed}/pages", report=f"{landed}/report").collect()
    assert sorted((r.trade_id, r.price, r.trade_time.microsecond) for r in got) == [(1, 20, 123000), (2, None, 123000)]
    assert [(r.response_id, r.position) for r in spark.read.parquet(f"{landed}/report").collect()] == [(1, 3)]
