"""History checks, repair and evaluation against plain versions, on the small tables and made-up rows."""

import bisect
import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from marketfold.operators.backtest import positions
from marketfold.operators.repair import whole_rollup
from marketfold.plans import  trades
from marketfold.sources import tables

T0, M = dt.datetime(2025, 11, 1), dt.timedelta(minutes=1)


def _checked(aggregates, stored):
    by_symbol = collections.defaultdict(list)
    for t in stored:
        by_symbol[t.symbol].append(t)
    for a in aggregates:
        covered = [t for t in by_symbol[a.symbol] if a.first_trade_id is not None and a.last_trade_id is not None and a.first_trade_id <= t.trade_id <= a.last_trade_id]
        total = sum((t.qty for t in covered), Decimal(0))
        same = all((t.price, t.trade_time, t.is_buyer_maker) == (a.price, a.trade_time, a.is_buyer_maker) for t in covered)
        yield a.symbol, a.agg_id, len(covered), total, "missing" if not covered else "match" if same and total == a.qty else "differs"


def _found(df):
    return sorted(((r.symbol, r.agg_id, r.stored_trades, r.stored_qty, r.status) for r in df.collect()), key=str)


def test_positions_follow_the_signals(spark):
    rng = random.Random(8)
    values = {"a": [28, 25, 50, 71, 80, 29], "b": [80, None, 20, 75, 10, 90], "c": [rng.choice([10, 50, 50, 90, None]) for _ in range(80)]}
    rows, expected = [], []
    for s, series in values.items():
        held = None
        for k, v in enumerate(series):
            close = None if rng.random() < 0.1 and s == "c" else Decimal(rng.randint(0, 4))
            rows.append((s, T0 + k * M, close, k, None if v is None else float(v)))
            if v is None or close is None:
                continue
            if held is None and v < 30:
                held = (k, close)
            elif held and v > 70:
                expected.append((s, held[0], held[1], k, close, k - held[0], float(close) / float(held[1]) - 1 if held[1] else None))
                held = None
        if held:
            expected.append((s, *held, None, None, None, None))
    frame = spark.createDataFrame(rows, "s string, open_time timestamp, close decimal(18,8), bar long, v double")
    for width in (5 * 60_000_000, 1 << 50):
        found = [(r.s, (r.entry_time - T0) // M, r.entry_close, r.exit_time and (r.exit_time - T0) // M, r.exit_close, r.bars_held, r.trade_return)
                 for r in positions(frame, ["s"], "v", 30, 70, width).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_only_whole_periods_are_rolled_up(spark):
    def bar(symbol, minute, value, at=0):
        number = None if value is None else Decimal(value)
        return (symbol, T0 + minute * M + dt.timedelta(seconds=at), number, number, number, number, number, number, value, number, number)

    rows = [bar("whole", k, k) for k in range(30)] + [bar("hole", k, k) for k in range(15) if k != 7] + [bar("hole", 7, 1, at=30)]
    rows += [bar("null", k, None if k == 3 else k) for k in range(15)]
    names = "open high low close volume quote_volume taker_buy_volume".split()
    schema = "symbol string, open_time timestamp, " + ", ".join(f"{n} decimal(18,8)" for n in names[:6]) + ", trade_count long, taker_buy_volume decimal(18,8), taker_buy_quote_volume decimal(18,8)"
    found = {(r.symbol, (r.open_time - T0) // M): tuple(r)[2:] for r in whole_rollup(spark.createDataFrame(rows, schema), "1m", "15m").collect()}
    end = T0 + 15 * M - dt.timedelta(milliseconds=1)
    assert found == {("whole", 0): (0, 14, 0, 14, end, 105, 105, 105, 105, 105), ("whole", 15): (15, 29, 15, 29, end + 15 * M, 330, 330, 330, 330, 330),
                     ("null", 0): (0, None, None, 14, end, *[None] * 5)}
