"""Aggregate trades that go on from load to load, against a plain grouping of made-up trades."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from marketfold.operators.aggtrades import build_agg_trades
from marketfold.plans import trades as jobs
from tests.conftest import data_dir

T0 = dt.datetime(2025, 11, 1)
STORED = ("symbol string, trade_id long, trade_time timestamp, price decimal(18,8), qty decimal(26,8), quote_qty decimal(26,8), "
          "is_buyer_maker boolean, is_best_match boolean, fetched_at timestamp, batch string, pos long, time_text string")


def _trades(rng):
    """Few different values, nulls among them, so that runs are long and cross buckets."""
    rows = []
    for symbol in "abc":
        for i in sorted(rng.sample(range(400), 250)):
            if i % 6 == 0 or not rows or rows[-1][0] != symbol:
                value = (T0 if rng.random() < 0.9 else None, rng.choice([Decimal(1), None]), rng.choice([True, False, None]))
            rows.append((symbol, i, value[0], value[1], Decimal(i), Decimal(i), value[2], True, T0, "b", i, None))
    return rows


def _plain(rows):
    found = []
    for symbol, own in itertools.groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        for number, (value, run) in enumerate(itertools.groupby(own, key=lambda r: (r[2], r[3], r[6])), 1):
            run = list(run)
            found.append((symbol, number, run[0][1], run[-1][1], value[0], value[1], sum(r[4] for r in run), value[2], len(run)))
    return found


@pytest.mark.parametrize("width", [3, 40, 1 << 20])
def test_runs_are_joined_over_buckets(spark, width):
    rows = _trades(random.Random(2))
    found = sorted((tuple(r) for r in build_agg_trades(spark.createDataFrame(rows, STORED), width).collect()), key=lambda r: r[:2])
    assert found == _plain(rows) and len(found) < len(rows) / 2


def test_a_run_goes_on_with_a_later_load(spark, scratch):
    rows, target = _trades(random.Random(3)), f"{scratch}/runs"
    loads = [lambda r: r[0] != "c" and r[1] < 100, lambda r: r[1] < 101 and r[0] != "b" or r[1] < 100, lambda r: True, lambda r: True]
    for k, load in enumerate(loads):
        known = [r for r in rows if load(r)]
        spark.createDataFrame(known, STORED).write.parquet(f"{scratch}/{k}/spot_trades.parquet")
        found = jobs.agg_trade_history(spark, f"{scratch}/{k}", target).collect()
        assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == _plain(known)
    # The last load brought nothing new.
    assert spark.read.parquet(target).count() < len(_plain(rows)) + 3 * len(loads)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_kept_runs_equal_runs_built_at_once(spark, scratch, sf):
    expected = sorted(map(str, jobs.build_agg_trades(spark, data_dir(sf)).collect()))
    for _ in range(2):  # the second load finds nothing new
        assert sorted(map(str, jobs.agg_trade_history(spark, data_dir(sf), f"{scratch}/runs").collect())) == expected
    assert spark.read.parquet(f"{scratch}/runs").count() == len(expected)
