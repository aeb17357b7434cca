"""Trades that share a time around a probe, and tables stored as folders of part files."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from marketfold.operators import asof


@pytest.mark.parametrize(("before", "after"), [(1, 1), (2, 2)])
def test_around_takes_the_lowest_ids_of_a_shared_time(spark, before, after):
    start = datetime(2025, 11, 1, 12)
    offsets = [-9, *[-2] * 6, *[2] * 5, 3, 9]
    trades = [("AUSDT", i, start + timedelta(seconds=s), Decimal(1), Decimal(1)) for i, s in enumerate(offsets)]
    t = spark.createDataFrame(trades, "symbol string, trade_id long, trade_time timestamp, price decimal(18,8), qty decimal(26,8)")
    p = spark.createDataFrame([(s, "AUSDT", start + timedelta(seconds=s)) for s in (-5, -2, 0, 1, 2, 4)], "probe_id long, symbol string, target_time timestamp")
    found = {}
    for row in asof.around(t, p, before=before, after=after).collect():
        found.setdefault(row.probe_id, set()).add(row.trade_id)
    k = before + after + 1
    assert found == {s: {i for _, i in sorted((abs(o - s), i) for i, o in enumerate(offsets))[:k]} for s in (-5, -2, 0, 1, 2, 4)}
