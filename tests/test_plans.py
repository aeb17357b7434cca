"""Physical plans: filters reach the scan, columns are pruned, dedup trims
before the shuffle, and no Python or single-partition stage sneaks into the
trade jobs."""

import pytest

from marketfold.plans import bars, lookups, trades
from tests.conftest import data_dir

SF = data_dir("sf0.01")
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInArrow", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> list[str]:
    return [line for line in text.split("\n") if "FileScan parquet" in line]


def test_key_filters_reach_the_scan(spark):
    p = plan(trades.trades_from_id(spark, SF, "BTCUSDT", 5))
    line = scans(p)[0]
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(trade_id), EqualTo(symbol,BTCUSDT), GreaterThanOrEqual(trade_id,5)]" in line


def test_time_range_reaches_the_scan(spark):
    p = plan(trades.slice_time_range(spark, SF))
    assert any("GreaterThanOrEqual(trade_time" in s and "LessThanOrEqual(tra" in s for s in scans(p))


def test_max_id_reads_two_columns(spark):
    p = plan(trades.max_trade_id(spark, SF))
    assert "ReadSchema: struct<symbol:string,trade_id:bigint>" in p


def test_dedup_trims_before_the_shuffle(spark):
    p = plan(trades.trades_first_arrival(spark, SF))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("job", [trades.trades_first_arrival, trades.id_gaps, trades.build_agg_trades,
                                 trades.day_completeness, bars.build_bars, bars.hourly_bar_update,
                                 lookups.archive_reconciliation, lookups.bar_reconciliation])
def test_no_python_and_no_single_partition(spark, job):
    p = plan(job(spark, SF))
    assert not any(n in p for n in PYTHON_NODES)
    assert "SinglePartition" not in p


def test_python_only_in_the_recursive_mean(spark):
    p = plan(bars.rsi_hourly(spark, SF))
    assert "FlatMapCoGroupsInPandas" in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
