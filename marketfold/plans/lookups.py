"""Lookup and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.times import floor_to
from marketfold.operators import asof as J
from marketfold.operators import reconcile as R
from marketfold.operators.bars import build_bars
from marketfold.operators.trades import trades_first_arrival
from marketfold.plans.bars import hourly_bars
from marketfold.session import materialize
from marketfold.sinks.time_index import trades_near
from marketfold.sources import archive, tables


def _trades(spark, data_dir) -> DataFrame:
    return trades_first_arrival(tables.spot_trades(spark, data_dir))


def _lookup_side(spark, data_dir, probes, history, reach=0):
    """The trades to look in and, from a kept ``history``, the summary of its buckets.

    A history has one row per trade, as ``trade_history_resume`` and the trade streams keep
    it; only its files with trades near a probe are read. Without one, all stored batches
    are deduplicated."""
    if history is not None:
        return trades_near(spark, history, probes, reach)
    return _trades(spark, data_dir).select("symbol", "trade_id", "trade_time", "price", "qty"), None


def trade_id_at_time(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Per probe, the first trade at or after its target time, from ``history`` or the stored batches."""
    probes = tables.probes(spark, data_dir)
    trades, summary = _lookup_side(spark, data_dir, probes, history)
    return J.forward_asof(trades, probes, summary=summary)


def nearest_trade(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Per probe, the trade closest in time (ties to the lower ID), from ``history`` or the stored batches."""
    probes = tables.probes(spark, data_dir)
    trades, summary = _lookup_side(spark, data_dir, probes, history)
    return J.nearest(trades, probes, summary=summary)


def trades_around_time(spark: SparkSession, data_dir: str, before: int = 5, after: int = 5,
                       history: str | None = None) -> DataFrame:
    """Per probe, the before + after + 1 nearest trades with signed offsets, from ``history`` or the stored batches."""
    probes = tables.probes(spark, data_dir)
    trades, summary = _lookup_side(spark, data_dir, probes, history, before + after + 1)
    if history is None:
        trades = materialize(trades)  # many branches of the plan read them
    return J.around(trades, probes, before, after, summary=summary)


def _matched(spark, data_dir) -> DataFrame:
    lines = tables.archive_lines(spark, data_dir)
    a = R.archive_side(archive.import_trades(lines))
    covered = archive.catalog(lines).filter(F.col("whole_day")).select("symbol", "day")
    b = R.api_side(_trades(spark, data_dir), covered)
    return R.matched(a, b)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ID sets and values of archive against API trades per symbol and day."""
    return R.summary(_matched(spark, data_dir))


def missing_ids(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """IDs on one side only, the lowest ``n`` per symbol, day and side."""
    return R.one_sided(_matched(spark, data_dir), n)


def common_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs on both sides with both sides' values."""
    return R.shared(_matched(spark, data_dir))


def diff_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Shared IDs whose values differ, the lowest ``n`` per symbol and day."""
    return R.differing(_matched(spark, data_dir), n)


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars built from stored trades against downloaded hourly bars,
    over the hours from the earliest to the latest trade."""
    trades = _trades(spark, data_dir)
    left = build_bars(trades, ["1h"]).select("symbol", "open_time", "open", "high", "low", "close", "trade_count")
    right = hourly_bars(spark, data_dir).select("symbol", "open_time", "open", "high", "low", "close", "trade_count")
    lo, hi = trades.agg(F.min("trade_time"), F.max("trade_time")).first()
    l_ = left.select("symbol", "open_time", F.lit(True).alias("_l"), *[F.col(c).alias("l_" + c) for c in left.columns[2:]])
    r_ = right.select("symbol", "open_time", F.lit(True).alias("_r"), *[F.col(c).alias("r_" + c) for c in right.columns[2:]])
    j = l_.join(r_, ["symbol", "open_time"], "full_outer")
    if lo is not None:
        j = j.filter(F.col("open_time").between(floor_to(F.lit(lo).cast("timestamp"), 3600), F.lit(hi).cast("timestamp")))
    else:
        j = j.filter(F.lit(False))
    same = None
    for c in ("open", "high", "low", "close"):
        e = F.col("l_" + c) == F.col("r_" + c)
        same = e if same is None else same & e
    return j.select(
        "symbol", "open_time",
        F.coalesce("_l", F.lit(False)).alias("in_left"), F.coalesce("_r", F.lit(False)).alias("in_right"),
        F.coalesce(same, F.lit(False)).alias("same_ohlc"), (F.col("l_trade_count") - F.col("r_trade_count")).alias("trade_count_diff"),
    )
