"""Positions that a threshold rule on an indicator would have held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.operators.sequence import with_previous

#: Microseconds of a series that one window holds: about ten years, or 8,192 bars when hourly.
WIDTH = 8192 * 3_600_000_000


def positions(bars: DataFrame, key: Sequence[str], value: str, buy_below: float, sell_above: float, width: int = WIDTH) -> DataFrame:
    """One row per position: bought at the close of a bar with ``value`` below ``buy_below``, sold
    at that of the next bar above ``sell_above``. One position is held at a time.

    ``bars`` has the key, ``open_time``, ``close``, ``value`` and ``bar``, the bar's number in its
    series. Bars without a value or close do nothing. A position still held has no exit.

    Signals repeat until the opposite one comes, so a trade happens exactly where a signal
    differs from the one before it, and no bar-by-bar loop is needed.
    """
    signal = F.when(F.col(value) < buy_below, True).when(F.col(value) > sell_above, False)
    signals = bars.filter(F.col("close").isNotNull()).withColumn("buys", signal).filter("buys is not null").select(
        *key, "open_time", "close", "bar", "buys", F.unix_micros("open_time").alias("at"))
    turns = with_previous(signals, key, "at", ["buys"], width).filter("buys <> coalesce(prev_buys, false)")
    turns = turns.select(*key, "open_time", "close", "bar", "buys", (-F.col("at")).alias("back"))
    held = with_previous(turns, key, "back", ["open_time", "close", "bar"], width, prefix="exit_").filter("buys")
    entry, exit_ = F.col("close").cast("double"), F.col("exit_close").cast("double")
    return held.select(
        *key, F.col("open_time").alias("entry_time"), F.col("close").alias("entry_close"), F.col("exit_open_time").alias("exit_time"), "exit_close",
        (F.col("exit_bar") - F.col("bar")).alias("bars_held"), F.when(entry != 0, exit_ / entry - 1).alias("trade_return"))
