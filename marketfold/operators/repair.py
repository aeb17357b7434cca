"""Holes in a bar history filled from other copies of the bars and from finer bars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.parse import PRICE, QTY
from marketfold.functions.times import INTERVAL_SECONDS, floor_to, plus_micros

#: Each interval after the one that it is rolled up from.
LADDER = ("1m", "15m", "1h", "1d")
PRICES, SUMS = ("open", "high", "low", "close"), ("volume", "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote_volume")


def whole_rollup(finer: DataFrame, interval: str, to: str) -> DataFrame:
    """Bars of interval ``to`` from periods that have a bar at every opening time of ``interval``.

    Bars off these opening times are passed over. A value is null if a bar that it comes from lacks it.
    """
    seconds, width = INTERVAL_SECONDS[interval], INTERVAL_SECONDS[to]
    on_time = finer.filter(F.col("open_time") == floor_to("open_time", seconds))
    whole = lambda c, value: F.when(F.count(c) == F.count(F.lit(1)), value)
    by_period = on_time.groupBy("symbol", floor_to("open_time", width).alias("_open")).agg(
        F.count(F.lit(1)).alias("_bars"), F.min(F.struct("open_time", "open"))["open"].alias("open"), F.max(F.struct("open_time", "close"))["close"].alias("close"),
        whole("high", F.max("high")).alias("high"), whole("low", F.min("low")).alias("low"), *[whole(c, F.sum(c)).alias(c) for c in SUMS])
    return by_period.filter(F.col("_bars") == width // seconds).select(
        "symbol", F.col("_open").alias("open_time"), *[F.col(c).cast(PRICE).alias(c) for c in PRICES],
        plus_micros("_open", F.lit(width * 1_000_000 - 1000)).alias("close_time"), *[F.col(c).cast("bigint" if c == "trade_count" else QTY).alias(c) for c in SUMS])


def repaired_history(sources: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per (symbol, interval, open_time) found in any source, whole from the first that has it.

    ``sources`` maps names to bars with an ``interval``, the best first; after them comes
    ``rollup``, from the next finer interval of this same result. ``keep`` stores an interval's
    bars, which are read twice. Each source holds a bar once.
    """
    done, finer = [], None
    for i, interval in enumerate(LADDER):
        parts = {name: bars.filter(F.col("interval") == interval).drop("interval") for name, bars in sources.items()}
        if finer is not None:
            parts["rollup"] = whole_rollup(finer, LADDER[i - 1], interval)
        columns = ["symbol", "open_time", *PRICES, "close_time", *SUMS]
        ranked = None
        for rank, (name, bars) in enumerate(parts.items()):
            part = bars.select("symbol", "open_time", F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("source"), *columns[2:]).alias("bar"))
            ranked = part if ranked is None else ranked.unionByName(part)
        best = ranked.groupBy("symbol", "open_time").agg(F.min_by("bar", "bar.rank").alias("bar"))
        finer = keep(best.select("symbol", "open_time", "bar.*").drop("rank"))
        done.append(finer.withColumn("interval", F.lit(interval)))
    out = done[0]
    for bars in done[1:]:
        out = out.unionByName(bars)
    return out
