"""RSI that goes on where an earlier run stopped.

The running averages of each series are kept at the end of every span of ``SPAN_BARS`` bars.
New bars start from the last averages before them, so the bars behind those are never read
again; a late or restated bar makes its series run anew from the span it falls in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.times import INTERVAL_SECONDS
from marketfold.operators.indicators import block_of, continued_means, price_changes, rsi_from_means

SPAN_BARS = 720

#: The averages after the bar at ``open_time``, the last one of its span: over how many
#: changes they run, and how many bars without a change came after the last of these.
RUNNING = (
    "symbol string, span bigint, open_time timestamp, close decimal(18,8), period int, "
    "avg_gain double, avg_loss double, changes bigint, idle bigint"
)


def span_seconds(interval: str) -> int:
    return INTERVAL_SECONDS[interval] * SPAN_BARS


def continue_rsi(bars: DataFrame, running: DataFrame, periods: Sequence[int], interval: str) -> tuple[DataFrame, DataFrame]:
    """``bars`` with ``rsi``, a map from period to value, and the averages at the end of their spans.

    ``running`` holds the averages (``RUNNING``) that each series goes on from, one row per
    symbol and period; a symbol without any starts anew. ``bars`` must hold every bar of its
    series after those, and none before. Null closes give null changes, which averages skip.
    """
    width = span_seconds(interval)
    before = running.select("symbol", "open_time", "close").distinct()
    marked = bars.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    changes = price_changes(marked, width).filter("_new").drop("_new", "delta")
    series = {f"_{side}{p}": (side, p) for p in periods for side in ("gain", "loss")}

    place = F.array_position(F.array(*[F.lit(p) for p in periods]), F.col("period")).cast("int") * 2
    entering = running.filter(place > 0).select(F.col("symbol").alias("_key"), F.inline(F.array(*[
        F.struct((place - back).alias("_s"), F.col(side).alias("y"), F.col("changes").alias("n"), F.col("idle").alias("k"))
        for back, side in ((2, "avg_gain"), (1, "avg_loss"))])))
    means, states = continued_means(changes, series, entering=entering)

    rsi = F.create_map(*[c for p in periods for c in (F.lit(p), rsi_from_means(f"_gain{p}", f"_loss{p}"))])
    side = F.col("_s") % 2
    averages = states.groupBy(F.col("_key").alias("symbol"), F.col("_blk").alias("span"), F.floor(F.col("_s") / 2).cast("int").alias("_p")).agg(
        F.max(F.when(side == 0, F.col("y_end"))).alias("avg_gain"), F.max(F.when(side == 1, F.col("y_end"))).alias("avg_loss"),
        F.max("n_end").alias("changes"), F.max("k_end").alias("idle"))
    last = bars.groupBy("symbol", block_of("open_time", width).alias("span")).agg(F.max(F.struct("open_time", "close")).alias("last"))
    ends = averages.join(last, ["symbol", "span"]).select(
        "symbol", "span", "last.open_time", "last.close", F.get(F.array(*[F.lit(p) for p in periods]), F.col("_p")).alias("period"),
        "avg_gain", "avg_loss", "changes", "idle")
    return means.select(*bars.columns, rsi.alias("rsi")), ends
