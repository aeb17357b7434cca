"""Audits of stored trades: extents, counts, coverage, completeness, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, local_text, plus_micros
from marketfold.operators.sequence import ID_BUCKET, with_previous


def max_trade_id(trades: DataFrame) -> DataFrame:
    """Highest stored trade ID per symbol: the resume point of a download."""
    return trades.groupBy("symbol").agg(F.max("trade_id").alias("max_id"))


def time_extent(trades: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows, first and last trade time per symbol, and the span label
    ``{symbol}_historical_trades_{first}_to_{last}`` in local time."""
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("trade_time").alias("first_time"), F.max("trade_time").alias("last_time"),
    )
    label = F.concat(
        F.col("symbol"), F.lit("_historical_trades_"),
        local_text("first_time", "yyyyMMdd_HHmmss", tz), F.lit("_to_"),
        local_text("last_time", "yyyyMMdd_HHmmss", tz),
    )
    return agg.withColumn("label", label)


def trade_count_window(trades: DataFrame, as_of) -> DataFrame:
    """Trades per symbol with ``as_of - 24 h < trade_time <= as_of``; symbols
    without trades in the window count zero."""
    t = F.col("trade_time")
    end = F.lit(as_of).cast("timestamp")
    start = plus_micros(end, -24 * 3600 * 1_000_000)
    return trades.groupBy("symbol").agg(F.count_if((t > start) & (t <= end)).alias("trades"))


def coverage_check(trades: DataFrame, start, end, slack_ms: int = 1000) -> DataFrame:
    """Per symbol with trades in [start, end]: a missing head when the first
    trade is more than ``slack_ms`` after start, a missing tail when the last
    is more than ``slack_ms`` before end. Instants are compared."""
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    inside = trades.filter(F.col("trade_time").between(s, e))
    agg = inside.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("trade_time").alias("first_time"), F.max("trade_time").alias("last_time"),
    )
    slack = slack_ms * 1000
    return agg.select(
        "symbol", "rows", "first_time", "last_time",
        (F.col("first_time") > plus_micros(s, slack)).alias("missing_head"),
        (F.col("last_time") < plus_micros(e, -slack)).alias("missing_tail"),
    )


def day_completeness(trades: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per symbol and local date: complete when the first trade falls in local
    second 00:00:00 and the last in 23:59:59."""
    agg = trades.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("trade_time").alias("first_time"), F.max("trade_time").alias("last_time"),
    )
    complete = (local_text("first_time", "HH:mm:ss", tz) == "00:00:00") & (local_text("last_time", "HH:mm:ss", tz) == "23:59:59")
    return agg.withColumn("complete", complete)


def duplicate_report(stored: DataFrame) -> DataFrame:
    """Rows before deduplication, distinct trade IDs after, and the removed
    count per symbol. Counted per (symbol, trade_id) first, so a busy symbol
    is spread over many tasks before the per-symbol sum."""
    per_key = stored.groupBy("symbol", "trade_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_key.groupBy("symbol").agg(
        F.sum("n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"),
    )
    return out.withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def id_gaps(trades: DataFrame, threshold: int = 1000, width: int = ID_BUCKET) -> DataFrame:
    """Jumps between successive trade IDs per symbol above ``threshold``, with
    that symbol's largest jump on each row."""
    prev = with_previous(trades.select("symbol", "trade_id"), ["symbol"], "trade_id", [], width)
    gaps = prev.select("symbol", F.col("prev_trade_id").alias("prev_id"), "trade_id",
                       (F.col("trade_id") - F.col("prev_trade_id")).alias("gap"))
    gaps = gaps.filter(F.col("gap").isNotNull())
    largest = gaps.groupBy("symbol").agg(F.max("gap").alias("largest_gap"))
    return gaps.filter(F.col("gap") > threshold).join(largest, "symbol").select(
        "symbol", "prev_id", "trade_id", "gap", "largest_gap")
