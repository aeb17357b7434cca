"""Bars: conflict resolution of landed bars, bars built from trades, and
roll-ups of finer bars into coarser ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.parse import PRICE, QTY
from marketfold.functions.times import INTERVAL_SECONDS, floor_to, interval_seconds, plus_micros, plus_seconds
from marketfold.operators.dedup import RESPONSE_ARRIVAL, first_arrival, keep_by_rule, last_arrival

BAR_KEY = ["market", "interval", "symbol", "open_time"]


def resolve_bars(bars: DataFrame, keys: Sequence[str] = BAR_KEY, first_wins: bool = False) -> DataFrame:
    """One bar per key: the newest fetch wins, or the stored (first) copy when
    ``first_wins``."""
    if first_wins:
        return first_arrival(bars, keys, RESPONSE_ARRIVAL)
    return last_arrival(bars, keys, RESPONSE_ARRIVAL)


def resolve_bars_by_series(bars: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Per-series rule: spot one-minute bars keep the first copy, every other
    series keeps the newest."""
    first = (F.col("market") == "spot") & (F.col("interval") == "1m")
    return keep_by_rule(bars, keys, first, RESPONSE_ARRIVAL)


def closed_by(bars: DataFrame, as_of) -> DataFrame:
    """Bars whose period has ended by ``as_of`` (open_time + interval <= as_of)."""
    end = plus_seconds("open_time", interval_seconds("interval"))
    return bars.filter(end <= F.lit(as_of).cast("timestamp"))


def _bar_aggs(price="price", qty="qty", quote="quote_qty", order="trade_id"):
    taker = F.col("is_buyer_maker") == F.lit(False)
    zero = F.lit(0).cast(QTY)
    return [
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.sum(qty).alias("volume"),
        F.sum(quote).alias("quote_volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.when(taker, F.col(qty)).otherwise(zero)).alias("taker_buy_volume"),
        F.sum(F.when(taker, F.col(quote)).otherwise(zero)).alias("taker_buy_quote_volume"),
        F.min(order).alias("first_trade_id"),
        F.max(order).alias("last_trade_id"),
    ]


BUILT_COLUMNS = [
    "symbol", "interval", "open_time", "open", "high", "low", "close", "volume",
    "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote_volume",
    "first_trade_id", "last_trade_id",
]


def _typed_built(df: DataFrame) -> DataFrame:
    return df.select(
        "symbol", "interval", "open_time",
        *[F.col(c).cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast(QTY).alias("volume"),
        F.col("quote_volume").cast(QTY).alias("quote_volume"),
        F.col("trade_count").cast("bigint").alias("trade_count"),
        F.col("taker_buy_volume").cast(QTY).alias("taker_buy_volume"),
        F.col("taker_buy_quote_volume").cast(QTY).alias("taker_buy_quote_volume"),
        "first_trade_id", "last_trade_id",
    )


def _interval_buckets(ts: str, intervals: Sequence[str]):
    """One (interval, open_time) struct per interval for a timestamp column."""
    return F.explode(F.array(*[
        F.struct(F.lit(iv).alias("interval"), floor_to(ts, INTERVAL_SECONDS[iv]).alias("open_time"))
        for iv in intervals
    ]))


def build_bars(trades: DataFrame, intervals: Sequence[str] = ("1m", "15m", "1h", "1d")) -> DataFrame:
    """UTC-aligned OHLCV bars at each interval, for all symbols at once.

    Rows with null price are ignored. Open and close are the prices of the
    lowest and highest trade ID. Each trade is tagged with its bar at every
    interval and one aggregation builds all of them: one scan, one shuffle,
    and the partial aggregate runs before it. The group key holds the bar
    time, so a busy symbol spreads over many tasks.
    """
    t = trades.filter(F.col("price").isNotNull()).select(
        "symbol", "trade_id", "price", "qty", "quote_qty", "is_buyer_maker",
        _interval_buckets("trade_time", intervals).alias("_b"))
    out = t.groupBy("symbol", F.col("_b.interval").alias("interval"), F.col("_b.open_time").alias("open_time")).agg(
        *_bar_aggs())
    return _typed_built(out).select(*BUILT_COLUMNS)


VWAP_COLUMNS = ["symbol", "interval", "open_time", "volume", "quote_volume", "trade_count", "vwap"]


def vwap_bars(trades: DataFrame, intervals: Sequence[str] = ("1m", "15m", "1h", "1d")) -> DataFrame:
    """Volume-weighted average price per symbol and UTC-aligned bar: the
    bar's quote volume over its volume (exact decimal sums, the ratio as a
    double; null when the volume is zero). Rows with null price are ignored,
    as in ``build_bars``; like it, one aggregation serves every interval."""
    t = trades.filter(F.col("price").isNotNull()).select(
        "symbol", "qty", "quote_qty", _interval_buckets("trade_time", intervals).alias("_b"))
    out = t.groupBy("symbol", F.col("_b.interval").alias("interval"), F.col("_b.open_time").alias("open_time")).agg(
        F.sum("qty").alias("volume"), F.sum("quote_qty").alias("quote_volume"),
        F.count(F.lit(1)).alias("trade_count"))
    vwap = F.when(F.col("volume") != 0, F.col("quote_volume").cast("double") / F.col("volume").cast("double"))
    return out.select(
        "symbol", "interval", "open_time", F.col("volume").cast(QTY).alias("volume"),
        F.col("quote_volume").cast(QTY).alias("quote_volume"), F.col("trade_count").cast("bigint").alias("trade_count"),
        vwap.alias("vwap"))


def minute_bars_from_trades(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars from trades."""
    return build_bars(trades, ["1m"])


ROLLUP_COLUMNS = [
    "symbol", "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote_volume", "interval",
]


def rollup_bars(finer: DataFrame, intervals: Sequence[str] = ("15m", "1h", "1d")) -> DataFrame:
    """Coarser bars from stored finer bars in one aggregation: open of the
    earliest bar, close of the latest, extremes and sums;
    ``close_time = open_time + interval - 1 ms``."""
    b = finer.select("*", _interval_buckets("open_time", intervals).alias("_b"))
    agg = b.groupBy("symbol", F.col("_b.interval").alias("interval"), F.col("_b.open_time").alias("_open")).agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("taker_buy_volume").alias("taker_buy_volume"),
        F.sum("taker_buy_quote_volume").alias("taker_buy_quote_volume"),
    )
    return agg.select(
        "symbol", F.col("_open").alias("open_time"),
        *[F.col(c).cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast(QTY).alias("volume"),
        plus_micros(F.col("_open"), interval_seconds("interval").cast("bigint") * 1_000_000 - 1000).alias("close_time"),
        F.col("quote_volume").cast(QTY).alias("quote_volume"),
        F.col("trade_count").cast("bigint").alias("trade_count"),
        F.col("taker_buy_volume").cast(QTY).alias("taker_buy_volume"),
        F.col("taker_buy_quote_volume").cast(QTY).alias("taker_buy_quote_volume"),
        "interval",
    )
