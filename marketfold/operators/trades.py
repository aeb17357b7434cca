"""The deduplicated trade view and plain slices of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, local_date
from marketfold.operators.dedup import TRADE_ARRIVAL, first_arrival

TRADE_COLUMNS = [
    "symbol", "trade_id", "trade_time", "price", "qty", "quote_qty",
    "is_buyer_maker", "is_best_match", "fetched_at",
]


def with_local_date(df: DataFrame, ts: str = "trade_time", tz: str = LOCAL_TZ, name: str = "date") -> DataFrame:
    return df.withColumn(name, local_date(ts, tz))


def trades_first_arrival(stored: DataFrame, tz: str = LOCAL_TZ, keep=()) -> DataFrame:
    """One row per (symbol, trade_id), taken whole from the first copy to
    arrive (fetched_at, batch, pos); later copies are ignored even if they
    differ. Adds the local ``date``."""
    cols = TRADE_COLUMNS + [c for c in ("batch", "pos") if c not in keep] + list(keep)
    cols = list(dict.fromkeys(cols))
    one = first_arrival(stored.select(*cols), ["symbol", "trade_id"], TRADE_ARRIVAL)
    return one.select(*TRADE_COLUMNS, *keep, local_date("trade_time", tz).alias("date"))


def first_arrival_in_range(stored: DataFrame, start, end, tz: str = LOCAL_TZ) -> DataFrame:
    """The deduplicated trades whose (first-copy) time lies in [start, end].

    Copies of one trade may carry different times, so the range cannot be
    applied before deduplication. Instead the range (pushed down to the scan)
    picks the candidate keys -- every key with any copy in range -- and only
    those keys' copies are deduplicated; the exact range is applied after.
    The key set is small for a narrow range, so Spark can broadcast it.
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    t = F.col("trade_time")
    keys = stored.filter((s < e) & t.between(s, e)).select("symbol", "trade_id").distinct()
    candidates = stored.join(keys, ["symbol", "trade_id"], "left_semi")
    return trades_first_arrival(candidates, tz).filter(t.between(s, e))


def slice_time_range(trades: DataFrame, start, end, tz: str = LOCAL_TZ) -> DataFrame:
    """Trades with ``start <= trade_time <= end``; ``start >= end`` gives none.

    A derived local-date predicate is added as well so that a table stored by
    ``date`` is pruned to the touched partitions.
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    out = trades.filter((s < e) & F.col("trade_time").between(s, e))
    if "date" in trades.columns:
        out = out.filter(F.col("date").between(local_date(s, tz), local_date(e, tz)))
    return out


def local_day(trades: DataFrame, day) -> DataFrame:
    """Trades whose local date equals ``day``."""
    return trades.filter(F.col("date") == F.lit(day).cast("date"))


def from_id(trades: DataFrame, symbol: str, from_id: int = 0) -> DataFrame:
    """All trades of one symbol with ID at or above ``from_id`` (no row cap)."""
    return trades.filter((F.col("symbol") == F.lit(symbol)) & (F.col("trade_id") >= F.lit(from_id)))


DEFAULT_ALLOW = ["BNBUSDT", "BTCUSDT", "DOGEUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT"]


def filter_symbols(df: DataFrame, allow=None, col: str = "symbol") -> DataFrame:
    """Keep an allow-list of symbols; with an empty list, symbols ending in
    ``USDT`` but not ``:USDT``. Matching is exact and case-sensitive."""
    s = F.col(col)
    if allow:
        return df.filter(s.isin(list(allow)))
    return df.filter(s.endswith("USDT") & ~s.endswith(":USDT"))
