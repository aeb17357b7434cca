"""Decode landed bar (kline) responses into typed bars.

Spot and perpetual payloads are arrays of 12-element arrays read by position;
option payloads are arrays of keyed objects. An error object or a payload that
is not valid JSON gives no bars. Every bar keeps its arrival coordinates
(``fetched_at``, ``response_id``, ``pos``) so that a conflict rule can pick the
first or last copy later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.parse import payload_items, to_long, to_price, to_qty
from marketfold.functions.times import LOCAL_TZ, epoch_millis, interval_seconds, local_date, plus_seconds

BAR_VALUE_COLUMNS = [
    "open", "high", "low", "close", "volume", "close_time", "quote_volume",
    "trade_count", "taker_buy_volume", "taker_buy_quote_volume",
]
BAR_COLUMNS = ["symbol", "open_time", *BAR_VALUE_COLUMNS]
ARRIVAL = ["fetched_at", "response_id", "pos"]

# Keys of an option bar object, all required.
OPTION_BAR_KEYS = [
    "openTime", "open", "high", "low", "close", "amount", "closeTime",
    "volume", "tradeCount", "takerAmount", "takerVolume",
]
# Option object key -> bar column. "amount" is the traded size and "volume"
# the turnover, so they land in volume and quote_volume respectively.
OPTION_FIELD_MAP = {
    "open": "open", "high": "high", "low": "low", "close": "close",
    "amount": "volume", "volume": "quote_volume",
    "takerAmount": "taker_buy_volume", "takerVolume": "taker_buy_quote_volume",
}


def decode_positional_bars(responses: DataFrame) -> DataFrame:
    """Spot / perpetual bars: ``[open ms, o, h, l, c, vol, close ms, quote vol,
    trades, taker vol, taker quote vol, unused]`` per item."""
    exploded = payload_items(responses, "market", "interval", "symbol", "fetched_at", "response_id", schema="array<string>")
    i = F.col("item")
    return exploded.select(
        "market", "interval", "symbol",
        epoch_millis(to_long(F.get(i, 0))).alias("open_time"),
        to_price(F.get(i, 1)).alias("open"),
        to_price(F.get(i, 2)).alias("high"),
        to_price(F.get(i, 3)).alias("low"),
        to_price(F.get(i, 4)).alias("close"),
        to_qty(F.get(i, 5)).alias("volume"),
        epoch_millis(to_long(F.get(i, 6))).alias("close_time"),
        to_qty(F.get(i, 7)).alias("quote_volume"),
        to_long(F.get(i, 8)).alias("trade_count"),
        to_qty(F.get(i, 9)).alias("taker_buy_volume"),
        to_qty(F.get(i, 10)).alias("taker_buy_quote_volume"),
        *ARRIVAL,
    )


def decode_option_bars(responses: DataFrame) -> DataFrame:
    """Option bars from keyed objects; items lacking any key are skipped."""
    exploded = payload_items(responses, "market", "interval", "symbol", "fetched_at", "response_id")
    m = F.col("item")
    complete = F.lit(True)
    for k in OPTION_BAR_KEYS:
        complete = complete & F.map_contains_key(m, k)
    field = {bar: m[key] for key, bar in OPTION_FIELD_MAP.items()}
    return exploded.filter(m.isNotNull() & complete).select(
        "market", "interval", "symbol",
        epoch_millis(to_long(m["openTime"])).alias("open_time"),
        to_price(field["open"]).alias("open"),
        to_price(field["high"]).alias("high"),
        to_price(field["low"]).alias("low"),
        to_price(field["close"]).alias("close"),
        to_qty(field["volume"]).alias("volume"),
        epoch_millis(to_long(m["closeTime"])).alias("close_time"),
        to_qty(field["quote_volume"]).alias("quote_volume"),
        to_long(m["tradeCount"]).alias("trade_count"),
        to_qty(field["taker_buy_volume"]).alias("taker_buy_volume"),
        to_qty(field["taker_buy_quote_volume"]).alias("taker_buy_quote_volume"),
        *ARRIVAL,
    )


def closed_at_fetch(bars: DataFrame) -> DataFrame:
    """Keep bars whose period had ended when the response was fetched."""
    end = plus_seconds("open_time", interval_seconds("interval"))
    return bars.filter(F.col("open_time").isNotNull() & (end <= F.col("fetched_at")))


def select_responses(responses: DataFrame, market=None, intervals=None) -> DataFrame:
    out = responses
    if market is not None:
        out = out.filter(F.col("market") == market)
    if intervals is not None:
        out = out.filter(F.col("interval").isin(list(intervals)))
    return out


def landed_bars(responses: DataFrame, market: str, intervals=None) -> DataFrame:
    """Closed bars of one market, decoded by the market's payload shape."""
    sel = select_responses(responses, market, intervals)
    decoded = decode_option_bars(sel) if market == "option" else decode_positional_bars(sel)
    return closed_at_fetch(decoded)


def with_bar_date(bars: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return bars.withColumn("date", local_date("open_time", tz))
