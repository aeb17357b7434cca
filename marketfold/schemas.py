"""Canonical schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType,
)

PRICE = DecimalType(18, 8)
QTY = DecimalType(26, 8)

TRADES = StructType([
    StructField("symbol", StringType()), StructField("trade_id", LongType()),
    StructField("trade_time", TimestampType()), StructField("price", PRICE), StructField("qty", QTY),
    StructField("quote_qty", QTY), StructField("is_buyer_maker", BooleanType()),
    StructField("is_best_match", BooleanType()), StructField("fetched_at", TimestampType()),
])

BARS = StructType([
    StructField("symbol", StringType()), StructField("open_time", TimestampType()),
    StructField("open", PRICE), StructField("high", PRICE), StructField("low", PRICE), StructField("close", PRICE),
    StructField("volume", QTY), StructField("close_time", TimestampType()), StructField("quote_volume", QTY),
    StructField("trade_count", LongType()), StructField("taker_buy_volume", QTY),
    StructField("taker_buy_quote_volume", QTY),
])

STORED_BARS = StructType(BARS.fields + [StructField("date", DateType())])
