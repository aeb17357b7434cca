"""How far prices move in the taker's direction after a trade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.times import plus_seconds
from marketfold.operators.asof import with_latest_price


def price_impact(trades: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Per symbol, date and horizon in seconds, the number of trades and the mean move of the price
    after them in basis points, weighted by ``quote_qty``; falls count as gains where the taker sold.

    The later price is that of the latest trade at or before the horizon. Trades whose horizon ends
    after the symbol's last trade are left out; trades without a side, without a price or with a price
    of 0 are ignored altogether. ``trades`` is read three times.
    """
    usable = trades.filter("price <> 0 and is_buyer_maker is not null")
    ends = usable.groupBy("symbol").agg(F.max("trade_time").alias("end"))
    ahead = usable.select("symbol", "date", "price", "quote_qty", "is_buyer_maker", "trade_time", F.explode(F.array(*map(F.lit, horizons))).alias("horizon_s"))
    ahead = ahead.withColumn("until", plus_seconds("trade_time", F.col("horizon_s"))).join(ends, "symbol").filter("until <= end").drop("end", "trade_time")
    later = with_latest_price(ahead, usable, "symbol", "until", "later")
    rise = 10_000 * (F.col("later").cast("double") / F.col("price").cast("double") - 1)
    move, weight = F.when(F.col("is_buyer_maker"), -rise).otherwise(rise), F.col("quote_qty").cast("double")
    by_day = later.groupBy("symbol", "date", "horizon_s").agg(F.count(F.lit(1)).alias("trades"), F.sum(move * weight).alias("_moved"), F.sum("quote_qty").alias("_weight"))
    return by_day.select("symbol", "date", "horizon_s", "trades", F.when(F.col("_weight") != 0, F.col("_moved") / F.col("_weight").cast("double")).alias("impact_bps"))
