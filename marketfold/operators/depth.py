"""Order-book measures per snapshot from captured depth levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.parse import QTY

IMBALANCE_COLUMNS = ["symbol", "snapshot_time", "last_update_id", "best_bid", "best_ask", "spread",
                     "mid_price", "bid_qty", "ask_qty", "imbalance"]


def book_imbalance(levels: DataFrame, depth: int = 10) -> DataFrame:
    """Per snapshot (symbol, snapshot_time): the best bid and ask (level 1 of
    each side as received), spread and mid price, the quantity resting on
    each side within ``depth`` levels, and the imbalance
    ``(bid_qty - ask_qty) / (bid_qty + ask_qty)`` in [-1, 1] (null when both
    sides are empty). A side with no levels counts zero quantity.

    One partial aggregation per snapshot; no snapshot is ever collected."""
    lv = levels.filter(F.col("level") <= depth)
    is_bid = F.col("side") == "bid"
    is_ask = F.col("side") == "ask"
    zero = F.lit(0).cast(QTY)
    g = lv.groupBy("symbol", "snapshot_time").agg(
        F.max("last_update_id").alias("last_update_id"),
        F.max(F.when(is_bid & (F.col("level") == 1), F.col("price"))).alias("best_bid"),
        F.max(F.when(is_ask & (F.col("level") == 1), F.col("price"))).alias("best_ask"),
        F.coalesce(F.sum(F.when(is_bid, F.col("qty"))), zero).cast(QTY).alias("bid_qty"),
        F.coalesce(F.sum(F.when(is_ask, F.col("qty"))), zero).cast(QTY).alias("ask_qty"),
    )
    b = F.col("bid_qty").cast("double")
    a = F.col("ask_qty").cast("double")
    return g.select(
        "symbol", "snapshot_time", "last_update_id", "best_bid", "best_ask",
        (F.col("best_ask") - F.col("best_bid")).cast("decimal(19,8)").alias("spread"),
        ((F.col("best_bid") + F.col("best_ask")) * F.lit(0.5).cast("decimal(1,1)")).cast("decimal(20,9)").alias("mid_price"),
        "bid_qty", "ask_qty",
        F.when((b + a) != 0, (b - a) / (b + a)).alias("imbalance"),
    )


#: Widths of the liquidity bands around the mid price, in hundredths of a percent.
BANDS_BPS = (10, 50, 100)


def liquidity_bands(levels: DataFrame, bands=BANDS_BPS) -> DataFrame:
    """Per snapshot, side and band: the levels within that distance of the mid
    price, their quantity and their notional; zeros where none lies inside.

    Levels without a price or quantity are passed over, and a snapshot without a
    bid or an ask has no mid price and gives nothing. The mid price is exact (half
    of a sum of eight decimals has nine), and so is the comparison with the band's
    edge. The edges of all bands are met in one aggregation per side."""
    lv = levels.filter(F.col("price").isNotNull() & F.col("qty").isNotNull())
    book = Window.partitionBy("symbol", "snapshot_time")
    best_bid = F.max(F.when(F.col("side") == "bid", F.col("price"))).over(book)
    best_ask = F.min(F.when(F.col("side") == "ask", F.col("price"))).over(book)
    half = F.lit(0.5).cast("decimal(1,1)")
    lv = lv.withColumn("mid_price", ((best_bid + best_ask) * half).cast("decimal(20,9)")).filter("mid_price is not null")
    # In ten-thousandths of the mid price, so that no digit is lost.
    away = F.when(F.col("side") == "bid", F.col("mid_price") - F.col("price")).otherwise(F.col("price") - F.col("mid_price"))
    away = (away * F.lit(10_000)).cast("decimal(38,9)")
    inside = {b: away <= (F.col("mid_price") * F.lit(b)).cast("decimal(38,9)") for b in bands}
    value = F.col("price").cast("double") * F.col("qty").cast("double")
    sums = lv.groupBy("symbol", "snapshot_time", "side", "mid_price").agg(*[
        F.struct(F.lit(b).alias("band_bps"), F.count_if(near).alias("levels"),
                 F.coalesce(F.sum(F.when(near, F.col("qty"))), F.lit(0)).cast("decimal(36,8)").alias("qty"),
                 F.coalesce(F.sum(F.when(near, value)), F.lit(0.0)).alias("notional")).alias(f"b{b}")
        for b, near in inside.items()])
    out = sums.select("symbol", "snapshot_time", "side", "mid_price",
                      F.explode(F.array(*[f"b{b}" for b in bands])).alias("b"))
    return out.select("symbol", "snapshot_time", "side", "b.band_bps", "mid_price", "b.levels", "b.qty", "b.notional")
