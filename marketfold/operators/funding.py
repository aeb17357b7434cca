"""Summaries of funding-rate history, and the rates in force at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, local_date, plus_seconds
from marketfold.operators.dedup import RESPONSE_ARRIVAL, first_arrival

SUMMARY_COLUMNS = ["venue", "symbol", "date", "entries", "rates", "mean_rate", "min_rate", "max_rate",
                   "total_rate", "last_rate"]


def daily_funding_summary(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per venue, symbol and local day of the funding time: entries, entries
    with a rate, mean, lowest, highest and summed rate (the day's carried
    funding) and the rate of the day's latest entry that has one (the higher
    rate when two entries share that time). Null rates are left out of every
    measure."""
    h = history.withColumn("date", local_date("funding_time", tz))
    rated = F.col("funding_rate").isNotNull()
    return h.groupBy("venue", "symbol", "date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("funding_rate").alias("rates"),
        F.avg("funding_rate").alias("mean_rate"),
        F.min("funding_rate").alias("min_rate"),
        F.max("funding_rate").alias("max_rate"),
        F.sum("funding_rate").alias("total_rate"),
        F.max_by(F.col("funding_rate"), F.when(rated, F.struct("funding_time", "funding_rate"))).alias("last_rate"),
    ).select(*SUMMARY_COLUMNS)


def rates_in_force(bars: DataFrame, rates: DataFrame, seconds: int = 3600) -> DataFrame:
    """Bars with the funding rate of either venue in force at their end: the latest
    entry before ``open_time + seconds`` that has a rate, the first to arrive among
    entries of one time.

    A perpetual ``<base>USDT`` is ``<base>USD_PERP`` at one venue and ``<base>`` at the
    other. Bars and entries of a base are read in time order; they are hourly at most,
    so a base's window is bounded by the length of the history, not by the market."""
    name, venue = F.col("symbol"), F.col("venue")
    base = F.when(venue == "venue_b", name).when(name.endswith("USD_PERP"), F.expr("left(symbol, length(symbol) - 8)"))
    known = rates.filter(F.col("funding_rate").isNotNull() & F.col("funding_time").isNotNull()).withColumn("_base", base)
    known = first_arrival(known.filter("_base is not null"), ["venue", "_base", "funding_time"], RESPONSE_ARRIVAL)
    entries = known.select("_base", F.col("funding_time").alias("_t"), F.lit(1).alias("_entry"),
                           *[F.when(venue == v, F.col("funding_rate")).alias(f"_{v}") for v in ("venue_a", "venue_b")])
    own = bars.withColumn("_base", F.when(name.endswith("USDT"), F.expr("left(symbol, length(symbol) - 4)")))
    based = own.filter("_base is not null").withColumn("_t", plus_seconds("open_time", seconds)).withColumn("_entry", F.lit(0))
    # At equal times the bar comes first: an entry has to be earlier than its end.
    so_far = Window.partitionBy("_base").orderBy("_t", "_entry").rowsBetween(Window.unboundedPreceding, 0)
    seen = based.unionByName(entries, allowMissingColumns=True).select(
        *bars.columns, "_entry", *[F.last(f"_{v}", ignorenulls=True).over(so_far).alias(f"{v}_rate") for v in ("venue_a", "venue_b")])
    return seen.filter("_entry = 0").drop("_entry").unionByName(
        own.filter("_base is null").select(*bars.columns), allowMissingColumns=True)
