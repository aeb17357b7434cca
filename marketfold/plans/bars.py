"""Bar jobs: keep bar tables current from landed responses, build bars from
trades, roll them up, and compute RSI over every symbol at once.

Every job takes ``(spark, data_dir)`` -- the folder holding the tables -- plus
keyword parameters, and returns a DataFrame. Jobs that store their result take a
``target`` path, by default a new one under the work folder, and return the stored
table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, interval_seconds, local_date, plus_seconds
from marketfold.operators import bars as B
from marketfold.operators.indicators import (
    DAILY_RSI_PERIODS, HOURLY_RSI_PERIODS, block_seconds_for, price_changes as _changes,
    wilder_average as _wilder, with_rsi,
)
from marketfold.operators.funding import rates_in_force
from marketfold.operators.options import rebuild_universe
from marketfold.operators.ranges import missing_bar_chunks
from marketfold.operators.trades import DEFAULT_ALLOW, trades_first_arrival
from marketfold.session import fresh_path, materialize
from marketfold.sinks import store
from marketfold.sources import funding, listings, tables
from marketfold.sources.klines import ARRIVAL, BAR_COLUMNS, closed_at_fetch, decode_positional_bars, landed_bars

STORED_BAR_COLUMNS = BAR_COLUMNS + ["date"]


def _series(spark, data_dir, market, interval, first_wins=False, tz=LOCAL_TZ) -> DataFrame:
    bars = landed_bars(tables.kline_responses(spark, data_dir), market, [interval])
    one = B.resolve_bars(bars, ["symbol", "open_time"], first_wins=first_wins)
    return one.withColumn("date", local_date("open_time", tz)).select(*STORED_BAR_COLUMNS)


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, "spot", "1h")


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, "spot", "1m", first_wins=True)


def quarter_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, "spot", "15m")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, "spot", "1d")


def perp_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, "perp", "1h")


def _stored(bars: DataFrame, target: str | None, name: str, first_wins: bool = False, series=(), partition_by=("date",)) -> DataFrame:
    """Merge the bars into the table at ``target`` (a new one under the work
    folder by default) and return it."""
    spark = bars.sparkSession
    target = target or fresh_path(spark, name)
    store.upsert_by_day(spark, bars, target, key=["symbol", *series, "open_time"], first_wins=first_wins,
                        partition_by=partition_by)
    return store.read_as(bars, target)


def hourly_bar_update(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hourly spot bars: closed bars only, the newest fetch winning; stored by
    local day, replacing only the days that received bars."""
    return _stored(hourly_bars(spark, data_dir), target, "bars-1h")


def minute_bar_update(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One-minute spot bars: a bar already stored is never replaced."""
    return _stored(minute_bars(spark, data_dir), target, "bars-1m", first_wins=True)


def quarter_hour_bar_update(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fifteen-minute spot bars: closed bars only, newest fetch winning."""
    return _stored(quarter_hour_bars(spark, data_dir), target, "bars-15m")


def daily_bar_update(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily spot bars (open 00:00 UTC, 08:00 local). A local date that the
    responses have bars of is replaced as a whole; other dates stay."""
    bars, target = daily_bars(spark, data_dir), target or fresh_path(spark, "bars-1d")
    store.write_by_day(bars, target, sort_by=["symbol"])
    return store.read_as(bars, target)


def perp_hourly_bar_update(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hourly perpetual bars, per symbol, newest fetch winning."""
    return _stored(perp_hourly_bars(spark, data_dir), target, "perp-bars-1h")


OPTION_BAR_COLUMNS = STORED_BAR_COLUMNS + ["interval"]


def option_bar_update(spark: SparkSession, data_dir: str, target: str | None = None, tz=LOCAL_TZ) -> DataFrame:
    """Option contract bars (1d, 1h) from keyed objects; error envelopes and
    incomplete items give nothing; the newest closed copy wins. Stored by
    interval and local day."""
    bars = landed_bars(tables.kline_responses(spark, data_dir), "option")
    one = B.resolve_bars(bars, ["symbol", "interval", "open_time"])
    out = one.withColumn("date", local_date("open_time", tz)).select(*OPTION_BAR_COLUMNS)
    return _stored(out, target, "option-bars", series=["interval"], partition_by=["interval", "date"])


def closed_bars(spark: SparkSession, data_dir: str, as_of: str = "2025-11-09 12:00:00", tz=LOCAL_TZ) -> DataFrame:
    """Spot bars of every interval that have closed by ``as_of``."""
    bars = landed_bars(tables.kline_responses(spark, data_dir), "spot", ["1d", "1h", "15m", "1m"])
    one = B.resolve_bars(bars, ["interval", "symbol", "open_time"])
    return B.closed_by(one, as_of).withColumn("date", local_date("open_time", tz)).select(*STORED_BAR_COLUMNS, "interval")


def bar_folder_merge_export(spark: SparkSession, data_dir: str, target: str | None = None, tz=LOCAL_TZ) -> DataFrame:
    """Every closed hourly spot bar copy, repeats included, ordered by open
    time, symbol and arrival, written as one CSV with a header."""
    bars = landed_bars(tables.kline_responses(spark, data_dir), "spot", ["1h"])
    dated, order = bars.withColumn("date", local_date("open_time", tz)), ["open_time", "symbol", *ARRIVAL]
    store.export_one_csv(dated, target or fresh_path(spark, "bars-1h-csv"), order, STORED_BAR_COLUMNS)
    return dated.orderBy(*order).select(*STORED_BAR_COLUMNS)


def build_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLCV bars at 1m, 15m, 1h and 1d from the deduplicated trades."""
    trades = trades_first_arrival(tables.spot_trades(spark, data_dir))
    return B.build_bars(trades)


def trade_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol at 1m, 15m, 1h and 1d from
    the deduplicated trades, the companion of ``build_bars``."""
    trades = trades_first_arrival(tables.spot_trades(spark, data_dir))
    return B.vwap_bars(trades)


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """15m, 1h and 1d bars rolled up from the stored one-minute bars."""
    return B.rollup_bars(minute_bars(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close change, gain and loss of the hourly spot bars."""
    bars = hourly_bars(spark, data_dir)
    out = _changes(bars, block_seconds_for("1h"))
    return out.select("symbol", "open_time", "close", "delta", "gain", "loss")


def wilder_average(spark: SparkSession, data_dir: str, period: int = 14) -> DataFrame:
    """Wilder means of hourly gains and losses at one period."""
    bars = hourly_bars(spark, data_dir).select("symbol", "open_time", "close")
    return _wilder(bars, period, "1h").select("symbol", "open_time", "avg_gain", "avg_loss")


def rsi_hourly(spark: SparkSession, data_dir: str, periods=HOURLY_RSI_PERIODS) -> DataFrame:
    """Hourly RSI at periods 12, 36 and 60 for every symbol."""
    bars = hourly_bars(spark, data_dir).select("symbol", "open_time", "close")
    return with_rsi(bars, periods, "h", "1h").select("symbol", "open_time", "close", *[f"rsi_{p}h" for p in periods])


def rsi_daily(spark: SparkSession, data_dir: str, periods=DAILY_RSI_PERIODS) -> DataFrame:
    """Daily RSI at periods 6, 12, 14 and 24 for every symbol."""
    bars = daily_bars(spark, data_dir).select("symbol", "open_time", "close")
    return with_rsi(bars, periods, "d", "1d").select("symbol", "open_time", "close", *[f"rsi_{p}d" for p in periods])


RSI_EXPORT_COLUMNS = STORED_BAR_COLUMNS + [
    "interval", "rsi_6d", "rsi_12d", "rsi_14d", "rsi_24d", "rsi_12h", "rsi_36h", "rsi_60h",
]


def rsi_export(spark: SparkSession, data_dir: str, symbols=DEFAULT_ALLOW, target: str | None = None) -> DataFrame:
    """Daily and hourly bars with RSI for six symbols, written as one CSV per
    symbol and interval (header, byte-order mark, ordered by open time).

    RSI runs on each symbol's whole series; the symbol filter is applied
    before it, which changes nothing because symbols are independent, and
    keeps the other symbols out of the scan-to-RSI path entirely.
    """
    parts = []
    for interval, periods, suffix, load in (
        ("1d", DAILY_RSI_PERIODS, "d", daily_bars),
        ("1h", HOURLY_RSI_PERIODS, "h", hourly_bars),
    ):
        bars = load(spark, data_dir).filter(F.col("symbol").isin(list(symbols)))
        parts.append(with_rsi(bars, periods, suffix, interval).withColumn("interval", F.lit(interval)))
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    out = out.select(*[F.col(c).cast("double").alias(c) if c.startswith("rsi_") else F.col(c) for c in RSI_EXPORT_COLUMNS])
    out = materialize(out)
    store.export_csv_by(out, target or fresh_path(spark, "rsi-csv"), by=["symbol", "interval"], order=["open_time"], bom=True)
    return out


# Bar series whose resume point is tracked: (market, interval).
TRACKED_SERIES = [("spot", "1h"), ("spot", "1m"), ("spot", "15m"), ("spot", "1d"), ("perp", "1h")]


def latest_bars(responses: DataFrame) -> DataFrame:
    """``last_time`` per tracked (market, interval, symbol): the open time of its
    latest closed bar. It is the same whichever copy of a bar wins, so only open
    times are read."""
    wanted = reduce(or_, [(F.col("market") == m) & (F.col("interval") == i) for m, i in TRACKED_SERIES])
    bars = closed_at_fetch(decode_positional_bars(responses.filter(wanted)))
    return bars.groupBy("market", "interval", "symbol").agg(F.max("open_time").alias("last_time"))


def resume_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (market, interval, symbol): the latest stored bar and the time the
    next download starts (one interval later); per symbol for trades, the
    latest trade time. Every symbol resumes on its own."""
    last = latest_bars(tables.kline_responses(spark, data_dir))
    last = last.withColumn("resume_at", plus_seconds("last_time", interval_seconds("interval")))
    trades = tables.spot_trades(spark, data_dir, ["symbol", "trade_time"]).groupBy("symbol").agg(
        F.max("trade_time").alias("last_time"))
    trades = trades.select(F.lit("spot").alias("market"), F.lit("trade").alias("interval"), "symbol",
                           "last_time", F.col("last_time").alias("resume_at"))
    return last.select("market", "interval", "symbol", "last_time", "resume_at").unionByName(trades)


def missing_bar_ranges(spark: SparkSession, data_dir: str, as_of="2025-11-10 00:00:00", chunk: int = 900) -> DataFrame:
    """Per symbol, the hourly bars after the latest stored one up to the last
    bar closed by ``as_of``, in request-sized chunks."""
    last = hourly_bars(spark, data_dir).groupBy("symbol").agg(F.max("open_time").alias("last_open"))
    return missing_bar_chunks(last, as_of, 3600, chunk)


def bar_download_plan(spark: SparkSession, data_dir: str, as_of="2025-11-12 00:00:00", tz=LOCAL_TZ) -> DataFrame:
    """Every spot, perpetual and option series' bars still to be downloaded by
    ``as_of``, in chunks of one request each. Chunks that an exercised contract
    did not live to see, or that lie before its start date, are left out."""
    key = ["market", "interval", "symbol"]
    responses = tables.kline_responses(spark, data_dir)
    options = landed_bars(responses, "option").groupBy(*key).agg(F.max("open_time").alias("last_time"))
    last = latest_bars(responses).unionByName(options).withColumnRenamed("last_time", "last_open")
    per_request = (F.when(F.col("interval") == "1d", 100)
                   .when((F.col("market") == "option") & (F.col("interval") == "1h"), 1488).otherwise(900))
    chunks = missing_bar_chunks(last, as_of, interval_seconds("interval"), per_request, key)
    universe = rebuild_universe(listings.option_listings(tables.listing_responses(spark, data_dir)))
    lives = universe.filter("is_history = 1").select(
        F.lit("option").alias("market"), "symbol", "exercise_expiry_date", "start_download_date")
    outside = ((local_date("first_open", tz) > F.col("exercise_expiry_date"))
               | (local_date("last_open", tz) < F.col("start_download_date")))
    return chunks.join(lives, ["market", "symbol"], "left").filter(~F.coalesce(outside, F.lit(False))).select(
        *key, "chunk", "first_open", "last_open", "bars")


def funding_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perpetual symbol and hour: its close against the spot close of the same
    symbol, and the funding rates in force at the end of the hour."""
    perp = perp_hourly_bars(spark, data_dir).select("symbol", "open_time", F.col("close").alias("perp_close"))
    spot = hourly_bars(spark, data_dir).select("symbol", "open_time", F.col("close").alias("spot_close"))
    rated = rates_in_force(perp, funding.landed_rates(tables.funding_responses(spark, data_dir)))
    basis = F.col("perp_close") - F.col("spot_close")
    spot_close = F.col("spot_close").cast("double")
    return rated.join(spot, ["symbol", "open_time"], "left").select(
        "symbol", "open_time", "perp_close", "spot_close", basis.alias("basis"),
        F.when(spot_close != 0, basis.cast("double") / spot_close).alias("basis_rate"), "venue_a_rate", "venue_b_rate")
