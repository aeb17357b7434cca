"""RSI kept current from landed bar responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, local_date
from marketfold.operators.bars import resolve_bars
from marketfold.operators.dedup import RESPONSE_ARRIVAL
from marketfold.operators.indicators import DAILY_RSI_PERIODS, HOURLY_RSI_PERIODS, block_of
from marketfold.operators.running_rsi import RUNNING, continue_rsi, span_seconds
from marketfold.session import fresh_path, materialize
from marketfold.sinks import store
from marketfold.sources.klines import landed_bars
from marketfold.streaming.jobs import landing_stream, run_stream

PERIODS = {"1h": HOURLY_RSI_PERIODS, "1d": DAILY_RSI_PERIODS}
SERIES = ["interval", "symbol"]
BARS = (
    "interval string, symbol string, open_time timestamp, close decimal(18,8), "
    "fetched_at timestamp, response_id bigint, pos int, date date, rsi map<int,double>"
)
BAR_COLUMNS = [field.split(" ")[0] for field in BARS.split(", ")]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if store.read_if_exists(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def rsi_batch_writer(spark: SparkSession, target: str, tz: str = LOCAL_TZ):
    """Brings the RSI of the series in each micro-batch up to date.

    ``target`` holds ``bars``, by interval and local date, and ``running``, the averages at
    the end of each span. A series goes on from its last averages before the earliest bar
    that landed, and only stored bars after these are read. Averages are written before
    bars, and those before the earliest landed bar never change, so a repeated micro-batch
    starts from the same ones and finishes what a lost one began.
    """
    bars_at, running_at = f"{target}/bars", f"{target}/running"

    def handle(batch: DataFrame, _epoch: int) -> None:
        landed = resolve_bars(landed_bars(batch, "spot", PERIODS), [*SERIES, "open_time"])
        new = materialize(landed.withColumn("date", local_date("open_time", tz)).select(*BAR_COLUMNS[:-1]))
        first = new.groupBy(*SERIES).agg(F.min("open_time").alias("first"))
        running = _stored(spark, running_at, f"interval string, {RUNNING}").join(first, SERIES).filter("open_time < first")
        running = materialize(running.groupBy(*SERIES, "period").agg(F.max_by(F.struct(*running.columns), "open_time").alias("r")).select("r.*").drop("first"))

        # without earlier averages a series has no bar before the span of its first landed one
        width = reduce(lambda other, i: F.when(F.col("interval") == i, span_seconds(i)).otherwise(other), PERIODS, F.lit(None))
        opening = F.timestamp_seconds(F.floor(F.unix_seconds("first") / width) * width - 1)
        reached = running.groupBy(*SERIES).agg(F.max("open_time").alias("reached"))
        resume = materialize(first.join(reached, SERIES, "left").select(*SERIES, F.coalesce("reached", opening).alias("after")))
        oldest = {r["interval"]: r["date"] for r in resume.groupBy("interval").agg(local_date(F.min("after"), tz).alias("date")).collect()}
        if not oldest:
            return
        recent = reduce(lambda a, b: a | b, [(F.col("interval") == i) & (F.col("date") >= F.lit(d)) for i, d in oldest.items()])
        old = _stored(spark, bars_at, BARS).filter(recent).join(resume, SERIES).filter("open_time > after")
        later = materialize(resolve_bars(old.select(*new.columns).unionByName(new), [*SERIES, "open_time"]))

        parts = [continue_rsi(later.filter(F.col("interval") == i), running.filter(F.col("interval") == i), PERIODS[i], i) for i in oldest]
        ends = reduce(DataFrame.unionByName, [e.withColumn("interval", F.lit(i)) for i, (_, e) in zip(oldest, parts)])
        store.upsert_by_day(spark, ends, running_at, [*SERIES, "period", "span"], first_wins=False, partition_by=["interval", "span"])
        rows = reduce(DataFrame.unionByName, [bars for bars, _ in parts])
        store.upsert_by_day(spark, rows, bars_at, [*SERIES, "open_time"], first_wins=False, partition_by=["interval", "date"])
    return handle


def stream_rsi(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None,
               name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed bar responses keep the hourly and daily RSI of every spot symbol current: one
    row per bar and period, equal to a run over the whole history however the responses
    were cut into micro-batches. A late or restated bar changes its series from there on."""
    target = target or fresh_path(spark, "rsi")
    checkpoint = checkpoint or fresh_path(spark, "rsi-checkpoint")
    run_stream(landing_stream(spark, data_dir, "kline_responses", name_glob, max_files), rsi_batch_writer(spark, target), checkpoint)
    return _stored(spark, f"{target}/bars", BARS).select("interval", "symbol", "open_time", F.explode("rsi").alias("period", "rsi"))
