"""Streams equal their batch forms and survive restarts; writers round-trip."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketfold.operators.bars import build_bars
from marketfold.operators.trades import trades_first_arrival
from marketfold.plans import bars as bar_jobs
from marketfold.plans import convert, ingest, trades
from marketfold.sinks import store
from marketfold.sources import feather, tables
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def _landing(spark, scratch, name, parts, order_by):
    """Split one table into several landing files in arrival order."""
    df = tables.read_table(spark, SF, name)
    folder = os.path.join(scratch, "landing")
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order_by)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}-{i:03d}")
    return folder


def test_stored_keys_are_known_in_any_partition(spark, scratch):
    target, schema = f"{scratch}/t", "symbol string, trade_id long, price int, date date"

    def append(*rows):
        store.append_new_keys(spark, spark.createDataFrame(rows, schema), target, ["symbol", "trade_id"], sort_by=["symbol", "trade_id"])

    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    append(("A", 1, 10, first), ("A", 2, 20, None), ("A", None, 30, first))
    append(("A", 1, 11, second), ("A", 2, 21, None), ("A", None, 31, None), ("B", 1, 40, second))
    assert sorted(r["price"] for r in spark.read.parquet(target).collect()) == [10, 20, 30, 40]


def test_rollup_from_minutes_equals_direct_build(spark):
    t = trades.trades_first_arrival(spark, SF).filter(F.col("price").isNotNull())
    built = build_bars(t)
    for iv, secs in (("15m", 900), ("1h", 3600), ("1d", 86400)):
        direct = t.groupBy("symbol", F.timestamp_seconds(F.floor(F.unix_seconds("trade_time") / secs) * secs).alias("open_time")).agg(
            F.min_by("price", "trade_id").alias("open"), F.max_by("price", "trade_id").alias("close"),
            F.sum("qty").cast("decimal(26,8)").alias("volume"), F.count(F.lit(1)).alias("trade_count"))
        mine = built.filter(F.col("interval") == iv).select("symbol", "open_time", "open", "close", "volume", "trade_count")
        assert_same(spark_rows(mine), spark_rows(direct), iv)


@pytest.mark.parametrize("fmt", ["csv", "feather", "parquet"])
def test_dataset_conversion_round_trip(spark, scratch, fmt):
    back = convert.dataset_conversion(spark, SF, fmt=fmt, target=f"{scratch}/{fmt}")
    assert_same(spark_rows(back), spark_rows(bar_jobs.hourly_bar_update(spark, SF)), fmt)


def test_hourly_update_store_is_idempotent(spark, scratch):
    target = f"{scratch}/hourly"
    first = spark_rows(bar_jobs.hourly_bar_update(spark, SF, target=target))
    second = spark_rows(bar_jobs.hourly_bar_update(spark, SF, target=target))
    assert first == second == spark_rows(bar_jobs.hourly_bar_update(spark, SF))


def test_trade_history_resume_append_is_idempotent(spark, scratch):
    target = f"{scratch}/trades"
    a = spark_rows(trades.trade_history_resume(spark, SF, target=target))
    b = spark_rows(trades.trade_history_resume(spark, SF, target=target))
    assert a == b == spark_rows(trades.trade_history_resume(spark, SF))


def test_option_trade_merge_keeps_stored_rows(spark, scratch):
    target = f"{scratch}/opt"
    a = spark_rows(ingest.option_trade_update(spark, SF, target=target))
    b = spark_rows(ingest.option_trade_update(spark, SF, target=target))
    assert a == b


def test_exports_write_files(spark, scratch):
    bar_jobs.rsi_export(spark, SF, target=f"{scratch}/rsi")
    files = [os.path.join(r, f) for r, _, fs in os.walk(f"{scratch}/rsi") for f in fs if f.endswith(".csv")]
    assert files
    with open(files[0], "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    ingest.funding_history_load(spark, SF, target=f"{scratch}/funding")
    files = [os.path.join(r, f) for r, _, fs in os.walk(f"{scratch}/funding") for f in fs if f.endswith(".csv")]
    with open(files[0], "rb") as fh:
        assert fh.read(3) != b"\xef\xbb\xbf"
    bar_jobs.bar_folder_merge_export(spark, SF, target=f"{scratch}/merged")
    with pytest.raises(Exception):
        bar_jobs.bar_folder_merge_export(spark, SF, target=f"{scratch}/merged")


def test_feather_folders_keep_the_columns_of_every_readable_file(spark, scratch):
    a = spark.createDataFrame([("x", 1)], "day string, n int")
    b = spark.createDataFrame([("y", 2, "late")], "day string, n int, note string")
    for df in (a, b):  # paths with a scheme but no host, as Spark itself reports them
        assert store.write_feather_by(df, f"file:{scratch}/f", "day").count() == 1
    with open(f"{scratch}/f/a-broken.feather", "wb") as file:  # deliberately no Feather file
        file.write(b"broken")
    got = feather.scan_feather(spark, f"{scratch}/f").select("n", "note").orderBy("n").collect()
    assert [tuple(r) for r in got] == [(1, None), (2, "late")]
