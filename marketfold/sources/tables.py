"""Readers for the stored and landed tables of a table folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
select only the columns a job needs so that the scan is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    use_utc(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def spot_trades(spark, data_dir, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "spot_trades", columns)


def archive_lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "archive_lines")


def kline_responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "kline_responses")


def market_responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "market_responses")


def funding_responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "funding_responses")


def listing_responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "listing_responses")


def symbol_list_files(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "symbol_list_files")


def trade_responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "trade_responses")


def legacy_bar_files(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "legacy_bar_files")


def probes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "probes")
