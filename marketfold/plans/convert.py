"""Dataset conversion between CSV, Feather and Parquet, and legacy file reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketfold import schemas
from marketfold.operators.conform import BAR_ALIASES, BAR_DROPPED, TRADE_ALIASES, conform
from marketfold.plans.bars import STORED_BAR_COLUMNS, hourly_bars
from marketfold.session import fresh_path
from marketfold.sinks import store
from marketfold.sources.feather import scan_feather

FORMATS = ("csv", "feather", "parquet")
CSV_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_dataset(df: DataFrame, target: str, fmt: str, by: str = "date", order=None) -> None:
    """Write ``df`` in ``fmt`` in one folder per value of ``by``.

    With ``order`` the rows are range-partitioned and sorted by
    ``(by, *order)``, so a busy value is split over several tasks and files
    instead of landing in one; without it each task writes what it holds."""
    if order:
        keys = [by, *order]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    if fmt == "parquet":
        df.write.mode("errorifexists").partitionBy(by).parquet(target)
    elif fmt == "csv":
        (df.write.mode("errorifexists").partitionBy(by).option("header", True)
           .option("timestampFormat", CSV_MICROS).csv(target))
    elif fmt == "feather":
        store.write_feather_by(df, target, by).count()
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")


def read_dataset(spark: SparkSession, path: str, fmt: str, schema: StructType, by: str = "date") -> DataFrame:
    """Read a dataset written by ``write_dataset`` back with ``schema``."""
    cols = schema.fieldNames()
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).select(*cols)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("timestampFormat", CSV_MICROS)
                .csv(path).select(*cols))
    body = StructType([f for f in schema.fields if f.name != by])
    rows = scan_feather(spark, path, body)
    value = F.regexp_extract("_path", rf"/{by}=([^/]+)/", 1).cast(schema[by].dataType)
    return rows.withColumn(by, value).select(*cols)


def round_trip_differences(original: DataFrame, back: DataFrame) -> DataFrame:
    """Rows that are on one side only (multiset difference both ways)."""
    return original.exceptAll(back).unionByName(back.exceptAll(original))


def convert_dataset(spark: SparkSession, df: DataFrame, target: str, fmt: str, schema: StructType,
                    order=None) -> DataFrame:
    """Write ``df`` as ``fmt`` and read it back; fails when the round trip
    loses or changes any row."""
    write_dataset(df, target, fmt, order=order)
    back = read_dataset(spark, target, fmt, schema)
    bad = round_trip_differences(df.select(*schema.fieldNames()), back).limit(1).count()
    if bad:
        raise ValueError(f"round trip through {fmt} changed rows under {target}")
    return back


def dataset_conversion(spark: SparkSession, data_dir: str, fmt: str = "feather", target: str | None = None) -> DataFrame:
    """The stored hourly bar table written as CSV, Feather or Parquet, one
    file set per local date, and read back after a round-trip check."""
    bars = hourly_bars(spark, data_dir).select(*STORED_BAR_COLUMNS)
    target = target or fresh_path(spark, f"hourly-bars-{fmt}")
    return convert_dataset(spark, bars, target, fmt, schemas.STORED_BARS, order=("open_time", "symbol"))


def read_legacy_trades(spark: SparkSession, folder: str, symbol: str | None = None, fetched_at=None) -> DataFrame:
    """Legacy trade Feather files conformed to the trade schema; the file name
    and row position are kept as arrival order (``_file``, ``_pos``)."""
    raw = scan_feather(spark, folder)
    return conform(raw, schemas.TRADES, TRADE_ALIASES, symbol, fetched_at)


def read_legacy_bars(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """Legacy bar Feather files conformed to the bar schema."""
    raw = scan_feather(spark, folder)
    return conform(raw, schemas.BARS, BAR_ALIASES, symbol, dropped=BAR_DROPPED)
