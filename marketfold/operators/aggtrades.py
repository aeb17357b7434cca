"""Aggregate trades built from trades: runs of successive trades (in ID
order per symbol) with equal time, price and side, nulls equal to nulls.

Runs can be joined: two that follow each other with equal values are one. So trades are
numbered inside ID buckets, buckets are joined at their edges, and a stored run goes on
with the trades of a later load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.parse import QTY
from marketfold.operators.sequence import ID_BUCKET, bucket_of

RUN_FIELDS = ["trade_time", "price", "is_buyer_maker"]
RUN_COLUMNS = ["symbol", "run_no", "first_trade_id", "last_trade_id", "trade_time", "price", "qty", "is_buyer_maker", "trades"]


def _single(trades: DataFrame) -> DataFrame:
    """Every trade as a run of its own."""
    return trades.select("symbol", F.col("trade_id").alias("first_trade_id"), F.col("trade_id").alias("last_trade_id"),
                         *RUN_FIELDS, "qty", F.lit(1).cast("bigint").alias("trades"))


def join_runs(runs: DataFrame, width: int = ID_BUCKET) -> DataFrame:
    """``runs`` with successive ones of equal values joined, and numbered from 1 per symbol.

    A busy symbol is spread over buckets of ``width`` IDs; only a row per bucket is
    ordered over the whole symbol."""
    value = F.struct(*RUN_FIELDS)
    inside = Window.partitionBy("symbol", "_bk").orderBy("first_trade_id")
    parts = runs.withColumn("_bk", bucket_of(F.col("first_trade_id"), width))
    parts = parts.withColumn("_starts", (~F.lag(value).over(inside).eqNullSafe(value)).cast("int"))
    parts = parts.withColumn("_n", F.sum("_starts").over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    edges = parts.groupBy("symbol", "_bk").agg(
        F.max("_n").alias("_runs"), F.min_by(value, "first_trade_id").alias("_first"), F.max_by(value, "first_trade_id").alias("_last"))
    over_buckets = Window.partitionBy("symbol").orderBy("_bk")
    # 1 if the bucket's first run is the last one of the bucket before.
    edges = edges.withColumn("_goes_on", F.lag("_last").over(over_buckets).eqNullSafe(F.col("_first")).cast("int"))
    before = F.sum(F.col("_runs") - F.col("_goes_on")).over(over_buckets.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select("symbol", "_bk", (F.coalesce(before, F.lit(0)) - F.col("_goes_on")).alias("_base"))

    numbered = parts.join(edges, ["symbol", "_bk"], "left").withColumn("run_no", F.col("_base") + F.col("_n"))
    return numbered.groupBy("symbol", "run_no").agg(
        F.min("first_trade_id").alias("first_trade_id"),
        F.max("last_trade_id").alias("last_trade_id"),
        F.min_by("trade_time", "first_trade_id").alias("trade_time"),
        F.min_by("price", "first_trade_id").alias("price"),
        F.sum("qty").cast(QTY).alias("qty"),
        F.min_by("is_buyer_maker", "first_trade_id").alias("is_buyer_maker"),
        F.sum("trades").alias("trades"),
    ).select(*RUN_COLUMNS)


def build_agg_trades(trades: DataFrame, width: int = ID_BUCKET) -> DataFrame:
    return join_runs(_single(trades), width)


def later_runs(last: DataFrame, trades: DataFrame, width: int = ID_BUCKET) -> DataFrame:
    """The runs that ``trades`` add to stored ones, of which ``last`` is each symbol's last.

    Trades up to that run's last ID are passed over. A last run that goes on comes out
    again, with its number and first ID and all its trades."""
    reached = last.select("symbol", F.col("last_trade_id").alias("_reached"), (F.col("run_no") - 1).alias("_before"))
    fresh = trades.join(reached, "symbol", "left").filter("_reached is null or trade_id > _reached")
    runs = join_runs(last.drop("run_no").unionByName(_single(fresh)), width).join(reached, "symbol", "left")
    grown = runs.filter("_reached is null or last_trade_id > _reached")
    return grown.withColumn("run_no", F.col("run_no") + F.coalesce("_before", F.lit(0))).select(*RUN_COLUMNS)


def latest_runs(stored: DataFrame) -> DataFrame:
    """One row per run of a table to which runs that went on were appended again."""
    rest = [c for c in RUN_COLUMNS if c not in ("symbol", "run_no")]
    newest = stored.groupBy("symbol", "run_no").agg(F.max_by(F.struct(*rest), "last_trade_id").alias("_run"))
    return newest.select("symbol", "run_no", "_run.*")
