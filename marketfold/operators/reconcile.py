"""Reconcile archive trades with downloaded trades per symbol and UTC day.

Both sides are brought to one row per (symbol, day, trade_id) and matched
with a single full outer join on that key; the summary, the one-sided IDs,
the shared IDs and the differing rows are all read off the joined table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.sources.archive import DAILY_NAME

COMPARED = ["price", "qty", "quote_qty", "trade_time", "is_buyer_maker", "is_best_match"]


def archive_side(archive_trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id), the lowest line_id winning; rows with a
    null trade ID are ignored. ``day`` is the UTC day in the file name."""
    a = archive_trades.filter(F.col("trade_id").isNotNull())
    w = Window.partitionBy("symbol", "trade_id").orderBy("line_id")
    one = a.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    day = F.try_to_date(F.regexp_extract("file_name", DAILY_NAME, 2), "yyyy-MM-dd")
    return one.select("symbol", day.alias("day"), "trade_id", *COMPARED)


def api_side(trades: DataFrame, covered: DataFrame) -> DataFrame:
    """Downloaded trades of the UTC days that the symbol's archive files
    cover; ``covered`` holds (symbol, day)."""
    t = trades.withColumn("day", F.to_date("trade_time"))
    return t.join(covered.select("symbol", "day").distinct(), ["symbol", "day"], "left_semi").select(
        "symbol", "day", "trade_id", *COMPARED)


def matched(archive: DataFrame, api: DataFrame) -> DataFrame:
    """Full outer join on (symbol, day, trade_id) with ``a_`` and ``b_``
    columns, presence flags and per-column difference flags (null-safe)."""
    a = archive.select("symbol", "day", "trade_id", F.lit(True).alias("_in_a"),
                       *[F.col(c).alias("a_" + c) for c in COMPARED])
    b = api.select("symbol", "day", "trade_id", F.lit(True).alias("_in_b"),
                   *[F.col(c).alias("b_" + c) for c in COMPARED])
    j = a.join(b, ["symbol", "day", "trade_id"], "full_outer")
    j = j.withColumn("in_a", F.coalesce("_in_a", F.lit(False))).withColumn("in_b", F.coalesce("_in_b", F.lit(False)))
    for c in COMPARED:
        j = j.withColumn("d_" + c, ~F.col("a_" + c).eqNullSafe(F.col("b_" + c)))
    return j.drop("_in_a", "_in_b")


def summary(m: DataFrame) -> DataFrame:
    both = F.col("in_a") & F.col("in_b")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | F.col("d_" + c)
    g = m.groupBy("symbol", "day").agg(
        F.count_if("in_a").alias("left_count"),
        F.count_if("in_b").alias("right_count"),
        F.count_if(both).alias("_shared"),
        F.count_if(both & differs).alias("_differ"),
    ).filter(F.col("left_count") > 0)
    count_match = F.col("left_count") == F.col("right_count")
    id_match = count_match & (F.col("_shared") == F.col("left_count"))
    data_match = (F.col("_shared") > 0) & (F.col("_differ") == 0)
    return g.select(
        "symbol", "day", "left_count", "right_count",
        (F.col("left_count") - F.col("right_count")).alias("count_diff"),
        count_match.alias("count_match"), id_match.alias("id_match"), data_match.alias("data_match"),
        (count_match & id_match & data_match).alias("overall_match"),
    )


def _lowest(df: DataFrame, part, n: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy("trade_id")
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def one_sided(m: DataFrame, n: int = 100) -> DataFrame:
    side = F.when(F.col("in_a") & ~F.col("in_b"), F.lit("only_archive")).when(
        F.col("in_b") & ~F.col("in_a"), F.lit("only_api"))
    s = m.withColumn("side", side).filter(F.col("side").isNotNull()).select("symbol", "day", "side", "trade_id")
    return _lowest(s, ["symbol", "day", "side"], n)


def shared(m: DataFrame) -> DataFrame:
    return m.filter(F.col("in_a") & F.col("in_b")).select(
        "symbol", "day", "trade_id", "a_price", "b_price", "a_qty", "b_qty", "a_trade_time", "b_trade_time")


def differing(m: DataFrame, n: int = 100) -> DataFrame:
    names = F.concat_ws(",", *[F.when(F.col("d_" + c), F.lit(c)) for c in COMPARED])
    d = m.filter(F.col("in_a") & F.col("in_b")).withColumn("differs", names).filter(F.col("differs") != "")
    return _lowest(d.select("symbol", "day", "trade_id", "differs"), ["symbol", "day"], n)
