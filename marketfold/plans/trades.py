"""Trade jobs over the stored spot trade batches.

Stored batches may repeat a trade (overlapping pages, re-fetches, a path that
cut times to whole seconds). Every reader sees the deduplicated view: one row
per (symbol, trade_id), the first copy to arrive by (fetched_at, batch, pos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, local_date, local_text, parse_local_text, cut_to_millis
from marketfold.operators import aggtrades
from marketfold.operators import audit as A
from marketfold.operators import trades as T
from marketfold.operators.dedup import RESPONSE_ARRIVAL, TRADE_ARRIVAL, first_arrival, prefer_millis
from marketfold.operators.ranges import split_time_ranges as _split
from marketfold.plans.ingest import page_trades
from marketfold.session import fresh_path
from marketfold.sinks import store
from marketfold.sources import tables
from marketfold.sources.archive import import_trades

STORED_TRADE_COLUMNS = T.TRADE_COLUMNS + ["date"]


def _dedup(spark, data_dir, tz=LOCAL_TZ) -> DataFrame:
    return T.trades_first_arrival(tables.spot_trades(spark, data_dir), tz)


def trades_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated trade view with the local ``date``."""
    return _dedup(spark, data_dir)


def filter_symbols(spark: SparkSession, data_dir: str, allow=T.DEFAULT_ALLOW) -> DataFrame:
    """Trades of an allow-list, or of ``...USDT`` (not ``...:USDT``) symbols
    when the list is empty. The filter runs before deduplication, so the
    other symbols are never shuffled."""
    stored = T.filter_symbols(tables.spot_trades(spark, data_dir), allow)
    return T.trades_first_arrival(stored).select(*T.TRADE_COLUMNS)


def slice_time_range(spark: SparkSession, data_dir: str, start="2025-11-04 00:00:00",
                     end="2025-11-04 12:00:00") -> DataFrame:
    """Trades with start <= trade_time <= end, and their local date."""
    return T.first_arrival_in_range(tables.spot_trades(spark, data_dir), start, end).select(*STORED_TRADE_COLUMNS)


def _offset(tz: str):
    """A fixed ``+HH:MM`` / ``-HH:MM`` zone as a timedelta."""
    import datetime as dt
    sign = -1 if tz.startswith("-") else 1
    hh, mm = (int(x) for x in tz.lstrip("+-").split(":"))
    return sign * dt.timedelta(hours=hh, minutes=mm)


def _local_day_bounds(day, tz):
    """First and last instant (UTC text, microseconds) of a local date."""
    import datetime as dt
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time()) - _offset(tz)
    end = start + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
    return start.isoformat(sep=" "), end.isoformat(sep=" ")


def local_day_trades(spark: SparkSession, data_dir: str, day="2025-11-04", as_of=None, tz=LOCAL_TZ) -> DataFrame:
    """Trades of one local date, or of the local day before ``as_of`` (UTC).
    The day becomes an instant range, so the time filter reaches the scan."""
    if as_of:
        import datetime as dt
        local_now = dt.datetime.fromisoformat(str(as_of)) + _offset(tz)
        day = (local_now.date() - dt.timedelta(days=1)).isoformat()
    start, end = _local_day_bounds(day, tz)
    out = T.first_arrival_in_range(tables.spot_trades(spark, data_dir), start, end, tz)
    return out.filter(F.col("date") == F.lit(day).cast("date")).select(*STORED_TRADE_COLUMNS)


def trades_from_id(spark: SparkSession, data_dir: str, symbol="BTCUSDT", from_id: int = 0) -> DataFrame:
    """All trades of one symbol from an ID onward; no row cap."""
    stored = tables.spot_trades(spark, data_dir).filter(
        (F.col("symbol") == F.lit(symbol)) & (F.col("trade_id") >= F.lit(from_id)))
    return T.trades_first_arrival(stored).select(*STORED_TRADE_COLUMNS)


def latest_trades(spark: SparkSession, data_dir: str, n: int = 1000, target: str | None = None) -> DataFrame:
    """The n highest trade IDs of each symbol (all when fewer), millisecond
    times kept, appended to ``target`` as a new batch."""
    from pyspark.sql import Window
    w = Window.partitionBy("symbol").orderBy(F.col("trade_id").desc())
    out = _dedup(spark, data_dir).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return store.store_batch(out.select(*STORED_TRADE_COLUMNS), target or fresh_path(spark, "latest-trades"))


def _split_at(spark, data_dir, cutoff):
    stored = tables.spot_trades(spark, data_dir)
    c = F.lit(cutoff).cast("timestamp")
    return stored.filter(F.col("fetched_at") < c), stored.filter(F.col("fetched_at") >= c)


def _beyond_stored(old: DataFrame, incoming: DataFrame) -> DataFrame:
    ids = A.max_trade_id(old)
    joined = incoming.join(ids, "symbol", "left")
    return joined.filter(F.col("max_id").isNull() | (F.col("trade_id") > F.col("max_id")))


def new_rows_since(spark: SparkSession, data_dir: str, cutoff="2025-11-05 00:00:00") -> DataFrame:
    """Incoming trades (fetched at or after ``cutoff``) beyond each symbol's
    highest stored ID, or all when nothing is stored; first copy wins."""
    old, incoming = _split_at(spark, data_dir, cutoff)
    fresh = _beyond_stored(old, incoming)
    one = first_arrival(fresh, ["symbol", "trade_id"], TRADE_ARRIVAL)
    return one.select(*T.TRADE_COLUMNS, "max_id")


def trade_history_resume(spark: SparkSession, data_dir: str, cutoff="2025-11-05 00:00:00",
                         target: str | None = None) -> DataFrame:
    """Stored trades plus the incoming ones beyond the stored maximum ID per
    symbol, deduplicated with stored rows winning. Only keys that ``target`` lacks
    are appended to its local-date partitions."""
    old, incoming = _split_at(spark, data_dir, cutoff)
    fresh = _beyond_stored(old, incoming).drop("max_id")
    both = old.unionByName(fresh)
    out = T.trades_first_arrival(both).select(*STORED_TRADE_COLUMNS)
    target = target or fresh_path(spark, "trade-history")
    store.append_new_keys(spark, out, target, ["symbol", "trade_id"], sort_by=["symbol", "trade_id"])
    return store.read_as(out, target)


def trade_range_download(spark: SparkSession, data_dir: str, start="2025-11-03 00:00:00",
                         end="2025-11-05 23:59:59.999", target: str | None = None, report: str | None = None,
                         threshold: int = 1000) -> DataFrame:
    """All deduplicated trades in a closed range, appended to ``target`` as one new
    batch. ``report`` gets a folder ``coverage`` (missing head or tail per symbol) and
    a folder ``id_gaps`` (ID jumps over ``threshold``) of the same rows."""
    found = T.first_arrival_in_range(tables.spot_trades(spark, data_dir), start, end).select(*STORED_TRADE_COLUMNS)
    out = store.store_batch(found, target or fresh_path(spark, "trade-range"))
    report = report or fresh_path(spark, "trade-range-report")
    store.write_report(A.coverage_check(out, start, end), "trade range coverage", f"{report}/coverage")
    store.write_report(A.id_gaps(out, threshold), "trade range ID gaps", f"{report}/id_gaps")
    return out


def compact_trades_by_symbol(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every stored batch folded into one deduplicated set, sorted by symbol
    and trade ID, and written to ``target`` (sources are untouched)."""
    out = _dedup(spark, data_dir).select(*STORED_TRADE_COLUMNS)
    target = target or fresh_path(spark, "trades-by-symbol")
    store.compact(out, target)
    return store.read_as(out, target).orderBy("symbol", "trade_id")


DAY_RECUT_COLUMNS = STORED_TRADE_COLUMNS + ["time_text"]


def day_recut(spark: SparkSession, data_dir: str, target: str | None = None, report: str | None = None,
              tz=LOCAL_TZ) -> DataFrame:
    """Trades recut into local days: per (symbol, trade_id) the copy with
    millisecond time text wins, then the first to arrive; the time is
    re-read from that text and rows whose text does not parse are dropped.
    The rows are written by local date to ``target``, a new location; ``report``
    tells which days are complete."""
    stored = tables.spot_trades(spark, data_dir)
    parsed = stored.withColumn("_t", parse_local_text("time_text", tz)).filter(F.col("_t").isNotNull())
    one = prefer_millis(parsed, ["symbol", "trade_id"], "time_text")
    out = one.withColumn("trade_time", F.col("_t")).withColumn("date", local_date("_t", tz)).select(*DAY_RECUT_COLUMNS)
    target = target or fresh_path(spark, "day-recut")
    store.write_by_day(out, target, sort_by=["symbol", "trade_id"])
    days = store.read_as(out, target)
    store.write_report(A.day_completeness(days), "day-recut-report", report)
    return days


def trade_history_repair(spark: SparkSession, data_dir: str, target: str | None = None, report: str | None = None,
                         tz=LOCAL_TZ) -> DataFrame:
    """The stored trades and, where an ID is missing, the trade from a landed page or
    else from a daily archive; ``source`` tells which. Rows are never mixed.

    Only the added trades are written, to ``target`` by local date, and only those
    that it lacks, so that loading the same pages again adds nothing. ``report``
    counts the trades that this run adds per symbol, date and source."""
    stored = tables.spot_trades(spark, data_dir)
    pages = page_trades(spark, data_dir).withColumn("source", F.lit("page"))
    lines = import_trades(tables.archive_lines(spark, data_dir)).filter("trade_id is not null")
    lines = lines.withColumn("source", F.lit("archive"))
    key = ["symbol", "trade_id"]
    landed = pages.unionByName(lines, allowMissingColumns=True)
    landed = store.not_stored(landed, stored.select(*key), key)
    # Pages before archives; within one of them, the first to arrive or the lowest line.
    best = first_arrival(landed, key, [F.col("source") == "archive", *RESPONSE_ARRIVAL, "line_id"])
    new = best.select(*T.TRADE_COLUMNS, local_date("trade_time", tz).alias("date"), "source")
    target = target or fresh_path(spark, "trades-added")
    added = store.append_new_keys(spark, new, target, key, sort_by=key)
    store.write_report(added.groupBy("symbol", "date", "source").agg(F.count(F.lit(1)).alias("trades")), "trades-added-report", report)
    kept = T.trades_first_arrival(stored, tz).select(*STORED_TRADE_COLUMNS, F.lit("stored").alias("source"))
    # A trade added by an earlier run may have reached the stored table since.
    return kept.unionByName(store.not_stored(store.read_as(new, target), stored.select(*key), key))


def localize_times(spark: SparkSession, data_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """Local date, millisecond local text and compact stamps of trade times."""
    t = _dedup(spark, data_dir, tz)
    return t.select(
        "symbol", "trade_id",
        local_date("trade_time", tz).alias("local_date"),
        local_text("trade_time", "yyyy-MM-dd HH:mm:ss.SSS", tz).alias("local_text"),
        local_text("trade_time", "yyyyMMdd_HHmmss", tz).alias("stamp"),
        local_text("trade_time", "yyyyMMdd_HHmmssSSS", tz).alias("stamp_ms"),
    )


def normalize_times(spark: SparkSession, data_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """Mixed time values as instants: archive epoch numbers (unit decided per
    value) and stored local wall-clock text, each cut to milliseconds."""
    from marketfold.functions.times import epoch_any_unit
    from marketfold.sources.archive import line_fields, time_number
    lines = line_fields(tables.archive_lines(spark, data_dir))
    raw_num = F.get(F.col("_f"), 4)
    arch = lines.select(
        F.lit("archive_lines").alias("source"), F.col("line_id").cast("string").alias("ref"),
        raw_num.alias("raw"), epoch_any_unit(time_number(raw_num)).alias("instant"),
    )
    stored = tables.spot_trades(spark, data_dir, ["batch", "pos", "time_text"])
    text = stored.select(
        F.lit("spot_trades").alias("source"), F.concat_ws(":", "batch", F.col("pos").cast("string")).alias("ref"),
        F.col("time_text").alias("raw"), cut_to_millis(parse_local_text("time_text", tz)).alias("instant"),
    ).dropDuplicates(["source", "ref"])
    return arch.unionByName(text)


# --- audits -----------------------------------------------------------------

def max_trade_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest stored trade ID per symbol (a one-column scan)."""
    return A.max_trade_id(tables.spot_trades(spark, data_dir, ["symbol", "trade_id"]))


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last time per symbol, and the stored-file span label."""
    return A.time_extent(_dedup(spark, data_dir))


def trade_count_24h(spark: SparkSession, data_dir: str, as_of="2025-11-09 00:00:00") -> DataFrame:
    """Trades per symbol in the 24 hours up to ``as_of``; every stored
    symbol appears, with zero when it has no trade in the window."""
    import datetime as dt
    end = dt.datetime.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=1)
    stored = tables.spot_trades(spark, data_dir)
    window = T.first_arrival_in_range(stored, start.isoformat(sep=" "), end.isoformat(sep=" "))
    counts = A.trade_count_window(window, as_of)
    symbols = stored.select("symbol").distinct()
    return symbols.join(counts, "symbol", "left").select(
        "symbol", F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"))


def coverage_check(spark: SparkSession, data_dir: str, start="2025-11-03 00:00:00",
                   end="2025-11-05 23:59:59.999") -> DataFrame:
    """Missing head or tail of the trades against a requested range."""
    return A.coverage_check(T.first_arrival_in_range(tables.spot_trades(spark, data_dir), start, end), start, end)


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each symbol's local day runs from second 00:00:00 to 23:59:59."""
    return A.day_completeness(_dedup(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after deduplication per symbol."""
    return A.duplicate_report(tables.spot_trades(spark, data_dir, ["symbol", "trade_id"]))


def id_gaps(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Trade ID jumps above ``threshold`` per symbol, with the largest jump."""
    return A.id_gaps(_dedup(spark, data_dir), threshold)


def split_time_ranges(spark: SparkSession, data_dir: str, width_seconds: int = 3600) -> DataFrame:
    """Each symbol's trade span cut into closed one-hour download ranges."""
    spans = _dedup(spark, data_dir).groupBy("symbol").agg(
        F.min("trade_time").alias("span_start"), F.max("trade_time").alias("span_end"))
    return _split(spans, width_seconds)


def build_agg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades as runs of equal time, price and side."""
    return aggtrades.build_agg_trades(_dedup(spark, data_dir))


def agg_trade_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Aggregate trades kept in ``target`` and brought up to the stored trades.

    Only trades beyond each symbol's last stored ID are aggregated; a run that was the last
    one may go on with them, and is then appended again as a whole; stored files never change."""
    target = target or fresh_path(spark, "agg-trades")
    trades = _dedup(spark, data_dir)
    stored = store.read_if_exists(spark, target)
    if stored is None:
        new = aggtrades.build_agg_trades(trades)
    else:
        last = stored.groupBy("symbol").agg(F.max_by(F.struct(*aggtrades.RUN_COLUMNS), "last_trade_id").alias("_run")).select("_run.*")
        new = aggtrades.later_runs(last, trades)
    new.write.mode("append").parquet(target)
    return aggtrades.latest_runs(store.read_as(new, target))
