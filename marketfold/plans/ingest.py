"""Ingest jobs: landed responses, archives and symbol lists to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.times import LOCAL_TZ, local_date
from marketfold.operators.dedup import RESPONSE_ARRIVAL, first_arrival
from marketfold.operators.depth import book_imbalance, liquidity_bands
from marketfold.operators.funding import daily_funding_summary
from marketfold.operators.options import daily_option_volume
from marketfold.session import fresh_path, materialize
from marketfold.sinks import store
from marketfold.sources import archive, funding, legacy_bars, listings, market, symbol_lists, tables


def agg_trades(spark: SparkSession, data_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """Aggregate-trade pages decoded and deduplicated on (symbol, agg_id),
    first copy winning."""
    dec = market.decode_agg_trades(tables.market_responses(spark, data_dir))
    one = first_arrival(dec, ["symbol", "agg_id"], RESPONSE_ARRIVAL)
    return one.select(*market.AGG_TRADE_COLUMNS, local_date("trade_time", tz).alias("date"))


def agg_trade_download(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed aggregate trades added to the table at ``target``, stored by local date."""
    out, target = agg_trades(spark, data_dir), target or fresh_path(spark, "agg-trades")
    store.append_new_keys(spark, out, target, ["symbol", "agg_id"], sort_by=["symbol", "agg_id"])
    return store.read_as(out, target)


def daily_trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and local day: aggregate-trade rows and the trades they cover."""
    a = agg_trades(spark, data_dir)
    return a.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("agg_rows"),
        F.sum(F.col("last_trade_id") - F.col("first_trade_id") + 1).alias("trades"),
    )


def option_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option trade pages decoded with signed quantities, one row per (symbol,
    trade_id), first copy winning; an unreadable ID is null."""
    dec = market.decode_option_trades(tables.market_responses(spark, data_dir))
    one = first_arrival(dec, ["symbol", "trade_id"], RESPONSE_ARRIVAL)
    return one.select(*market.OPTION_TRADE_COLUMNS)


def option_trade_update(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed option trades merged into the table at ``target`` (stored rows win),
    sorted by symbol and ID."""
    out, target = option_trades(spark, data_dir), target or fresh_path(spark, "option-trades")
    store.merge_stored_wins(spark, out, target, ["symbol", "trade_id"])
    return store.read_as(out, target)


def depth_snapshot_capture(spark: SparkSession, data_dir: str, limit: int = 5000,
                           target: str | None = None) -> DataFrame:
    """Order-book snapshots as one row per level and side, best ``limit``
    levels; a snapshot that landed twice at one fetch time keeps the lowest
    response. Appended to ``target`` as a new batch."""
    levels = _levels(spark, data_dir).filter(F.col("level") <= limit).withColumn("date", local_date("snapshot_time"))
    return store.store_batch(levels, target or fresh_path(spark, "depth")).select(*market.DEPTH_COLUMNS)


def _levels(spark, data_dir) -> DataFrame:
    return market.decode_depth(tables.market_responses(spark, data_dir)).select(*market.DEPTH_COLUMNS)


def depth_liquidity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and notional resting within 0.1%, 0.5% and 1% of the mid price, per
    order-book snapshot and side, over all its levels."""
    return liquidity_bands(_levels(spark, data_dir))


def depth_imbalance(spark: SparkSession, data_dir: str, levels: int = 10) -> DataFrame:
    """Best bid and ask, spread, mid price and the bid/ask quantity imbalance
    within ``levels`` levels of every captured order-book snapshot."""
    return book_imbalance(_levels(spark, data_dir), levels)


def funding_history_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Funding history of both venues in one table, written as one CSV per venue
    and symbol, ordered by funding time, without a byte-order mark."""
    out = materialize(funding.funding_history(tables.funding_responses(spark, data_dir)))
    store.export_csv_by(out, target or fresh_path(spark, "funding-csv"), by=["venue", "symbol"], order=["funding_time"], bom=False)
    return out


def spot_universe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated list of listed USDT spot symbols."""
    return listings.spot_universe(tables.listing_responses(spark, data_dir)).select("snapshot_date", "symbol")


def option_listings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and exercised option contracts with expiry dates."""
    return listings.option_listings(tables.listing_responses(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of each listing kind from that kind's latest local date."""
    resp = tables.listing_responses(spark, data_dir).select("response_id", "kind", "fetched_at")
    return listings.latest_of_kind(resp).select("response_id", "kind", "snapshot_date", "fetched_at")


def read_symbol_lists(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Symbols of every user list file; files without symbols go to ``report``."""
    files = tables.symbol_list_files(spark, data_dir)
    store.write_report(symbol_lists.empty_list_errors(files), "lists-without-symbols", report)
    return symbol_lists.read_symbol_lists(files)


def trade_archive_import(spark: SparkSession, data_dir: str, target: str | None = None,
                         report: str | None = None) -> DataFrame:
    """Archive CSV lines as typed trades, written to ``target`` sorted by symbol and
    trade ID. Only lines with a bad time drop; ``report`` counts them per file."""
    lines = tables.archive_lines(spark, data_dir)
    out, target = archive.import_trades(lines), target or fresh_path(spark, "archive-trades")
    store.compact(out, target, by=["symbol", "trade_id"])
    store.write_report(archive.import_report(lines), "archive-lines-dropped", report)
    return store.read_as(out, target)


def page_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the landed spot pages that have an ID, with arrival columns."""
    return market.decode_spot_trades(tables.trade_responses(spark, data_dir)).filter("trade_id is not null")


def spot_trade_download(spark: SparkSession, data_dir: str, target: str | None = None, report: str | None = None,
                        tz=LOCAL_TZ) -> DataFrame:
    """Landed spot trade pages as one row per (symbol, trade_id), the first copy to
    arrive, appended to ``target`` as a new batch. Items without a readable ID cannot
    be loaded; ``report`` lists them by response and place in the payload."""
    one = first_arrival(page_trades(spark, data_dir), ["symbol", "trade_id"], RESPONSE_ARRIVAL)
    out = one.select(*market.SPOT_TRADE_COLUMNS, local_date("trade_time", tz).alias("date"))
    unusable = market.decode_spot_trades(tables.trade_responses(spark, data_dir)).filter("trade_id is null")
    store.write_report(unusable.select("response_id", (F.col("pos") + 1).alias("position"), "symbol"), "trades-without-id", report)
    return store.store_batch(out, target or fresh_path(spark, "page-trades"))


def legacy_bar_import(spark: SparkSession, data_dir: str, target: str | None = None, report: str | None = None) -> DataFrame:
    """Day files of the old bar store as one typed bar table, written by interval and
    local date. Files that cannot be used go to ``report`` with the reason."""
    files = tables.legacy_bar_files(spark, data_dir)
    out, target = legacy_bars.import_bars(files), target or fresh_path(spark, "legacy-bars")
    store.write_by_day(out, target, ["interval", "date"], sort_by=["symbol", "open_time"])
    store.write_report(legacy_bars.skipped_files(files), "legacy-files-skipped", report)
    return store.read_as(out, target)


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files with symbol, covered day, span and whole-day flag."""
    return archive.catalog(tables.archive_lines(spark, data_dir))


def funding_summary(spark: SparkSession, data_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """Per venue, symbol and local day: how many funding entries landed, and
    the mean, extreme, summed and latest funding rate."""
    return daily_funding_summary(funding.funding_history(tables.funding_responses(spark, data_dir)), tz)


def option_daily_volume(spark: SparkSession, data_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """Option activity per underlying, expiry, call/put and local day from
    the deduplicated option trades: trades, contracts, premium and net
    signed quantity."""
    return daily_option_volume(option_trades(spark, data_dir), tz)
