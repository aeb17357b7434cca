"""Decode landed funding-rate history from two venues into one table.

``venue_a``: ``{symbol, fundingTime, fundingRate, markPrice}`` every 8 hours.
``venue_b``: ``{coin, fundingRate, premium, time}`` hourly, pages overlapping.
Blank, NaN or junk numbers become null; a missing field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.parse import payload_items, to_double, to_long
from marketfold.functions.times import epoch_millis
from marketfold.operators.dedup import RESPONSE_ARRIVAL, first_arrival

FUNDING_COLUMNS = ["venue", "symbol", "funding_time", "funding_rate", "mark_price", "premium"]


def _items(responses: DataFrame, venue: str) -> DataFrame:
    sel = responses.filter(F.col("venue") == venue)
    return payload_items(sel, "venue", "fetched_at", "response_id")


def decode_venue_a(responses: DataFrame) -> DataFrame:
    m = F.col("item")
    return _items(responses, "venue_a").select(
        "venue", m["symbol"].alias("symbol"), epoch_millis(to_long(m["fundingTime"])).alias("funding_time"),
        to_double(m["fundingRate"]).alias("funding_rate"), to_double(m["markPrice"]).alias("mark_price"),
        F.lit(None).cast("double").alias("premium"), *RESPONSE_ARRIVAL,
    )


def decode_venue_b(responses: DataFrame) -> DataFrame:
    m = F.col("item")
    return _items(responses, "venue_b").select(
        "venue", m["coin"].alias("symbol"), epoch_millis(to_long(m["time"])).alias("funding_time"),
        to_double(m["fundingRate"]).alias("funding_rate"), F.lit(None).cast("double").alias("mark_price"),
        to_double(m["premium"]).alias("premium"), *RESPONSE_ARRIVAL,
    )


def funding_history(responses: DataFrame) -> DataFrame:
    """Both venues in one table. The 8-hourly venue keeps every item; the
    hourly venue keeps the first copy of each (symbol, funding_time)."""
    return landed_rates(responses).select(*FUNDING_COLUMNS)


def landed_rates(responses: DataFrame) -> DataFrame:
    """``funding_history`` with the arrival columns of each entry."""
    a = decode_venue_a(responses)
    b = first_arrival(decode_venue_b(responses), ["symbol", "funding_time"], RESPONSE_ARRIVAL)
    return a.unionByName(b)
