"""Lenient text-to-value expressions: bad text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 8)
QTY = DecimalType(26, 8)

# Accepted spellings of flags, compared after trimming and upper-casing.
TRUE_WORDS = ["TRUE", "T", "1"]
FALSE_WORDS = ["FALSE", "F", "0"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(c) -> Column:
    return F.trim(_c(c).cast("string")).try_cast(PRICE)


def to_qty(c) -> Column:
    return F.trim(_c(c).cast("string")).try_cast(QTY)


def to_decimal(c, precision: int, scale: int) -> Column:
    return F.trim(_c(c).cast("string")).try_cast(DecimalType(precision, scale))


def to_long(c) -> Column:
    return F.trim(_c(c).cast("string")).try_cast("bigint")


def to_int(c) -> Column:
    return F.trim(_c(c).cast("string")).try_cast("int")


def to_double(c) -> Column:
    """Double from text; blank, NaN or junk give null."""
    d = F.trim(_c(c).cast("string")).try_cast("double")
    return F.when(~F.isnan(d), d)


def to_flag(c) -> Column:
    """``TRUE/T/1`` and ``FALSE/F/0`` in any case after trimming; else null.
    A plain boolean cast is too lax (it accepts ``yes``)."""
    u = F.upper(F.trim(_c(c).cast("string")))
    return F.when(u.isin(TRUE_WORDS), F.lit(True)).when(u.isin(FALSE_WORDS), F.lit(False))


def json_flag(c) -> Column:
    """JSON boolean that arrived as text (``true`` / ``false``)."""
    u = F.lower(F.trim(_c(c)))
    return F.when(u == "true", F.lit(True)).when(u == "false", F.lit(False))


def payload_items(responses: DataFrame, *keep: str, schema: str = "map<string,string>", texts: Column | None = None) -> DataFrame:
    """One row per item of the payload's JSON array: the columns ``keep``, its position
    ``pos`` and the ``item`` itself.

    Items are read one by one, so an item of another shape than ``schema`` (a map or
    an array) is passed over without taking the others with it. ``texts`` may give the
    items' texts where the array lies deeper in the payload.
    """
    texts = F.from_json("payload", "array<string>") if texts is None else texts
    rows = responses.select(*keep, F.posexplode(texts).alias("pos", "_text"))
    rows = rows.filter(F.col("_text").startswith("[" if schema.startswith("array") else "{"))
    return rows.select(*keep, "pos", F.from_json("_text", schema).alias("item"))
