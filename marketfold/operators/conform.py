"""Bring legacy files to the canonical schema.

Legacy files name their columns in Chinese; the aliases below map them to the
canonical names. A legacy frame is conformed with one ``select``: aliases
renamed, the symbol filled from the data, an argument or ``UNKNOWN`` as a
last resort, the fetch time filled, missing canonical columns added as null,
and any extra columns kept after the canonical ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketfold.functions.times import LOCAL_TZ, parse_local_text

# Legacy column names of stored trade files -> canonical trade columns.
TRADE_ALIASES = {
    "成交时间": "trade_time",
    "获取时间": "fetched_at",
    "货币对": "symbol",
    "成交ID": "trade_id",
    "成交价": "price",
    "成交量": "qty",
    "成交额": "quote_qty",
    "是否为买方主动": "is_buyer_maker",
    "是否为最优撮合": "is_best_match",
}

# Legacy column names of stored bar files -> canonical bar columns
# ("请忽略" is the unused twelfth field and is dropped).
BAR_ALIASES = {
    "开盘时间": "open_time",
    "开盘价": "open",
    "最高价": "high",
    "最低价": "low",
    "收盘价": "close",
    "成交量": "volume",
    "收盘时间": "close_time",
    "成交额": "quote_volume",
    "成交笔数": "trade_count",
    "主动买入成交量": "taker_buy_volume",
    "主动买入成交额": "taker_buy_quote_volume",
    "货币对": "symbol",
}
BAR_DROPPED = ["请忽略"]


def conform(df: DataFrame, target: StructType, aliases: dict, symbol: str | None = None,
            fetched_at=None, dropped=(), tz: str = LOCAL_TZ) -> DataFrame:
    """Rename aliases, fill ``symbol`` and ``fetched_at``, cast to ``target``
    (bad values become null; wall-clock text is read as local time), add
    missing columns as null, extras last."""
    renamed = df
    for old, new in aliases.items():
        if old in renamed.columns and new not in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    renamed = renamed.drop(*[c for c in dropped if c in renamed.columns])
    cols = []
    for f in target.fields:
        if f.name in renamed.columns:
            src = renamed.schema[f.name].dataType.simpleString()
            if src == f.dataType.simpleString():
                c = F.col(f.name)
            elif src == "string" and f.dataType.simpleString() == "timestamp":
                c = parse_local_text(F.col(f.name), tz)
            else:
                c = F.col(f.name).try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name == "symbol":
            c = F.coalesce(c, F.lit(symbol), F.lit("UNKNOWN")) if symbol else F.coalesce(c, F.lit("UNKNOWN"))
        if f.name == "fetched_at" and fetched_at is not None:
            c = F.coalesce(c, F.lit(fetched_at).cast("timestamp"))
        cols.append(c.alias(f.name))
    extras = [c for c in renamed.columns if c not in set(target.fieldNames())]
    return renamed.select(*cols, *extras)
