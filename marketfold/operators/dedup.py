"""Keep one row per key by arrival order.

``dropDuplicates`` keeps an arbitrary row, so the winner is chosen with a
ranking window over explicit arrival columns. Spark plans ``rank = 1`` as a
``WindowGroupLimit`` that already trims each input partition before the
shuffle, which acts as a map-side combine for heavily repeated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival order of stored trade batches.
TRADE_ARRIVAL = ("fetched_at", "batch", "pos")
# Arrival order of landed responses: fetch time, response, position in the payload.
RESPONSE_ARRIVAL = ("fetched_at", "response_id", "pos")


def _order(cols, descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence = TRADE_ARRIVAL) -> DataFrame:
    """One row per key: the first to arrive."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, False))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def last_arrival(df: DataFrame, keys: Sequence[str], order: Sequence = RESPONSE_ARRIVAL) -> DataFrame:
    """One row per key: the last to arrive."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, True))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def keep_by_rule(df: DataFrame, keys: Sequence[str], first_wins: Column, order: Sequence = RESPONSE_ARRIVAL) -> DataFrame:
    """One row per key where a per-row boolean says whether the first or the
    last arrival wins; the rule must be constant within a key."""
    arrival = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    w = Window.partitionBy(*keys).orderBy(
        F.when(first_wins, arrival).asc_nulls_last(),
        F.when(~first_wins, arrival).desc_nulls_last(),
    )
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def has_millis_text(text) -> Column:
    """Wall-clock text with a '.' followed by at most three characters."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(r"\.[^.]{0,3}$"), F.lit(False))


def prefer_millis(df: DataFrame, keys: Sequence[str], text: str, order: Sequence = TRADE_ARRIVAL) -> DataFrame:
    """One row per key, preferring millisecond time text, then first arrival.

    The flag is derived from the text before any parsing so that a copy cut
    to whole seconds or carrying six digits never beats a millisecond copy.
    """
    w = Window.partitionBy(*keys).orderBy(has_millis_text(text).desc(), *_order(order, False))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
