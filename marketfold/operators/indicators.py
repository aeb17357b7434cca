"""Close-to-close changes, the Wilder recursive mean and RSI.

The recursive mean ``y = (1 - a) y + a x`` has no built-in window frame, and
one pandas group per symbol would put a whole series into one task. Instead
each symbol's series is cut into time blocks holding at most ``BLOCK_BARS``
bars and scanned in three steps:

1. per (symbol, block): reduce the block to a summary -- its first value, the
   nulls before and after its values, and the affine map ``y -> A y + B`` that
   the remaining steps apply;
2. per symbol, over the small table of block summaries: fold the maps in time
   order to get the state entering every block;
3. per (symbol, block): replay the block from its incoming state.

The input is materialised once (checkpoint) because steps 1 and 3 both read it.
Within one block the replay follows the recursion step by step; across blocks
only the affine composition differs from a sequential run (by rounding).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from marketfold.functions.parse import PRICE
from marketfold.functions.times import INTERVAL_SECONDS
from marketfold.session import materialize

# Upper bound on bars per block for a series of unique open times.
BLOCK_BARS = 8192

# Periods of the two RSI series.
DAILY_RSI_PERIODS = (6, 12, 14, 24)
HOURLY_RSI_PERIODS = (12, 36, 60)


def block_of(order: str, block_seconds: int):
    return F.floor(F.unix_seconds(F.col(order)) / F.lit(block_seconds)).cast("bigint")


def block_seconds_for(interval: str) -> int:
    return INTERVAL_SECONDS[interval] * BLOCK_BARS


def price_changes(bars: DataFrame, block_seconds: int, value: str = "close",
                  key: str = "symbol", order: str = "open_time") -> DataFrame:
    """Adds ``delta``, ``gain``, ``loss`` and the block id ``_blk``.

    ``delta = value - previous value`` in ``order`` per ``key``; gain and loss
    are its positive and negative parts. All three are null on the first row
    and next to a null value. The previous value of a block's first row comes
    from the last row of the previous non-empty block (a per-block table).
    """
    b = bars.withColumn("_blk", block_of(order, block_seconds))
    last = b.groupBy(key, "_blk").agg(F.max(F.struct(F.col(order), F.col(value))).alias("_last"))
    carry = last.select(
        key, "_blk",
        F.lag(F.col("_last")[value]).over(Window.partitionBy(key).orderBy("_blk")).alias("_carry"),
    )
    w = Window.partitionBy(key, "_blk").orderBy(order)
    prev = F.when(F.row_number().over(w) == 1, F.col("_carry")).otherwise(F.lag(value).over(w))
    delta = (F.col(value) - prev).cast(PRICE)
    out = b.join(carry, [key, "_blk"], "left").withColumn("delta", delta)
    zero = F.lit(0).cast(PRICE)
    return (
        out.withColumn("gain", F.when(F.col("delta") > 0, F.col("delta")).when(F.col("delta").isNotNull(), zero))
        .withColumn("loss", F.when(F.col("delta") < 0, -F.col("delta")).when(F.col("delta").isNotNull(), zero))
        .drop("_carry")
    )


# --- the recursion, run inside tasks on pandas blocks; no step is taken in Python per bar ---

def _decay_weight(alpha: float, steps: int) -> float:
    return (1.0 - alpha) ** steps


def _step(y: float, x: float, w: float, alpha: float) -> float:
    if y == x:
        return y
    return (w * y + alpha * x) / (w + alpha)


def _mean(x: np.ndarray, alpha: float) -> np.ndarray:
    """The recursive mean after each row; the first row must hold a value."""
    return pd.Series(x).ewm(alpha=alpha, adjust=False, ignore_na=False).mean().to_numpy()


def _summarise(x: np.ndarray, alpha: float):
    """Summary of one block for one series: rows, values seen, nulls before
    the first value, nulls after the last, the first value, and the affine
    map (A, B) of the steps after the first value."""
    rows, idx = len(x), np.flatnonzero(~np.isnan(x))
    if not len(idx):
        return rows, 0, rows, rows, math.nan, 1.0, 0.0
    weight = (1.0 - alpha) ** np.diff(idx)
    from_zero = x[idx[0]:].copy()
    from_zero[0] = 0.0  # leaves what the later values add by themselves
    lead, trail = int(idx[0]), int(rows - 1 - idx[-1])
    return rows, len(idx), lead, trail, float(x[idx[0]]), float(np.prod(weight / (weight + alpha))), float(_mean(from_zero, alpha)[-1])


def _replay(x: np.ndarray, alpha: float, period: int, seeded: bool, y: float, n: int, k: int) -> np.ndarray:
    """The means of a block that is entered with mean ``y`` of ``n`` values, ``k`` nulls after the last."""
    seen = n + np.cumsum(~np.isnan(x))
    before = np.concatenate([[y], np.full(k, np.nan)]) if seeded else np.zeros(0)
    return np.where(seen >= period, _mean(np.concatenate([before, x]), alpha)[len(before):], np.nan)


SUMMARY_SCHEMA = StructType([
    StructField("_key", StringType()), StructField("_blk", LongType()), StructField("_s", IntegerType()),
    StructField("rows", LongType()), StructField("nn", LongType()), StructField("lead", LongType()),
    StructField("trail", LongType()), StructField("x_first", DoubleType()),
    StructField("a", DoubleType()), StructField("b", DoubleType()),
])

STATE_SCHEMA = StructType([
    StructField("_key", StringType()), StructField("_blk", LongType()), StructField("_s", IntegerType()),
    StructField("seeded", BooleanType()), StructField("y", DoubleType()),
    StructField("n", LongType()), StructField("k", LongType()),
    StructField("y_end", DoubleType()), StructField("n_end", LongType()), StructField("k_end", LongType()),
])


def recursive_means(df: DataFrame, series: dict, key: str = "symbol", order: str = "open_time",
                    block: str = "_blk") -> DataFrame:
    """Adds one double column per entry of ``series``:
    ``{out_name: (value_column, period)}`` with ``alpha = 1 / period``.

    The mean is seeded by the first non-null value, holds over nulls (after
    ``k`` nulls the update weight is ``(1 - alpha) ** (k + 1)``), and is null
    until ``period`` values have been seen. ``df`` must carry ``block``.
    """
    return continued_means(df, series, key, order, block)[0]


def continued_means(df: DataFrame, series: dict, key: str = "symbol", order: str = "open_time",
                    block: str = "_blk", entering: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``recursive_means`` and the states it passes through, for a later call to go on from.

    A state has the key ``_key``, the number ``_s`` of an entry of ``series``, its mean ``y``
    before any masking, the ``n`` values seen and the ``k`` nulls after the last of them.
    ``entering`` holds at most one per key and entry, which stands for all rows before ``df``.
    The second result has one per block, ``_blk``, as ``y_end``, ``n_end`` and ``k_end``.
    """
    names = list(series)
    specs = [(series[n][0], 1.0 / series[n][1], int(series[n][1])) for n in names]
    values = list(dict.fromkeys(v for v, _, _ in specs))

    keyed = materialize(df.withColumn("_key", F.col(key)))
    key_type = df.schema[key].dataType
    summary_schema = StructType([StructField("_key", key_type)] + SUMMARY_SCHEMA.fields[1:])
    state_schema = StructType([StructField("_key", key_type)] + STATE_SCHEMA.fields[1:])
    slim = keyed.select("_key", block, order, *[F.col(v).cast("double").alias(f"_v{i}") for i, v in enumerate(values)])
    vidx = {v: i for i, v in enumerate(values)}

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        rows = []
        for s, (v, alpha, _p) in enumerate(specs):
            x = pdf[f"_v{vidx[v]}"].to_numpy(dtype="float64", na_value=np.nan)
            rows.append((pdf["_key"].iat[0], int(pdf[block].iat[0]), s, *_summarise(x, alpha)))
        return pd.DataFrame(rows, columns=summary_schema.fieldNames())

    def fold(pdf: pd.DataFrame, start: pd.DataFrame | None) -> pd.DataFrame:
        out, known = [], {}
        if start is not None and len(start):
            known = {s: (n > 0, y, n, k) for s, y, n, k in zip(*[start[c].tolist() for c in ("_s", "y", "n", "k")])}
        for s, grp in pdf.groupby("_s"):
            alpha = specs[int(s)][1]
            grp = grp.sort_values("_blk")
            seeded, y, n, k = known.get(s, (False, math.nan, 0, 0))
            cols = [grp[c].tolist() for c in ("_key", "_blk", "rows", "nn", "lead", "trail", "x_first", "a", "b")]
            for key_, blk, rows, nn, lead, trail, x_first, a, b in zip(*cols):
                before = (key_, blk, int(s), seeded, y, n, k)
                if nn == 0:
                    if seeded:
                        k += int(rows)
                    out.append((*before, y, n, k))
                    continue
                if seeded:
                    y1 = _step(y, x_first, _decay_weight(alpha, k + int(lead) + 1), alpha)
                else:
                    y1, seeded = x_first, True
                y = a * y1 + b
                n += int(nn)
                k = int(trail)
                out.append((*before, y, n, k))
        return pd.DataFrame(out, columns=state_schema.fieldNames())

    summaries = slim.groupBy("_key", block).applyInPandas(summarise, summary_schema)
    if entering is None:
        states = summaries.groupBy("_key").applyInPandas(lambda pdf: fold(pdf, None), state_schema)
    else:
        states = summaries.groupBy("_key").cogroup(entering.groupBy("_key")).applyInPandas(fold, state_schema)

    out_schema = StructType(keyed.schema.fields + [StructField(n, DoubleType()) for n in names])

    def replay(pdf: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=out_schema.fieldNames())
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        by_s = {}
        for s_, seeded_, y_, n_, k_ in zip(st["_s"], st["seeded"], st["y"], st["n"], st["k"]):
            by_s[int(s_)] = (bool(seeded_), float(y_), int(n_), int(k_))
        for s, name in enumerate(names):
            v, alpha, period = specs[s]
            x = pdf[v].astype("float64").to_numpy(na_value=np.nan)
            seeded, y, n, k = by_s.get(s, (False, math.nan, 0, 0))
            pdf[name] = _replay(x, alpha, period, seeded, y, n, k)
        return pdf[out_schema.fieldNames()]

    result = keyed.groupBy("_key", block).cogroup(states.groupBy("_key", block)).applyInPandas(replay, out_schema)
    return result.drop("_key"), states


def rsi_from_means(gain: str, loss: str):
    """``100 - 100 / (1 + gain / loss)``: no losses gives 100, no gains and
    no losses gives null."""
    g, l_ = F.col(gain), F.col(loss)
    return F.when(l_ == 0, F.when(g > 0, F.lit(100.0))).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_))


def with_rsi(bars: DataFrame, periods, suffix: str, interval: str, key: str = "symbol",
             order: str = "open_time", value: str = "close") -> DataFrame:
    """Adds ``rsi_{p}{suffix}`` for each period, per symbol in time order."""
    changes = price_changes(bars, block_seconds_for(interval), value, key, order)
    series = {}
    for p in periods:
        series[f"_g{p}"] = ("gain", p)
        series[f"_l{p}"] = ("loss", p)
    means = recursive_means(changes, series, key, order)
    for p in periods:
        means = means.withColumn(f"rsi_{p}{suffix}", rsi_from_means(f"_g{p}", f"_l{p}"))
    drop = [c for c in means.columns if c.startswith(("_g", "_l")) or c in ("_blk", "delta", "gain", "loss")]
    return means.drop(*drop)


def wilder_average(bars: DataFrame, period: int, interval: str, key: str = "symbol",
                   order: str = "open_time", value: str = "close") -> DataFrame:
    """``avg_gain`` and ``avg_loss``: the recursive means of gains and losses."""
    changes = price_changes(bars, block_seconds_for(interval), value, key, order)
    means = recursive_means(changes, {"avg_gain": ("gain", period), "avg_loss": ("loss", period)}, key, order)
    return means.drop("_blk")
