"""Join two tables of closed intervals where they overlap, without a cross join.

An interval belongs to the level whose cells, 2 ** level wide, are the first to be longer than
it, so it touches two of them at most. Two intervals meet at the higher of their levels: each
stands in its cells of every level from its own up, and a pair counts in the cell that holds
the later start. Long and short intervals thus cost the same few copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _level(start: str, end: str):
    return F.length(F.bin(F.col(end) - F.col(start)))


def _in_cells(rows: DataFrame, start: str, end: str, top: int, side: str) -> DataFrame:
    level = _level(start, end)
    at = F.explode(F.flatten(F.transform(F.sequence(level, F.lit(top)), lambda m: F.transform(
        F.sequence(F.call_function("shiftright", F.col(start), m), F.call_function("shiftright", F.col(end), m)),
        lambda cell: F.struct(m.alias("level"), cell.alias("cell"), (m == level).alias("own"))))))
    return rows.select(F.struct(*rows.columns).alias(side), at.alias("at"), F.col(start).alias("start"), F.col(end).alias("end")).alias(side)


def overlapping(left: DataFrame, right: DataFrame, left_ends: tuple[str, str], right_ends: tuple[str, str], key: Sequence[str] = ()) -> DataFrame:
    """Every pair of rows whose intervals share a number, as structs ``left`` and ``right``.

    Ends are bigint columns and belong to the interval; rows with a null end or an end before
    the start meet nothing. With ``key``, columns that must be equal as well."""
    sides = [rows.filter(F.col(s) <= F.col(e)) for rows, (s, e) in ((left, left_ends), (right, right_ends))]
    top = max(rows.agg(F.max(_level(*ends))).first()[0] or 1 for rows, ends in zip(sides, (left_ends, right_ends)))
    a, b = (_in_cells(rows, *ends, top, side) for rows, ends, side in zip(sides, (left_ends, right_ends), ("left", "right")))
    same = [F.col("left.at.level") == F.col("right.at.level"), F.col("left.at.cell") == F.col("right.at.cell")]
    same += [F.col(f"left.left.{k}") == F.col(f"right.right.{k}") for k in key]
    later = F.greatest("left.start", "right.start")
    once = (F.col("left.at.own") | F.col("right.at.own")) & (F.call_function("shiftright", later, F.col("left.at.level")) == F.col("left.at.cell"))
    meet = (F.col("left.start") <= F.col("right.end")) & (F.col("right.start") <= F.col("left.end"))
    return a.join(b, reduce(lambda x, y: x & y, [*same, once, meet])).select(F.col("left.left").alias("left"), F.col("right.right").alias("right"))
