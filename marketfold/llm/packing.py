"""Packing documents into token sequences of fixed length.

Only how many pieces there are of each length matters, so sequences are planned over that
histogram, greedily: a knapsack dynamic program finds the dearest combination of lengths
that fits a sequence, and it is used until one of its lengths runs out. Full combinations
found so place most pieces; the others are filled in exactly, largest piece first. The pieces
then take their places by their rank among pieces of equal length, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import tables, tokens
from marketfold.session import fresh_path

CAPACITY = 2048
#: How sharply prices follow what is left of a length.
RATE = 0.1
#: Prices rise a little faster than length: short pieces are worth more later, to fill sequences up.
POWER = 1.2
#: The share of all tokens left to the exact filling, and how full a sequence must be to be used before it.
REST, FULL = 0.03, 0.999

Plan = list[tuple[dict[int, int], int]]


def best_combination(value: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths (with repeats) of the greatest total value within capacity; value[l] is that of length l, 0 if absent."""
    backwards = value[:0:-1]  # value of capacity, ..., 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        total = backwards[capacity - room :] + best[:room]
        k = int(total.argmax())
        best[room], choice[room] = total[k], room - k
    used: dict[int, int] = {}
    room = capacity
    while room > 0:
        length = int(choice[room])
        if value[length] > 0:
            used[length] = used.get(length, 0) + 1
        room -= length
    return used


def fractional(counts: np.ndarray, capacity: int) -> Plan:
    """Combinations and how often to use them, rounded down, within the counts.

    Each round uses up one length at least, so there are at most as many as lengths.
    """
    left, total = counts.astype(float), float((counts * np.arange(len(counts))).sum())
    size = np.arange(len(counts)).astype(float)
    worth = size**POWER
    uses: dict[tuple, float] = {}
    for _ in range(capacity):
        if (left * size).sum() <= REST * total:
            break
        weight = np.exp(RATE * left / np.maximum(counts, 1))
        combination = best_combination(np.where(left >= 1, worth * weight, 0.0), capacity)
        if not combination:
            break
        times = min(left[length] / n for length, n in combination.items())
        for length, n in combination.items():
            left[length] -= n * times
        if sum(length * n for length, n in combination.items()) >= FULL * capacity:  # others waste room
            key = tuple(sorted(combination.items()))
            uses[key] = uses.get(key, 0.0) + times
    return [(dict(c), int(times)) for c, times in uses.items() if times >= 1]


def exact_filling(counts: np.ndarray, capacity: int) -> Plan:
    """Place all counts: the largest length first, with the distinct lengths that best fill the room left."""
    left, plan = counts.copy(), []
    while len(present := np.flatnonzero(left)):
        largest = int(present[-1])
        left[largest] -= 1
        room, sums, reached = capacity - largest, 1, []
        mask = (1 << (room + 1)) - 1
        smaller = [int(x) for x in present[::-1] if x <= room and left[x]]
        for length in smaller:
            reached.append(sums)
            sums = (sums | (sums << length)) & mask
            if sums >> room & 1:
                break
        combination, at = {largest: 1}, sums.bit_length() - 1
        for length, before in zip(smaller[: len(reached)][::-1], reached[::-1]):
            if not before >> at & 1:
                combination[length] = combination.get(length, 0) + 1
                at -= length
        left[largest] += 1
        times = min(int(left[length]) // n for length, n in combination.items())
        for length, n in combination.items():
            left[length] -= n * times
        plan.append((combination, times))
    return plan


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Combinations of lengths and how many sequences use each, for counts[l] pieces of length l."""
    rounded = fractional(np.where(np.arange(len(counts)) < capacity, counts, 0), capacity)
    left = counts.copy()
    for combination, times in rounded:
        for length, n in combination.items():
            left[length] -= n * times
    return rounded + exact_filling(left, capacity)


def places(plan: Plan) -> dict[str, np.ndarray]:
    """For each length, runs of ranks and where their pieces go, sorted by length and first rank."""
    rows, used, sequence = [], {}, 0
    for combination, times in plan:
        offset = 0
        for length, n in combination.items():
            for _ in range(n):
                rank = used.get(length, 0)
                rows.append((length, rank, sequence, offset))
                used[length] = rank + times
                offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {name: table[:, i] for i, name in enumerate(("length", "rank", "sequence", "offset"))}


PIECES = "copy_id long, doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of the documents' ids: a longer document is cut from its end, so its first piece may be shorter.

    ``copy_id`` is the same for all pieces of a row of docs and differs between rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode_all
        for batch in tables.parts(batches):
            rows = []
            for copy_id, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encode(batch.column(2))):
                n = len(ids) // 4
                start, end = 0, n % capacity or min(n, capacity)
                for piece in range(-(-n // capacity)):
                    rows.append((copy_id, doc_id, piece, start, end - start, ids[4 * start : 4 * end]))
                    start, end = end, end + capacity
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names=["copy_id", "doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.monotonically_increasing_id().alias("copy_id"), F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of docs (doc_id, text) with their ids, and the sequence and the offset that each takes.

    ``ids`` are little-endian unsigned 32-bit; those of a sequence, joined by offset, are
    its training data. A null text is an empty document, which still has its end id.
    Repeated rows are documents of their own, told apart by ``copy_id``; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "token-pieces")
    token_pieces(docs, tokenizer_path, capacity).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    place = places(plan_sequences(counts, capacity))
    # only the keys are sorted, the ids stay where they are;
    # the place holds the number of the partition above bit 33 and the place in it below
    order = ["length", "doc_id", "piece", "ids_crc32"]
    keys = pieces.select("copy_id", "doc_id", "piece", "length", F.crc32("ids").alias("ids_crc32"))
    ranked = keys.repartitionByRange(*order).sortWithinPartitions(*order).select("copy_id", "piece", "length", F.monotonically_increasing_id().alias("place")).checkpoint()
    sizes = {row["part"]: row["count"] for row in ranked.groupBy(F.shiftright("place", 33).alias("part")).count().collect()}
    before = np.concatenate([[0], np.cumsum([sizes.get(k, 0) for k in range(max(sizes, default=0) + 1)])])
    first_of_length = np.concatenate([[0], np.cumsum(counts)])
    most = int(counts.max(initial=0)) + 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = place["length"] * most + place["rank"]
        for batch in batches:
            at, length = batch.column("place").to_numpy(), batch.column("length").to_numpy()
            rank = before[at >> 33] + (at & ((1 << 33) - 1)) - first_of_length[length]
            run = np.searchsorted(keys, length * most + rank, "right") - 1
            placed = {"sequence_id": place["sequence"][run] + rank - place["rank"][run], "offset": place["offset"][run]}
            yield tables.with_columns(batch.drop_columns(["length", "place"]), placed)

    placed = tables.small(ranked.mapInArrow(assign, "copy_id long, piece int, sequence_id long, offset long"))
    return pieces.join(placed, ["copy_id", "piece"]).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of CAPACITY tokens, with a checksum of the ids."""
    packed = pack(tables.read(spark, data_dir, "documents"), tokens.default_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
