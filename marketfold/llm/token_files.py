"""Token-id files: every document a zstandard frame of its own, under one shared dictionary.

A corpus folder holds ``shards`` and ``dictionary``. A shard row carries the frames of a
run of documents in ascending doc_id order one after the other, with the index that finds
each of them: doc_ids, number of ids and end of the frame. A short document is thus read
by decompressing a few hundred bytes. Spark's writer commits the files, so a lost executor
leaves no half-written shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import tables, tokens
from marketfold.session import fresh_path

#: The dictionary is trained on this many documents, drawn by hash, and on this much of each.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 16_384, 65_536
#: A shard is closed once its ids take this many bytes before compression.
SHARD_BYTES = 4 << 20
LEVEL = 3

SHARDS = (
    "part int, shard int, start_in_part long, n_ids long, first_doc long, last_doc long, dictionary_hash string, "
    "doc_ids array<long>, lengths array<int>, ends array<int>, frames binary"
)


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample; empty if they are too few to train on."""

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode_all
        for batch in tables.parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([ids[:SAMPLE_BYTES] for ids in encode(batch.column(0))], pa.binary())], names=["ids"])

    drawn = docs.select("text").orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCUMENTS)
    samples = [bytes(row.ids) for row in drawn.mapInArrow(serialized, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _key(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _frames(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write the ids of docs (doc_id, text) to a new corpus folder.

    A null text is an empty document. Repeated rows are documents of their own, and a
    null doc_id comes first.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path)
    key = _key(dictionary)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode_all
        press = zstandard.ZstdCompressor(level=LEVEL, **_frames(dictionary)).compress
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        ids, lengths, frames = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal shard, start, ids, lengths, frames
            known = [doc for doc in ids if doc is not None]
            row = {
                "part": part, "shard": shard, "start_in_part": start, "n_ids": sum(lengths), "first_doc": min(known, default=None), "last_doc": max(known, default=None), "dictionary_hash": key,
                "doc_ids": ids, "lengths": lengths, "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
            }
            shard, start, ids, lengths, frames = shard + 1, start + row["n_ids"], [], [], []
            return pa.RecordBatch.from_pylist([row], schema=_SHARD_TYPES)

        for batch in tables.parts(batches):
            for doc_id, serialized in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids.append(doc_id)
                lengths.append(len(serialized) // 4)
                frames.append(press(serialized))
                if 4 * sum(lengths[-1:]) >= SHARD_BYTES or len(ids) % 64 == 0 and 4 * sum(lengths) >= SHARD_BYTES:
                    yield close()
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.parquet(f"{path}/shards")
    spark.createDataFrame([(key, bytearray(dictionary))], "dictionary_hash string, dictionary binary").write.parquet(f"{path}/dictionary")


_SHARD_TYPES = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("frames", pa.binary()),
])


def read(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a corpus folder: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before. With ``doc_ids`` only the frames
    of these documents are decompressed, and only shards that can hold them are read.
    """
    shards = spark.read.parquet(f"{path}/shards")
    dictionary = {row.dictionary_hash: bytes(row.dictionary) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        shards = shards.where((F.col("first_doc") <= max(wanted, default=-1)) & (F.col("last_doc") >= min(wanted, default=0)))
    shards = shards.join(totals.select("part", before.alias("before")), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_with = {key: zstandard.ZstdDecompressor(**_frames(d)).decompress for key, d in dictionary.items()}
        for batch in batches:
            for k in range(batch.num_rows):  # one shard at a time: a batch may hold many
                row = batch.slice(k, 1).to_pylist()[0]
                starts = row["before"] + row["start_in_part"] + np.concatenate([[0], np.cumsum(row["lengths"])])[:-1]
                begins = [0, *row["ends"][:-1]]
                take = [i for i, doc in enumerate(row["doc_ids"]) if wanted is None or doc in wanted]
                ids = [open_with[row["dictionary_hash"]](row["frames"][begins[i] : row["ends"][i]]) for i in take]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_ids"][i] for i in take], pa.int64()), pa.array(starts[take], pa.int64()),
                    pa.array([row["lengths"][i] for i in take], pa.int64()), pa.array(ids, pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    used = shards.select("before", "start_in_part", "dictionary_hash", "doc_ids", "lengths", "ends", "frames")
    return used.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold."""
    path = fresh_path(spark, "token-files")
    write(tables.read(spark, data_dir, "documents"), path, tokens.default_path())
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
