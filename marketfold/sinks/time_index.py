"""A sparse time index beside a stored trade table.

For each data file the index holds, per symbol and time bucket, the number of trades and
the first and last of them. A lookup by time reads the index, a few rows per file, and then
only the files with trades near its times.

Nothing has to tell the index about a load: whoever opens it has the files summarised that
it lacks, each once, and passes over entries of files that are gone. So it also holds after
a lost load, a replaced date or a compaction.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators.asof import BUCKET_SECONDS, bucket_summary, merged_summary, near_buckets
from marketfold.sinks.store import read_if_exists

#: Folder of the index in the table; readers of the table skip such names.
TIME_INDEX = "_time_index"
_NO_HOST = r"^(\w+):///"


def _files(table: DataFrame) -> dict[str, str]:
    """The table's files: the name that rows give as their file, and the path to read it by."""
    return {re.sub(_NO_HOST, r"\1:/", uri): unquote(uri) for uri in table.inputFiles()}


def open_index(spark: SparkSession, target: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The index of the table at ``target``, brought up to date: a summary of trades per
    file, symbol and bucket. The table must hold one row per trade."""
    table, at = spark.read.parquet(target), f"{target}/{TIME_INDEX}/seconds={bucket_seconds}"
    files, index = _files(table), read_if_exists(spark, at)
    known = set() if index is None else {row.file for row in index.select("file").distinct().collect()}
    lacking = [path for name, path in files.items() if name not in known]
    if lacking or index is None:
        rows = spark.read.schema(table.schema).option("basePath", target).parquet(*lacking) if lacking else table.limit(0)
        rows = rows.withColumn("file", F.regexp_replace("_metadata.file_path", _NO_HOST, "$1:/"))
        # All entries of a file go to one file of the index, so a broken write leaves none or all of them.
        bucket_summary(rows, bucket_seconds, ["file"]).repartition("file").write.mode("append").parquet(at)
        index = spark.read.parquet(at)
    gone = known - files.keys()
    if gone:
        index = index.join(F.broadcast(spark.createDataFrame([(name,) for name in gone], "file string")), "file", "left_anti")
    return index.dropDuplicates(["file", "symbol", "bucket"])  # two jobs may have summarised a file at once


def trades_near(spark: SparkSession, target: str, probes: DataFrame, reach: int = 0,
                bucket_seconds: int = BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """The trades of the files that hold a bucket near a probe, and the summary of all buckets.

    Near are the probe's own bucket and, for a ``reach`` above 0, so many buckets with
    trades on both sides of it."""
    index = open_index(spark, target, bucket_seconds)
    summary = merged_summary(index)
    near = near_buckets(summary, probes, reach, bucket_seconds)
    wanted = {row.file for row in index.join(near, ["symbol", "bucket"], "left_semi").select("file").distinct().collect()}
    table = spark.read.parquet(target)
    paths = [path for name, path in _files(table).items() if name in wanted]
    if not paths:
        return table.limit(0), summary
    return spark.read.schema(table.schema).option("basePath", target).parquet(*paths), summary
