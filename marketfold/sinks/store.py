"""Writers for day-partitioned Parquet tables and exports.

There is no transactional table format here, so the rules are:

* a day partition is replaced with dynamic partition overwrite, and only the
  days present in the new rows are touched;
* before a path that is also being read is overwritten, the merged rows are
  checkpointed to the shared work folder, which cuts the lineage to the old
  files (``spark.checkpoint.dir`` -- never a machine-local folder);
* inputs are never deleted; compaction and recuts write to a new location.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketfold.operators.dedup import keep_by_rule
from marketfold.session import fresh_path, work_dir

log = logging.getLogger(__name__)
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
BOM = "\ufeff"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing is stored at ``path`` yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # the latter: a folder without rows
            return None
        raise


def read_as(df: DataFrame, path: str) -> DataFrame:
    """The table stored at ``path`` with the columns and types of ``df``, which
    also holds when no row or only nulls were stored."""
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema.fields])
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def _clustered(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Range-partition by (partition columns, sort keys) and sort: a busy day
    is split over several tasks, each writing a contiguous sorted key range,
    instead of one task per day."""
    if sort_by:
        return df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    # Without sort keys a row hash splits each partition value's rows.
    spread = F.xxhash64(*df.columns)
    return df.repartitionByRange(*partition_by, spread).sortWithinPartitions(*partition_by)


def write_by_day(df: DataFrame, target: str, partition_by: Sequence[str] = ("date",),
                 sort_by: Sequence[str] = ()) -> None:
    """Replace exactly the partitions present in ``df``; others are kept."""
    (_clustered(df, partition_by, sort_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(target))


def _touched(stored: DataFrame, new: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Stored rows of the partitions that the new rows touch (semi join on the
    small table of touched partition values, which Spark broadcasts when it
    is small and shuffles otherwise)."""
    keys = new.select(*partition_by).distinct()
    return stored.join(keys, list(partition_by), "left_semi")


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    work_dir(spark)
    return df.checkpoint(eager=True)


def not_stored(new: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """The new rows whose key no stored row has; null equals null."""
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in key])
    return new.join(old, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]), "left_anti")


def upsert_by_day(spark: SparkSession, new: DataFrame, target: str, key: Sequence[str],
                  first_wins, partition_by: Sequence[str] = ("date",), arrival: Sequence[str] = ()) -> None:
    """Merge ``new`` into the touched partitions of ``target`` on ``key``.

    ``first_wins`` keeps stored rows over new ones (one-minute bars); else the
    new row replaces the stored one. It may be a boolean column computed from
    the key (a rule per series). With ``arrival``, columns that are stored along,
    their order says which row came first, however late it is merged. Other keys
    of a touched partition are carried over. Re-running with the same rows
    changes nothing.
    """
    if read_if_exists(spark, target) is None:  # nothing to replace, so files can go straight to their folders
        _clustered(new, partition_by, key).write.mode("append").partitionBy(*partition_by).parquet(target)
        return
    stored = read_as(new, target)  # left to itself, Spark takes a folder named interval=1d for the number 1.0
    old = _touched(stored, new, partition_by).withColumn("_src", F.lit(0))
    merged = old.unionByName(new.withColumn("_src", F.lit(1)))
    rule = F.lit(first_wins) if isinstance(first_wins, bool) else first_wins
    one = keep_by_rule(merged, key, rule, [*arrival, "_src"]).drop("_src")
    write_by_day(_checkpointed(spark, one), target, partition_by, sort_by=key)


#: Folder beside the partitions of a table that tells which keys each partition holds; readers skip such names.
KEY_RANGES = "_key_ranges"


def key_ranges(rows: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ("date",)) -> DataFrame:
    """Per partition and group of keys -- all of the key but its last column, the
    number -- the lowest and highest number, and whether a key has none."""
    *group, number = key
    return rows.groupBy(*partition_by, *group).agg(
        F.min(number).alias("lowest"), F.max(number).alias("highest"), (F.count(F.lit(1)) > F.count(number)).alias("unnumbered"))


def stored_near(stored: DataFrame, ranges: DataFrame, new: DataFrame, key: Sequence[str],
                partition_by: Sequence[str] = ("date",)) -> DataFrame:
    """The stored rows of the partitions that can hold a key of ``new``: those where a
    range of the same group meets one of the new ranges.

    Numbers rise with time, so a batch of recent trades meets recent partitions only,
    however long the history and however many symbols the batch has. Only the names of
    these partitions reach the plan, as a filter that rules out all other files.
    """
    group = key[:-1]
    a, b = key_ranges(new, key, partition_by).alias("a"), ranges.alias("b")
    same = reduce(and_, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in group])
    meet = (F.col("a.lowest") <= F.col("b.highest")) & (F.col("b.lowest") <= F.col("a.highest"))
    both = F.col("a.unnumbered") & F.col("b.unnumbered")
    found = a.join(b, same & (F.coalesce(meet, F.lit(False)) | both)).select(*[f"b.{c}" for c in partition_by]).distinct().collect()
    for c in partition_by:
        values = {row[c] for row in found}
        named = F.col(c).isin([v for v in values if v is not None])
        stored = stored.filter(named | F.col(c).isNull() if None in values else named)
    return stored


def append_new_keys(spark: SparkSession, new: DataFrame, target: str, key: Sequence[str],
                    partition_by: Sequence[str] = ("date",), sort_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``new`` whose key is not stored yet; stored rows win
    and untouched partitions keep their files. Returns the appended rows.

    ``new`` must already hold one row per key. A key counts as stored whatever
    its partition, and null equals null. Only partitions that can hold one of the
    new keys are read: a folder in the table keeps the key ranges of each. Ranges are
    written before their rows, so a lost job leaves a range too many, never one too
    few; a table without the folder gets it from its rows.
    """
    stored, at = read_if_exists(spark, target), f"{target}/{KEY_RANGES}"
    fresh = new = _checkpointed(spark, new)
    if stored is not None:
        ranges = read_if_exists(spark, at)
        if ranges is None:
            key_ranges(stored, key, partition_by).write.parquet(at)
            ranges = spark.read.parquet(at)
        fresh = _checkpointed(spark, not_stored(new, stored_near(stored, ranges, new, key, partition_by), key))
    key_ranges(fresh, key, partition_by).coalesce(1).write.mode("append").parquet(at)
    _clustered(fresh, partition_by, sort_by).write.mode("append").partitionBy(*partition_by).parquet(target)
    return fresh


def write_report(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write what a job has to report to ``path``, or to a new folder named after
    the report under the work folder; the path is logged and returned."""
    path = path or fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    log.info("%s written to %s", name, path)
    return path


def append_batch(df: DataFrame, target: str, partition_by: Sequence[str] = ("date",),
                 batch_col: str = "batch") -> str:
    """Append rows as one new batch (a fresh batch label per call); readers
    resolve duplicates by arrival order. Returns the batch label."""
    label = f"batch-{uuid.uuid4().hex[:16]}"
    out = df.withColumn(batch_col, F.lit(label))
    out.write.mode("append").partitionBy(*partition_by).parquet(target)
    return label


def store_batch(df: DataFrame, target: str, partition_by: Sequence[str] = ("date",)) -> DataFrame:
    """Append ``df`` as one new batch and return that batch as stored."""
    label = F.lit(append_batch(df, target, partition_by))
    return read_as(df.withColumn("batch", label), target).filter(F.col("batch") == label).drop("batch")


def compact(df: DataFrame, target: str, by: Sequence[str] = ("symbol", "trade_id"),
            max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` to a new location range-partitioned and sorted by ``by``
    so that every file holds a contiguous, sorted key range."""
    (df.repartitionByRange(*by).sortWithinPartitions(*by).write.mode("errorifexists")
       .option("maxRecordsPerFile", max_records_per_file).parquet(target))


def _csv_writer(df: DataFrame):
    return (df.write.option("header", True).option("timestampFormat", CSV_TIME_FORMAT)
            .option("emptyValue", "").option("nullValue", ""))


def export_one_csv(df: DataFrame, target: str, order: Sequence[str], columns: Sequence[str]) -> None:
    """One CSV file with a header, holding ``columns`` ordered by ``order``; fails if
    the target exists. A single file has a single writer, which sorts what it
    writes and spills to disk as needed."""
    one = df.repartition(1).sortWithinPartitions(*order).select(*columns)
    _csv_writer(one).mode("errorifexists").csv(target)


def export_csv_by(df: DataFrame, target: str, by: Sequence[str], order: Sequence[str],
                  bom: bool = False) -> None:
    """One CSV per value of ``by`` (a folder ``file_<col>=<value>`` each),
    with a header, rows ordered by ``order``, every column kept. ``bom``
    starts each file with a UTF-8 byte-order mark."""
    cols = df.columns
    parts = [f"file_{c}" for c in by]
    out = df.select(*cols, *[F.col(c).alias(p) for c, p in zip(by, parts)])
    if bom:
        first = cols[0]
        out = out.withColumnRenamed(first, BOM + first)
        order = [BOM + o if o == first else o for o in order]
    out = out.repartition(*parts).sortWithinPartitions(*parts, *order)
    _csv_writer(out).mode("errorifexists").partitionBy(*parts).csv(target)


def merge_stored_wins(spark: SparkSession, new: DataFrame, target: str, key: Sequence[str],
                      sort_by: Sequence[str] | None = None) -> None:
    """Merge ``new`` into an unpartitioned table: stored rows win on ``key``.
    The merged rows are checkpointed first, so the old files are no longer
    read when the table is overwritten sorted by ``sort_by``."""
    sort_by = list(sort_by or key)
    stored = read_if_exists(spark, target)
    if stored is None:
        compact(new, target, by=sort_by)
        return
    merged = _checkpointed(spark, stored.select(*new.columns).unionByName(not_stored(new, stored, key)))
    (merged.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        .write.mode("overwrite").parquet(target))


def _full_uri(spark: SparkSession, path: str) -> str:
    """The path with its scheme; one without belongs to the cluster's default file system, as for Spark."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(where).toUri().toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def write_feather_by(df: DataFrame, target: str, by: str = "date") -> DataFrame:
    """Feather files under ``target/<by>=<value>/``, written by pyarrow inside
    the tasks. Each task streams its batches into one file per value it
    holds, so memory stays at one batch and a busy value is spread over as
    many tasks (and files) as hold its rows. Returns one row per file."""
    import pyarrow as pa

    cols = [c for c in df.columns if c != by]
    # File names depend on the run and the partition only, so a retried task
    # overwrites its lost attempt's files instead of adding copies.
    run = uuid.uuid4().hex[:12]
    uri = _full_uri(df.sparkSession, target)

    def write(batches):
        import pyarrow.compute as pc
        import pyarrow.fs as pafs
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        fs, root = pafs.FileSystem.from_uri(uri)
        open_files: dict = {}
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        try:
            for b in batches:
                t = pa.Table.from_batches([b])
                for k in pc.unique(t.column(by)).to_pylist():
                    part = t.filter(pc.equal(t.column(by), k) if k is not None else pc.is_null(t.column(by)))
                    part = part.select(cols)
                    if k not in open_files:
                        folder = f"{root}/{by}={k}"
                        fs.create_dir(folder, recursive=True)
                        path = f"{folder}/part-{pid:05d}-{run}.feather"
                        sink = fs.open_output_stream(path)
                        open_files[k] = [path, sink, pa.ipc.new_file(sink, part.schema, options=options), 0]
                    entry = open_files[k]
                    entry[2].write_table(part)
                    entry[3] += part.num_rows
        finally:
            for _path, sink, writer, _n in open_files.values():
                writer.close()
                sink.close()
        keys = list(open_files)
        yield pa.RecordBatch.from_arrays(
            [pa.array([str(k) for k in keys], pa.string()),
             pa.array([open_files[k][0] for k in keys], pa.string()),
             pa.array([open_files[k][3] for k in keys], pa.int64())],
            names=[by, "path", "rows"])

    return df.mapInArrow(write, f"{by} string, path string, rows long")
