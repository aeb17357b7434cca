"""Reading tables, and adding columns to them inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tables of ids and numbers with up to this many rows are small enough to send to every executor.
BROADCAST_ROWS = 500_000
#: Rows that a Python worker handles at a time.
PART_ROWS = 400


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small(df: DataFrame) -> DataFrame:
    """df stored in the checkpoint folder, marked for broadcast if it has few rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that a worker holds few texts twice at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(first, PART_ROWS)
        pa.default_memory_pool().release_unused()


def added_schema(df: DataFrame, added: str) -> T.StructType:
    """The schema of df with further columns; they replace columns of the same name in any case."""
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    return T.StructType([f for f in df.schema if f.name.lower() not in names] + list(new))


def with_columns(batch: pa.RecordBatch, columns: dict[str, np.ndarray | list | pa.Array]) -> pa.RecordBatch:
    """batch with further columns, which replace those of the same name in any case."""
    names = {name.lower() for name in columns}
    kept = [i for i, name in enumerate(batch.schema.names) if name.lower() not in names]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()],
        names=[batch.schema.names[i] for i in kept] + list(columns),
    )


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], added: str, only: bool = False) -> DataFrame:
    """df through function, which adds the columns of the DDL text ``added``, or returns only these."""
    schema = T.StructType.fromDDL(added) if only else added_schema(df, added)
    return df.mapInArrow(function, schema)
