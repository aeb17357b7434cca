"""Read folders of Feather files as one DataFrame.

Files are listed by Spark's ``binaryFile`` source (so listing and reading are
distributed), and each file is decoded by pyarrow inside ``mapInArrow``. Rows
carry the file name and their position in it, which give the arrival order
(file-name order, then row order). Unreadable files are skipped and can be
listed with ``unreadable_feather``.
"""

from __future__ import annotations

import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _files(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
            .option("recursiveFileLookup", "true").load(folder))


def _read_table(content: bytes):
    import pyarrow.feather as feather
    return feather.read_table(io.BytesIO(content))


def infer_schema(spark: SparkSession, folder: str, name_glob: str = "*.feather") -> StructType:
    """All columns of the readable files, in name order of the files; a column has
    the type of the first file that holds it. Tasks read the files, and only the
    different schemas come back to the driver. Pass a known schema to
    ``scan_feather`` to save this pass."""
    from pyspark.sql.pandas.types import from_arrow_schema

    def schemas(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    blob = _read_table(content).schema.remove_metadata().serialize().to_pybytes()
                except Exception:
                    continue
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([blob], pa.binary())], names=["path", "schema"])

    found = _files(spark, folder, name_glob).select("path", "content").mapInArrow(schemas, "path string, schema binary")
    rows = found.groupBy("schema").agg(F.min("path").alias("path")).orderBy("path").collect()
    if not rows:
        raise FileNotFoundError(f"no readable files matching {name_glob} under {folder}")
    fields: dict[str, pa.Field] = {}
    for row in rows:
        for field in pa.ipc.read_schema(pa.py_buffer(bytes(row["schema"]))):
            fields.setdefault(field.name, field.with_nullable(True))
    return from_arrow_schema(pa.schema(list(fields.values())))


def scan_feather(spark: SparkSession, folder: str, schema: StructType | None = None,
                 columns=None, name_glob: str = "*.feather") -> DataFrame:
    """Every Feather file under ``folder`` as rows of ``schema`` (missing
    columns null, extra columns dropped), plus ``_file`` (file name) and
    ``_pos`` (row position in the file), and ``_path`` (the full path).
    ``columns`` limits the columns read."""
    schema = schema or infer_schema(spark, folder, name_glob)
    if columns:
        schema = StructType([f for f in schema.fields if f.name in set(columns)])
    out_schema = StructType(schema.fields).add("_path", "string").add("_file", "string").add("_pos", "long")
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    table = _read_table(content)
                except Exception:
                    continue
                n = table.num_rows
                cols = []
                for f in arrow_schema:
                    if f.name == "_path":
                        cols.append(pa.array([path] * n, pa.string()))
                    elif f.name == "_file":
                        cols.append(pa.array([path.rsplit("/", 1)[-1]] * n, pa.string()))
                    elif f.name == "_pos":
                        cols.append(pa.array(range(n), pa.int64()))
                    elif f.name in table.column_names:
                        cols.append(table.column(f.name).cast(f.type, safe=False).combine_chunks())
                    else:
                        cols.append(pa.nulls(n, f.type))
                for rb in pa.Table.from_arrays(cols, schema=arrow_schema).to_batches(max_chunksize=65536):
                    yield rb

    files = _files(spark, folder, name_glob).select("path", "content")
    return files.mapInArrow(decode, out_schema)


def unreadable_feather(spark: SparkSession, folder: str, name_glob: str = "*.feather") -> DataFrame:
    """Files under ``folder`` that pyarrow cannot read as Feather."""
    def check(batches):
        for batch in batches:
            bad = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    _read_table(content)
                except Exception:
                    bad.append(path)
            yield pa.RecordBatch.from_arrays([pa.array(bad, pa.string())], names=["path"])
    return _files(spark, folder, name_glob).select("path", "content").mapInArrow(check, "path string").select(
        F.col("path"))
