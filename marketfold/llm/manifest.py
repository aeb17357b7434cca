"""A hash-tree manifest: one root digest vouches for all rows of a table, and each row has a proof.

Rows are leaves, ordered by their key within a group. Eight nodes that follow each other
share a parent, up to one subroot for each group; the subroots have a tree of their own.
Only every third level is stored. For proofs, each stored stretch of up to 512 nodes has
the levels between computed again, gives the siblings of its nodes and forgets the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import tables
from marketfold.session import fresh_path

#: Children of a node, levels from one stored level to the next, and nodes of a stored stretch.
FANOUT, LEVELS = 8, 3
STRETCH = FANOUT**LEVELS


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null as a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """nodes and the levels above them: up to the next stored one, or to the top if these are all ``total`` nodes."""
    levels = [nodes]
    while len(levels[-1]) > 1 if total <= STRETCH else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[k : k + FANOUT]).encode()).hexdigest() for k in range(0, len(below), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level, what stands before and after the node in its run of siblings."""
    before, after = [], []
    for nodes in levels[:-1]:
        first = at - at % FANOUT
        before.append("".join(nodes[first:at]))
        after.append("".join(nodes[at + 1 : first + FANOUT]))
        at //= FANOUT
    return before, after


def numbered(leaves: DataFrame) -> DataFrame:
    """leaves (grp, key, digest, row) with ``at``, their place in the group from 0, and its ``total``.

    The rows are sorted over ranges of (grp, key), so a large group takes many tasks; only
    the number of rows of each range and group is summed up to find where a range begins.
    """
    spark, path = leaves.sparkSession, fresh_path(leaves.sparkSession, "manifest-order")
    order = ["grp", "key", "digest"]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    leaves = spark.read.parquet(path).withColumn("part", F.shiftright("id", 33))
    runs = leaves.groupBy("grp", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    before = F.sum("n").over(group.orderBy("part")) - F.col("n")
    runs = runs.select(F.col("grp").alias("run_grp"), F.col("part").alias("run_part"), (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total"))
    found = leaves.join(tables.small(runs), F.col("grp").eqNullSafe(F.col("run_grp")) & (F.col("part") == F.col("run_part")))
    return found.select("grp", (F.col("id") + F.col("shift")).alias("at"), "total", "digest", "row")


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that stands above each stretch."""
    for batch in batches:
        grp, at, total, digests = (batch.column(k) for k in range(4))
        totals = total.to_pylist()
        tops = [_levels(d.as_py(), n)[-1][0] for d, n in zip(digests, totals)]
        yield pa.RecordBatch.from_arrays([grp, at, pa.array([-(-n // STRETCH) for n in totals], pa.int64()), pa.array(tops, pa.string())], names=["grp", "at", "total", "digest"])


def _store(leaves: DataFrame, path: str) -> DataFrame:
    """Write the stored levels of a tree to folders ``0``, ``1`` and so on; returns the top node of each group."""
    nodes, level, levels = numbered(leaves), 0, 1
    while level < levels:
        stretch = F.floor(F.col("at") / STRETCH).alias("stretch")
        members = F.array_sort(F.collect_list(F.struct("at", "digest", *["row"] * (level == 0))))
        stretches = nodes.groupBy("grp", stretch).agg(F.first("total").alias("total"), members.alias("nodes"))
        stretches.write.parquet(f"{path}/{level}")
        stored = leaves.sparkSession.read.parquet(f"{path}/{level}")
        nodes = stored.select("grp", "stretch", "total", "nodes.digest").mapInArrow(_tops, "grp string, at long, total long, digest string")
        levels = levels if level else _stored_levels(stored)
        level += 1
    return nodes


def _stored_levels(stretches: DataFrame) -> int:
    """Stored levels from these stretches up to the top of the largest group."""
    total, levels = stretches.agg(F.max("total")).first()[0] or 1, 1
    while total > STRETCH:
        total, levels = -(-total // STRETCH), levels + 1
    return levels


def write(leaves: DataFrame, path: str) -> None:
    """Write the manifest of leaves (grp, key, digest, row) to a new folder.

    ``row`` is a struct that proofs return with the leaf. Null groups and keys come first;
    rows of equal keys are ordered by digest. Without leaves, the manifest has no root.
    The leaves are stored first, so the rows that they stand for are read once.
    """
    leaves.write.parquet(f"{path}/leaves")
    subroots = _store(leaves.sparkSession.read.schema(leaves.schema).parquet(f"{path}/leaves"), f"{path}/rows")
    groups = subroots.select(F.lit(None).cast("string").alias("grp"), F.col("grp").alias("key"), "digest", F.struct("grp").alias("row"))
    _store(groups, f"{path}/groups").select("digest").write.parquet(f"{path}/root")


def _proofs(spark: SparkSession, path: str, above: DataFrame) -> DataFrame:
    """The leaves of a stored tree with their proofs; above has the proof of each group's top node."""
    level = _stored_levels(spark.read.parquet(f"{path}/0"))
    while level:
        level -= 1
        stretches = spark.read.parquet(f"{path}/{level}")
        above = above.select(*[F.col(c).alias(f"up_{c}") for c in above.columns])
        row = ", row " + stretches.schema["nodes"].dataType.elementType["row"].dataType.simpleString() if level == 0 else ""
        both = stretches.join(above, F.col("grp").eqNullSafe(F.col("up_grp")) & (F.col("stretch") == F.col("up_at")))

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):  # one stretch at a time: 512 proofs are some megabytes
                    one = batch.slice(k, 1)
                    nodes = one.column("nodes").flatten()
                    levels = _levels(nodes.field("digest").to_pylist(), one.column("total")[0].as_py())
                    before, after = one.column("up_before")[0].as_py(), one.column("up_after")[0].as_py()
                    found = [_siblings(levels, i) for i in range(len(nodes))]
                    same = pa.array([0] * len(nodes))
                    columns = {
                        "grp": one.column("grp").take(same), "before": pa.array([b + before for b, _ in found], pa.list_(pa.string())),
                        "after": pa.array([a + after for _, a in found], pa.list_(pa.string())), "subroot": one.column("up_subroot").take(same),
                    } | {name: nodes.field(name) for name in nodes.type.names}
                    yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        above = both.mapInArrow(extract, f"grp string, before array<string>, after array<string>, subroot string, at long, digest string{row}")
    return above


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """A row for each leaf of a manifest: grp, row, digest, subroot, root, before and after.

    ``before`` and ``after`` hold the digests that stand before and after the node in its
    run of siblings, an entry for each level from the leaf to the root.
    """
    none = F.array().cast("array<string>")
    root = spark.read.parquet(f"{path}/root")
    top = root.select(F.lit(None).cast("string").alias("grp"), F.lit(0).cast("long").alias("at"), none.alias("before"), none.alias("after"), F.col("digest").alias("subroot"))
    groups = _proofs(spark, f"{path}/groups", top).select(F.col("row.grp").alias("grp"), F.lit(0).cast("long").alias("at"), "before", "after", F.col("digest").alias("subroot"))
    return _proofs(spark, f"{path}/rows", groups).join(F.broadcast(root.select(F.col("digest").alias("root"))))


def siblings(before: Column, after: Column) -> Column:
    """All digests of a proof from left to right, level by level, as one text."""
    return F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "")


def folded(digest: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    runs = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.aggregate(runs, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def verified_after_edits(docs: DataFrame) -> DataFrame:
    """A manifest of docs (doc_id, source, lang, n_chars, text) by language, checked against edited rows.

    A third of the rows, drawn by checksum of doc_id, have their letters A-Z made small
    before they are checked. Nulls, empty and long texts are values like others; repeated
    rows are leaves of their own. An empty table gives no rows.
    """
    path = fresh_path(docs.sparkSession, "manifest")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    edited = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*rest, F.translate("text", capitals, capitals.lower())))
    write(docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("key"), row_digest(*rest, F.col("text")).alias("digest"), F.struct("doc_id", edited.alias("edited")).alias("row")), path)
    found = proofs(docs.sparkSession, path)
    return found.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings(F.col("before"), F.col("after")), 256).alias("proof_sha256"),
        folded(F.coalesce("row.edited", "digest"), F.col("before"), F.col("after")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves, proofs and their verification for all documents."""
    return verified_after_edits(tables.read(spark, data_dir, "documents"))
