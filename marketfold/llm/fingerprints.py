"""Document fingerprints: a hash tree over passages and sections.

A section is a line of the text, a passage a stretch of it up to the next punctuation mark.
Passages are the leaves, a section's hash covers its passages and the root covers all
sections. Equal roots mean equal texts; where roots differ, comparing sections and then
passages finds the places that changed without the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import tables

#: Places behind the marks that end a passage, and behind line feeds. Nothing is cut out, so the leaves cover every character.
_PASSAGE_ENDS, _SECTION_ENDS = r"(?<=[.,;:!?|])", r"(?<=\n)"


def hash_tree(text: Column) -> Column:
    """For each section the hashes of its passages. Null counts as empty."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION_ENDS), lambda s: F.transform(F.split(s, _PASSAGE_ENDS), lambda p: F.xxhash64(p)))


def _hex(value: Column, digits: int) -> Column:
    return F.lower(F.right(F.concat(F.lit("0" * (digits - 1)), F.hex(value)), F.lit(digits)))


def fingerprint(tree: Column) -> Column:
    """``root:section-passages;section-passages...`` in hexadecimal, 8 digits for each passage."""
    shown = F.transform(tree, lambda s: F.concat(_hex(F.xxhash64(s), 16), F.lit("-"), F.array_join(F.transform(s, lambda p: _hex(p, 8)), "")))
    return F.concat(_hex(F.xxhash64(F.lit(1), tree), 16), _hex(F.xxhash64(F.lit(2), tree), 16), F.lit(":"), F.array_join(shown, ";"))


def leaves(tree: Column) -> Column:
    """The distinct passages of a tree, in the 32 bits that its fingerprint shows."""
    return F.array_distinct(F.transform(F.flatten(tree), lambda p: p.bitwiseAND(0xFFFFFFFF)))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, 0 to 1: shared leaves against their mean number."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections of fingerprint a that fingerprint b lacks."""
    nodes = lambda f: F.transform(F.split(F.substring_index(f, ":", -1), ";"), lambda s: F.substring(s, 1, 16))
    other = nodes(b)
    numbered = F.transform(nodes(a), lambda node, i: F.when(~F.array_contains(other, node), i))
    return F.filter(numbered, lambda i: i.isNotNull())


#: Ranges of doc_id per shuffle partition; more even out the partitions.
RANGES = 8


def id_range(ids: DataFrame, n: int) -> Column:
    """The number of the range that ``id`` falls in, of about n equally filled ones; higher ids have higher numbers.

    The bounds are kept in groups, so that few comparisons find the range.
    """
    shares = [k / n for k in range(1, n)]
    bounds = sorted(set(ids.agg(F.percentile_approx("id", shares, 10 * n).alias("at")).first()["at"] or [])) if shares else []
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[k : k + width] for k in range(0, len(bounds), width)]
    below = lambda values: F.size(F.filter(values, lambda bound: bound <= F.col("id")))
    group = below(F.array(*[F.lit(g[0]) for g in groups]))
    within = below(F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.greatest(group, F.lit(1))))
    return F.greatest(group - 1, F.lit(0)) * width + within


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of docs (doc_id, text) and of an edited text each, with their likeness.

    The edited text has its last third replaced by the start of the next document by
    descending doc_id; the first document follows the last. Texts are shuffled once, by
    ranges of doc_id; only the first document of a range is looked at from another. Null
    texts count as empty, a null doc_id comes last, and repeated rows are documents of
    their own that follow each other.
    """
    n = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"))
    docs = docs.withColumn("part", id_range(docs.select("id"), n)).withColumn("version", F.xxhash64("text"))
    firsts = docs.groupBy("part").agg(F.max(F.struct("id", "version")).alias("first"))
    down = Window.orderBy(F.desc("part"))  # one row for each range
    firsts = firsts.select(F.coalesce(F.lead("first").over(down), F.first("first").over(down)).alias("first"), F.col("part").alias("before"))
    firsts = tables.small(firsts.select("first.id", "first.version", "before"))
    leaf = lambda text: leaves(hash_tree(F.col(text)))
    borders = docs.select("id", "version", "text").join(firsts, ["id", "version"]).dropDuplicates(["before"])
    borders = borders.select(F.col("before").alias("part"), F.col("text").alias("border_text"))
    in_order = Window.partitionBy("part").orderBy(F.desc("id"), F.desc("version"))
    rows = docs.withColumn("next_text", F.lead("text").over(in_order)).join(borders, "part")
    rows = rows.withColumn("next_text", F.coalesce("next_text", "border_text")).withColumn("take", F.floor(F.length("text") / 3).cast("int"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("take")), F.substring("next_text", F.lit(1), F.col("take")))
    trees = rows.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        hash_tree(F.col("text")).alias("tree"), hash_tree(F.col("edited")).alias("edited_tree"), leaf("next_text").alias("next_leaves"),
    ).withColumn("leaves", leaves(F.col("tree")))
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("tree")).alias("fingerprint"), fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), leaves(F.col("edited_tree"))).alias("near_edited"), likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited text and the next document."""
    return compare_with_edits(tables.read(spark, data_dir, "documents"))
