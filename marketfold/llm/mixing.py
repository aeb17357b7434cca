"""Mixing sources to target weights.

Every document gets a hash-random key. Taking a source's documents by ascending key up
to its word budget is a uniform draw, and the same on every run. The cut is found from
prefix sums over ranges of the key, then over the keys of the one range that holds it,
so no task sees a whole source, and the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in ascending order, repeating; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix per word of the input.
SHARE = 1.5
#: A source gives at most this many times its words.
MOST_EPOCHS = 2.0
#: Ranges of the key that are summed before the cut is sought in one of them.
RANGES = 1 << 14


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """Word budgets of the sources (source, source_size) under the weights.

    A budget stops at MOST_EPOCHS times the source; what is left over goes to the
    others by weight, until none is above. In other words each gets
    min(cap, level * weight) for the one level at which the budgets fill the share.
    """
    every = Window.partitionBy()
    weights = F.array(*map(F.lit, WEIGHTS))
    place = F.row_number().over(every.orderBy(F.asc_nulls_last("source")))
    cap = MOST_EPOCHS * F.col("source_size")
    up_to = every.orderBy("full_at")  # rows of equal level belong together
    filled = F.sum("cap").over(up_to) + F.col("full_at") * (F.sum("weight").over(every) - F.sum("weight").over(up_to))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every)
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return (
        sizes.withColumn("weight", F.element_at(weights, ((place - 1) % len(WEIGHTS) + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", SHARE * F.sum("source_size").over(every))
        .withColumn("full", filled <= F.col("total"))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("weight")))
        .select("source", "source_size", "target")
    )


def cuts(sized: DataFrame) -> DataFrame:
    """Per source: budget, whole passes over it, and where the last, partial pass stops.

    ``sized`` has source, key and size. The partial pass takes the keys below
    ``cut_key`` and the part ``cut_share`` of the words at that key.
    """
    part = F.shiftright("key", 64 - RANGES.bit_length() + 1).alias("part")
    sums = sized.groupBy("source", part).agg(F.sum("size").alias("part_size")).checkpoint()
    budget = (
        targets(sums.groupBy("source").agg(F.sum("part_size").alias("source_size")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", (F.round("target") - F.col("passes") * F.col("source_size")).cast("long"))
    )
    budget = tables.small(budget)
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    rest = budget.select(F.col("source").alias("of"), "rest")
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    cut_part = (
        sums.withColumn("before", before)
        .join(rest, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("part_size")))
        .select("of", F.col("part").alias("cut_part"), "rest", "before")
    )
    cut_part = tables.small(cut_part)
    keys = (
        sized.join(cut_part, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("cut_part")))
        .groupBy("of", "rest", "before", "key")
        .agg(F.sum("size").alias("key_size"))
    )
    start = F.col("before") + F.sum("key_size").over(Window.partitionBy("of").orderBy("key")) - F.col("key_size")
    cut = (
        keys.withColumn("start", start)
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("key_size")))
        .select("of", F.col("key").alias("cut_key"), ((F.col("rest") - F.col("start")) / F.col("key_size")).alias("cut_share"))
    )
    return tables.small(budget.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"))


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """docs with size, source_size, target, passes and taken.

    ``taken`` counts the words that the mix takes of a document: its size for each of
    the ``passes`` over the source, and what the partial pass takes. Only the document
    at the cut is taken in part; repeated rows at the cut share it evenly. A null text
    or one without words has size 0, and a null source is a source of its own. Columns
    of docs that clash with the new ones are replaced.
    """
    new = ("size", "source_size", "target", "passes", "taken")
    docs = docs.drop(*new).withColumn("size", word_count(F.col("text"))).alias("doc")
    key = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text")
    cut = cuts(docs.select("source", key.alias("key"), "size").checkpoint()).alias("cut")
    last = (
        F.when(F.col("cut.cut_key").isNull() | (key > F.col("cut.cut_key")), 0)
        .when(key < F.col("cut.cut_key"), F.col("doc.size"))
        .otherwise(F.floor(F.col("doc.size") * F.col("cut.cut_share") + 1e-6))
    )
    taken = (F.col("cut.passes") * F.col("doc.size") + last).cast("long")
    return docs.join(cut, F.col("doc.source").eqNullSafe(F.col("cut.source")), "left").select("doc.*", "cut.source_size", "cut.target", "cut.passes", taken.alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space unchanged."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", n.cast("int") + 1)
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, cut where it is taken in part.

    Other columns of docs are kept as they are, whatever their names. Documents without a
    word are not taken, and an empty table gives no rows.
    """
    own = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    size, taken = F.col("size"), F.col("taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(F.lit(0)).cast("int")
    part = taken - whole * size
    copies = F.array_repeat(F.lit(0).cast("long"), whole)
    copies = F.when(part > 0, F.concat(copies, F.array(part))).otherwise(copies)
    rows = mix(own).select("row", F.explode(copies).alias("cut_at"))
    is_cut = F.col("cut_at") > 0
    rows = rows.withColumn("cut_text", F.when(is_cut, first_words(F.col("row.text"), F.col("cut_at"))).otherwise(F.col("row.text")))
    changed = {"text": F.col("cut_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(is_cut, F.length("cut_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "source", "size", "source_size", "target", "taken")
