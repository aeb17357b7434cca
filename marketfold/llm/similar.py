"""Exact Jaccard join of texts on word shingles, and the classes that the links form.

1. Texts with equal shingle sets become one set.
2. A set can only link if three quarters of its shingles occur elsewhere. Which shingles do
   is counted on those with small hashes; most texts drop out here.
3. The others meet in groups: of two linked sets, the rarest shingles of one must hold one
   of the other's, so all sets that share such a shingle go to the group of the least of them.
4. In a group, an inverted index sorted by set size gives each set's intersections with all
   others. Only the stretch of a list with fitting sizes is read; and a set that resembles one
   already answered starts from that one's counts and corrects them by the difference.
5. Links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import tables, words

#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT, WIDTH = 75, 5
#: Shingles that are known to be common and so come last in the order by rarity; any choice gives right results.
COMMON = 1 << 16
#: A group is compared in tiles of two blocks with up to this many shingles and sets each.
BLOCK_SHINGLES, BLOCK_SETS = 300_000, 3_000
#: Entries that one task looks through to find shared shingles.
BUCKET_ENTRIES = 4_000_000
#: Answered sets whose counts are kept to derive others from.
KEPT_ANSWERS = 48
_NO_ID = (1 << 63) - 1


def _low(n: np.ndarray) -> np.ndarray:
    """Shingles of a set of n are counted up to this hash."""
    share = np.minimum(1.0, 0.33 + 3 / np.sqrt(np.maximum(n, 1)))
    return (share * (2.0**64 - 4096)).astype(np.uint64)


def _partner_low(n: np.ndarray) -> np.ndarray:
    """Sets that can link with one of n count at least up to this hash."""
    return _low(np.ceil(n * 100 / PERCENT))


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(shingles))])[bounds]
    return words.mix(np.diff(sums) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (null without words) and how many shingles are counted in step 2."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.parts(batches):
            for first, shingles, bounds in words.shingle_sets(batch.column(1), WIDTH):
                n = np.diff(bounds)
                counted = np.concatenate([[0], np.cumsum(shingles < np.repeat(_partner_low(n), n))])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n), pa.array(_set_ids(shingles, bounds), mask=n == 0), pa.array(np.diff(counted))],
                    names=["doc_id", "n_shingles", "set_id", "n_counted"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, n_shingles long, set_id long, n_counted long")


def shared_counts(docs: DataFrame, n_buckets: int) -> DataFrame:
    """For each set_id how many of its counted shingles other sets have too (or more, never fewer).

    Shingles travel in arrays, a row for each bucket of hashes and block of texts. One that
    several sets of a block hold is known to be shared; it travels once, without a set.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shingles, bounds in words.shingle_sets(batch.column(0), WIDTH):
                n = np.diff(bounds)
                _, once = np.unique(_set_ids(shingles, bounds), return_index=True)
                chosen = np.zeros(len(n), bool)
                chosen[once] = True
                row = np.repeat(np.arange(len(n)), n)
                take = chosen[row] & (shingles < _low(n)[row])
                own, h = _set_ids(shingles, bounds)[row[take]], shingles[take]
                counts = shingles[take] < _partner_low(n)[row[take]]
                order = np.argsort(h)
                h, own, counts = h[order], own[order], counts[order]
                new = np.append(True, h[1:] != h[:-1]) if len(h) else np.zeros(0, bool)
                alone = new & np.append(new[1:], True) if len(h) else new
                known, times = np.unique(own[~alone & counts], return_counts=True)
                send = alone | new
                owner = np.where(alone & counts, own, 0)[send]
                h = h[send]
                bucket = (h & np.uint64(0xFFFFFFFF)) % np.uint64(n_buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
                keys, owner = (h[order] >> np.uint64(32)).astype(np.uint32).view(np.int32), owner[order]
                full = np.flatnonzero(np.diff(cuts))
                offsets = np.append(cuts[full], len(h)).astype(np.int32)
                first = np.zeros(len(full) + 1, np.int32)
                first[1:] = len(known)  # what is known already goes along with the first row
                if len(full):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(full.astype(np.int32)), pa.ListArray.from_arrays(offsets, keys), pa.ListArray.from_arrays(offsets, owner),
                         pa.ListArray.from_arrays(first, known), pa.ListArray.from_arrays(first, times.astype(np.int32))],
                        names=["bucket", "keys", "owners", "known", "times"],
                    )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys, owner = np.concatenate(rows["keys"].to_numpy()), np.concatenate(rows["owners"].to_numpy())
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        new_key = np.append(True, keys[1:] != keys[:-1])
        group = np.cumsum(new_key) - 1
        distinct = new_key | np.append(True, owner[1:] != owner[:-1])
        several = (np.bincount(group, distinct) > 1)[group] & distinct & (owner != 0)
        sets, times = np.unique(owner[several], return_counts=True)
        known, seen = np.concatenate(rows["known"].to_numpy()), np.concatenate(rows["times"].to_numpy())
        return pd.DataFrame({"set_id": np.concatenate([sets, known]).astype(np.int64), "shared": np.concatenate([times, seen]).astype(np.int64)})

    dealt = docs.select("text").mapInArrow(deal, "bucket int, keys array<int>, owners array<long>, known array<long>, times array<int>")
    return dealt.groupBy("bucket").applyInPandas(count, "set_id long, shared long").groupBy("set_id").agg(F.sum("shared").alias("shared"))


def shingled(docs: DataFrame) -> DataFrame:
    """set_id and shingles (array) of docs, once for each set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.parts(batches):
            for _, shingles, bounds in words.shingle_sets(batch.column(0), WIDTH):
                arrays = pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, bounds)), arrays], names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def common_shingles(sets: DataFrame) -> list[int]:
    """Up to COMMON shingles that most sets hold, by rising frequency.

    A histogram of the frequencies tells from which one on they are few enough to fetch.
    """
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 2")
    counts = counts.withColumn("class", F.floor(8 * F.log2("count"))).checkpoint()
    least, total = None, 0
    for row in sorted(counts.groupBy("class").agg(F.count("*").alias("n")).collect(), key=lambda r: -r["class"]):
        total += row["n"]
        if total > COMMON:
            break
        least = row["class"]
    if least is None:
        return []
    rows = counts.where(F.col("class") >= least).select("count", "shingle").collect()
    return [row["shingle"] for row in sorted(rows, key=lambda r: (r["count"], r["shingle"]))]


def rare_shingles(sets: DataFrame) -> DataFrame:
    """Rows (shingle, set_id): so many of each set's rarest shingles that linked sets share one."""
    common = np.array(common_shingles(sets), np.int64)  # most common last
    by_value = np.argsort(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.parts(batches):
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy()
            h = lists.values.to_numpy()[bounds[0] : bounds[-1]]
            n = np.diff(bounds)
            rank = np.full(len(h), -1)
            if len(common):
                at = np.minimum(np.searchsorted(common, h, sorter=by_value), len(common) - 1)
                rank = np.where(common[by_value[at]] == h, by_value[at], -1)
            row = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((h, rank, row))
            place = np.arange(len(h)) - np.repeat(bounds[:-1] - bounds[0], n)
            take = order[place < (n - -(-PERCENT * n // 100) + 1)[row]]
            yield pa.RecordBatch.from_arrays([pa.array(h[take]), pa.array(batch.column(0).to_numpy()[row[take]])], names=["shingle", "set_id"])

    return sets.select("set_id", "shingles").mapInArrow(rarest, "shingle long, set_id long")


def groups(sets: DataFrame) -> DataFrame:
    """Rows (set_id, group) such that linked sets have a group in common."""
    rare = rare_shingles(sets)
    least = rare.groupBy("shingle").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    met = rare.join(least.select("shingle", "least"), "shingle").select("set_id", "least").distinct().checkpoint()
    # groups may be merged at will; sending each to the least one that its first set is in gathers a family of texts
    onward = met.groupBy(F.col("set_id").alias("least")).agg(F.min("least").alias("group"))
    return met.join(onward, "least").select("set_id", "group").distinct()


def linked(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links among sets, as (set, first set of its class) for each set of a class but the first."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    ids, size = ids[order], size[order]
    n = len(ids)
    at = np.repeat(np.arange(n), size)
    values, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(size)])
    by_token = np.argsort(token, kind="stable")  # lists of set numbers, by size
    key, member = token[by_token] * n + at[by_token], at[by_token]
    shared = np.bincount(token)[token] > 1
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def counts(tokens: np.ndarray, first: int, last: int) -> np.ndarray:
        """How many of the tokens each set from first to before last holds, reading only that stretch of the lists."""
        start, end = np.searchsorted(key, tokens * n + first), np.searchsorted(key, tokens * n + last)
        length = end - start
        flat = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        return np.bincount(member[flat] - first, minlength=last - first)

    answers: list[tuple[np.ndarray, int, np.ndarray]] = []  # tokens of a set, up to where it is answered, its counts
    top = np.searchsorted(size, size * 100 // PERCENT, "right")
    for i in range(n):
        own = token[begin[i] : begin[i + 1]]
        own = own[shared[begin[i] : begin[i + 1]]]
        if PERCENT * size[i] > 100 * len(own) or top[i] <= i + 1:
            continue
        near = max(answers, key=lambda a: a[2][i] if a[1] > i else -1, default=None)
        common = near[2][i] if near and near[1] > i else 0
        if near and near[1] >= top[i] and len(near[0]) + len(own) - 2 * common < len(own):
            gone, come = np.setdiff1d(near[0], own, assume_unique=True), np.setdiff1d(own, near[0], assume_unique=True)
            found = near[2][i : top[i]] + counts(come, i, top[i]) - counts(gone, i, top[i])
        else:
            reach = int(np.searchsorted(size, size[i] * (100 / PERCENT) ** 2, "right"))
            whole = np.zeros(reach, np.int64)
            whole[i:] = counts(own, i, reach)
            answers = [*answers[-KEPT_ANSWERS + 1 :], (own, reach, whole)]
            found = whole[i : top[i]]
        hits = i + np.flatnonzero(100 * found >= PERCENT * (size[i] + size[i : top[i]] - found))
        for j in hits:
            a, b = root(i), root(int(j))
            parent[max(a, b)] = min(a, b)
    roots = np.array([root(i) for i in range(n)])
    joined = np.flatnonzero(roots != np.arange(n))
    return ids[joined], ids[roots[joined]]


def links(sets: DataFrame) -> DataFrame:
    """Rows (a, b) whose classes are those of all linked sets."""
    member = groups(sets).join(sets.select("set_id", F.size("shingles").alias("n")), "set_id")
    sizes = member.groupBy("group").agg(F.sum("n").alias("all"), F.count("n").alias("sets"))
    blocks = F.ceil(F.greatest(F.col("all") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)).cast("int")
    sizes = sizes.withColumn("blocks", blocks).checkpoint()
    total = sizes.where("blocks = 1").agg(F.sum("all"), F.sum("sets")).first()
    bins = int(max((total[0] or 0) / BLOCK_SHINGLES, (total[1] or 0) / BLOCK_SETS)) + 1
    # small groups share a task; a large one is cut into blocks, and each two of them meet in a tile
    place = F.when(F.col("blocks") > 1, F.struct(F.lit(1).alias("kind"), F.col("group").alias("of"))).otherwise(F.struct(F.lit(0).alias("kind"), F.pmod(F.xxhash64("group"), F.lit(bins)).alias("of")))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tiles = (
        member.join(sizes.select("group", "blocks"), "group")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set_id", place.alias("place"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .distinct()
    )

    def compare(rows: pa.Table) -> pa.Table:
        shingles = rows.column("shingles").combine_chunks()
        ids = rows.column("set_id").to_numpy()
        a, b = linked(ids, [s.values.to_numpy() for s in shingles])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return tiles.join(sets, "set_id").groupBy("place", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def classes(edges: DataFrame) -> DataFrame:
    """(node, class) for all nodes of edges (a, b); the class is its least node.

    Each round hangs all neighbours of a node on the least of them, until nothing changes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("class"))).distinct()


def _classified(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id, component_id of docs, and whether the text is the one that its class keeps.

    That is the text of the least doc_id; of several with this doc_id, the one of the least set_id.
    """
    info = describe(docs).checkpoint()
    sets = info.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.coalesce("doc_id", F.lit(_NO_ID))).alias("doc_id"), F.first("n_shingles").alias("n"), F.first("n_counted").alias("n_counted")
    ).checkpoint()
    entries = sets.agg(F.sum("n")).first()[0] or 0
    shared = shared_counts(docs, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // BUCKET_ENTRIES + 1))
    may_link = F.coalesce("shared", F.lit(0)) >= F.col("n_counted") - (F.col("n") - F.ceil(F.col("n") * PERCENT / 100))
    chosen = tables.small(sets.join(shared, "set_id", "left").where(may_link).select(F.col("doc_id").alias("chosen")).distinct())
    texts = docs.withColumn("chosen", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))).join(chosen, "chosen", "left_semi")
    found = classes(links(shingled(texts).where(F.size("shingles") > 0).checkpoint()))
    rooted = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
    first = rooted.groupBy("class").agg(F.min(F.struct("doc_id", "set_id")).alias("first"))
    by_set = rooted.join(first, "class").select("set_id", F.col("first.doc_id").alias("component_id"), (F.col("set_id") == F.col("first.set_id")).alias("leads"))
    component = F.when(F.col("component_id") == _NO_ID, F.lit(None)).otherwise(F.coalesce("component_id", "doc_id"))
    leads = F.coalesce("leads", F.lit(True)) & (F.col("set_id").isNull() | component.eqNullSafe(F.col("doc_id")))
    return info.join(by_set, "set_id", "left").select("doc_id", "n_shingles", "set_id", component.alias("component_id"), leads.alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of docs (doc_id, text).

    ``component_id`` is the least doc_id that links lead to, the row's own included. A null,
    empty or blank text has no shingles and links with nothing. Rows that repeat a doc_id
    are judged by their own text; null doc_ids never are the least unless alone.
    """
    return _classified(docs).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one row of each class of near duplicates, one of the least doc_id.

    Rows whose text has no words all stay. Rows are told apart by doc_id; those that lack one or
    share it with other rows, by their text as well, so that each is judged by its own class. A
    class without any doc_id keeps one row too. An empty table gives an empty one.
    """
    classed = _classified(docs).checkpoint()
    ids = classed.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("kept").alias("kept"))
    settled = tables.small(ids.where("rows > 1 or not kept").select(F.col("doc_id").alias("_id"), (F.col("rows") > 1).alias("_repeated")))
    own, whole = F.col("doc_id").cast("long").alias("_id"), F.struct(*docs.columns).alias("_row")
    alone = docs.select(own, whole).where("_id is not null").join(settled, "_id", "left_anti")

    unsettled = docs.select(own, whole, "text", F.xxhash64("text").alias("_text"))
    repeated = unsettled.join(settled.where("_repeated"), "_id", "left_semi")
    unsettled = repeated.unionByName(unsettled.where("_id is null")).checkpoint()
    sets = describe(unsettled.select(F.col("_text").alias("doc_id"), "text")).select(F.col("doc_id").alias("_text"), "set_id").distinct()
    judged = unsettled.join(sets, "_text").select("_id", "_row", "set_id")
    first = classed.where("kept and set_id is not null").select(F.col("doc_id").alias("_first"), F.col("set_id").alias("_set")).distinct()
    leading = judged.join(first, (F.col("set_id") == F.col("_set")) & F.col("_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["set_id"])
    kept = alone.select("_row").unionByName(leading.select("_row")).unionByName(judged.where("set_id is null").select("_row"))
    return kept.select("_row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(tables.read(spark, data_dir, "documents"))
