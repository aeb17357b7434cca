"""Alignment of the tokens that two tokenizers make of the same text.

Both cut the same bytes, one byte-level (A), one into pieces (B). Tokens that overlap belong
together, and the smallest groups that share no byte with others are found by pointer jumping:
every token points to the overlapping token that reaches farthest right, and following the
pointers at double the distance each time leads all tokens of a group to its last one. Where
two tokens end together they are linked. How often two ids are linked in all texts tells the
usual partners from chance ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import tables, tokens
from marketfold.session import fresh_path

#: Texts are aligned together up to this many characters, a longer text alone.
TOGETHER = 300_000
#: Different id pairs that a task counts before it sends them on.
COUNTED_TOGETHER = 1_000_000


class Pieces:
    """The tokenizer B: ids of texts, and the bytes of each id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class Aligner:
    """Both tokenizers of a worker, with tables by id of what is needed for each token."""

    def __init__(self, byte_path: str, piece_path: str):
        self.encode_a = tokens.Encoder(byte_path, special=False).encode_all
        self.pieces = Pieces(piece_path)
        shown = {c: b for b, c in enumerate(tokens.SHOWN)}
        vocabulary = self.vocabulary(byte_path)
        bytes_a = [bytes(shown[c] for c in t) if all(c in shown for c in t) else t.encode() for t in vocabulary]
        self.bytes = [np.array(b, object) for b in (bytes_a, self.pieces.bytes)]
        self.sizes = [np.array([len(b) for b in table]) for table in self.bytes]
        # an id as text with the mark behind it: within a group, and at the end of its A or B ids
        self.texts = np.array([f"{i}{mark}" for n, marks in ((len(bytes_a), ",|"), (len(self.pieces.bytes), ",;")) for mark in marks for i in range(n)], object)

    @staticmethod
    def vocabulary(path: str) -> list[str]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def ids(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B for each text; none where their bytes are not the text's."""
        out = []
        for text, a, b in zip(texts, self.encode_a(pa.array([f" {text}" for text in texts], pa.string())), self.pieces.encode(texts)):
            both = np.frombuffer(a, "<u4")[:-1].astype(np.int64), np.array(b, np.int64)
            whole = f" {text}".encode()
            if not text or any(b"".join(table[ids].tolist()) != whole for table, ids in zip(self.bytes, both)):
                both = np.zeros(0, np.int64), np.zeros(0, np.int64)
            out.append(both)
        return out


@lru_cache(1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def terminal_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the last token of its group.

    Ends are byte offsets in ascending order; the tokens of each side cover the same bytes,
    none of them empty.
    """
    n, m = len(ends_a), len(ends_b)
    # the token of the other side that holds a token's last byte reaches farthest of those it overlaps
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    after = np.concatenate([n + over_a, np.where(ends_a[over_b] > ends_b, over_b, n + np.arange(m))]) if n else np.zeros(0, np.int64)
    while True:
        farther = after[after]
        if np.array_equal(farther, after):
            return after
        after = farther


def align(both: list[tuple[np.ndarray, np.ndarray]], with_: Aligner) -> dict[str, list]:
    """Groups and links of texts, which are given as ids of A and B."""
    ids = [np.concatenate(side) for side in zip(*both)]
    counts = [np.array([len(t) for t in side]) for side in zip(*both)]
    ends = [np.cumsum(sizes[i]) for sizes, i in zip(with_.sizes, ids)]
    label = terminal_tokens(*ends)
    n = len(ids[0])
    group = np.searchsorted(np.unique(label), label)
    last = [np.diff(g, append=-1) != 0 for g in (group[:n], group[n:])]
    # the written form: A's ids of a group, then B's, each with the mark that follows it
    size_a, size_b = len(with_.bytes[0]), len(with_.bytes[1])
    code = np.concatenate([ids[0] + size_a * last[0], 2 * size_a + ids[1] + size_b * last[1]])
    order = np.argsort(2 * group + (np.arange(len(group)) >= n), kind="stable")
    written = with_.texts[code[order]].tolist()
    _, at_a, at_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
    starts = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
    links = np.searchsorted(at_a, starts[0])
    groups = np.searchsorted(np.flatnonzero(last[0]), starts[0])
    out: dict[str, list] = {"n_a": counts[0].tolist(), "n_b": counts[1].tolist(), "n_groups": np.diff(groups).tolist(), "n_links": np.diff(links).tolist(), "groups": [], "links": []}
    pairs = ids[0][at_a] << 32 | ids[1][at_b]
    for k in range(len(both)):
        out["groups"].append("".join(written[starts[0][k] + starts[1][k] : starts[0][k + 1] + starts[1][k + 1]])[:-1])
        out["links"].append(pairs[links[k] : links[k + 1]])
    return out


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"


def aligned(docs: DataFrame, byte_path: str, piece_path: str, whole_groups: bool = False) -> DataFrame:
    """docs (doc_id, text) with their groups and links; ``row`` tells rows apart.

    A link is A's id in the upper half of a number, B's id in the lower half.
    With ``whole_groups``, a column ``groups`` has the groups themselves: ``a1,a2|b1;a3|b2``.
    A null or empty text, and one whose bytes a tokenizer changes, has no tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_ = aligner(byte_path, piece_path)
        for batch in tables.parts(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            first = 0
            while first < len(texts):
                last, size = first + 1, len(texts[first])
                while last < len(texts) and size + len(texts[last]) <= TOGETHER:
                    size, last = size + len(texts[last]), last + 1
                found = align(with_.ids(texts[first:last]), with_)
                groups = found.pop("groups")
                columns = {"row": batch.column("row")[first:last], "doc_id": batch.column("doc_id")[first:last]} | {k: pa.array(v, pa.int64()) for k, v in found.items() if k.startswith("n_")}
                columns["groups_sha256"] = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string())
                columns["links"] = pa.array(found["links"], pa.list_(pa.int64()))
                if whole_groups:
                    columns["groups"] = pa.array(groups, pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
                first = last

    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(encode, ALIGNED + ", groups string" * whole_groups)


def link_counts(rows: DataFrame) -> DataFrame:
    """How many links of all rows hold each id pair, and whether none of its B id's pairs has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            nonlocal waiting, size
            pairs = np.concatenate([p for p, _ in waiting])
            values, where = np.unique(pairs, return_inverse=True)
            n = np.bincount(where, np.concatenate([n for _, n in waiting]), len(values)).astype(np.int64)
            waiting, size = [(values, n)], len(values)
            return pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            values, n = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            waiting.append((values, n))
            size += len(values)
            if size > COUNTED_TOGETHER:
                found = counted()
                if size > COUNTED_TOGETHER // 2:
                    yield found
                    waiting, size = [], 0
        if waiting:
            yield counted()

    pairs = rows.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(b)))


def align_corpus(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """For each row of docs (doc_id, text), its aligned tokens and how usual their links are.

    ``n_best`` counts the links whose A id is linked most often with their B id in all texts,
    ties included; ``count_sum`` adds up how often the links' id pairs are linked there. Texts
    are encoded once; their links are stored for the second pass. Repeated rows count each.
    """
    path = fresh_path(docs.sparkSession, "aligned-tokens")
    aligned(docs, byte_path, piece_path).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    links = rows.select("row", F.explode("links").alias("pair")).join(tables.small(link_counts(rows)), "pair")
    usual = links.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("n").alias("count_sum"))
    found = rows.drop("links").join(usual, "row", "left").fillna(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned tokens of all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_corpus(tables.read(spark, data_dir, "documents"), tokens.default_path(), os.path.join(folder, "piece_bpe_32k.model"))
