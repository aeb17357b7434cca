"""Secrets in texts: key formats, and values too hard to guess where a credential stands.

The value after words such as "passphrase" or inside a connection address may be a
placeholder, a plain word or a real secret. A dynamic program finds the cheapest way to
guess it from words, dates, repeats, keyboard walks and single characters; only values
that stay expensive are reported. The words are those that many of the documents use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import tables
from marketfold.llm.spans import Span, digest, listed, not_within

KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Where a credential may stand; group 1 or 2 is its value.
_CONTEXT = re.compile(
    r"""(?ai:\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?)\b|_key\b|\bbearer\b|\bauthorization\b)"""
    r"""["']?\x20{0,4}(?:[:=]{1,2}>?|(?<=[Bb]earer)|\bis\b)\x20{0,4}["']?(?:(?ai:bearer|basic)\x20{1,4})?([^\s"'<>,;]{6,})|://[^\s/:@]++:([^\s/@]{6,})@"""
)

#: Guesses (as powers of ten) from which a value counts as a secret.
LEAST_GUESSES = 10.0
#: Common parts of passwords, most common first.
COMMON = (
    "password", "123456", "qwerty", "admin", "welcome", "letmein", "login", "secret", "master", "dragon",
    "monkey", "football", "baseball", "iloveyou", "princess", "sunshine", "shadow", "superman", "batman",
    "trustno", "hello", "freedom", "whatever", "starwars", "summer", "winter", "spring", "autumn", "love",
    "changeme", "default", "example", "test", "user", "guest", "root", "token", "pass", "your", "here", "my",
)
_RANK = {word: log10(i + 2) for i, word in enumerate(COMMON)}
_LONGEST = max(map(len, COMMON))
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {a + b for row in ROWS for a, b in zip(row, row[1:])} | {b + a for row in ROWS for a, b in zip(row, row[1:])}
#: Years, and dates with the year first or last, with the guesses for each.
_DATES = (
    (re.compile(r"(?:19|20)\d\d"), 2.0),
    (re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"), 4.0),
    (re.compile(r"(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\1(?:19|20)\d\d"), 4.0),
)
#: Guesses for a word of the documents, of which up to WORDS are known.
_DICTIONARY = 5.0
WORDS = 10 ** int(_DICTIONARY)
#: A word stands in this many documents at least. Shorter ones are as cheap to guess by their characters.
LEAST_DOCUMENTS, SHORTEST_WORD, LONGEST_WORD = 3, 6, 32
_LETTERS = re.compile(rf"[^\W\d_]{{{SHORTEST_WORD},}}")
#: Different words that a task counts before it sends them on.
_COUNTED_TOGETHER = 200_000
#: Guesses for a character on its own, for where a further part begins, and for a repeat and a walk of any length.
_CHARACTER, _PART, _REPEAT, _WALK = 1.0, 0.5, 1.5, 2.0


def common_words(texts: DataFrame) -> frozenset[str]:
    """Up to WORDS words that most texts of the one column hold, in lower case.

    What stands where a credential may stand is not counted, so that a secret does not
    become a word by being copied. A histogram of the counts tells from which one on the
    words are few enough to fetch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in tables.parts(batches):
            for value in batch.column(0):
                prose = _CONTEXT.sub(" ", value.as_py() or "").lower()
                counts.update(word for word in set(_LETTERS.findall(prose)) if len(word) <= LONGEST_WORD)
                if len(counts) >= _COUNTED_TOGETHER:
                    yield counted()
        yield counted()

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    counts = counts.withColumn("class", F.floor(8 * F.log2("n"))).checkpoint()
    least, total = None, 0
    for row in sorted(counts.groupBy("class").agg(F.count("*").alias("words")).collect(), key=lambda r: -r["class"]):
        total += row["words"]
        if total > WORDS:
            break
        least = row["class"]
    return frozenset() if least is None else frozenset(row["word"] for row in counts.where(F.col("class") >= least).select("word").collect())


class _Run:
    """The cheapest way into a part that may begin anywhere in a run of like steps, from three characters on."""

    def __init__(self) -> None:
        self.first, self.least = 0, float("inf")

    def into(self, end: int, goes_on: bool, at: list[float]) -> float:
        """Costs before the part that ends here; ``goes_on``: the last two characters make a step."""
        if not goes_on:
            self.first, self.least = end - 1, float("inf")
        if end - 3 >= self.first:
            self.least = min(self.least, at[end - 3])
        return self.least


def guesses(value: str, words: Set[str] = frozenset()) -> float:
    """Power of ten of the guesses that the cheapest segmentation of value needs.

    A part is a common or known word, a date, a repeat or a walk of three characters or
    more, or single characters. Takes time in proportion to the length.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:
        low = value
    cost, at = [0.0] + [float("inf")] * n, []
    repeat, walk = _Run(), _Run()
    for i in range(n + 1):
        if i:
            # a character joins a span of such characters without a new part
            step = low[i - 2 : i] if i > 1 else ""
            cost[i] = min(cost[i], cost[i - 1] + _CHARACTER, repeat.into(i, step == 2 * low[i - 1], at) + _REPEAT, walk.into(i, step in _STEPS, at) + _WALK)
        at.append(cost[i] + _PART * (i > 0))
        offers = [(j, _RANK[low[i:j]]) for j in range(i + 3, min(n, i + _LONGEST) + 1) if low[i:j] in _RANK]
        offers += [(m.end(), guess) for pattern, guess in _DATES if (m := pattern.match(low, i))]
        offers += [(j, _DICTIONARY) for j in range(i + SHORTEST_WORD, min(n, i + LONGEST_WORD) + 1) if low[i:j] in words]
        for j, guess in offers:
            cost[j] = min(cost[j], at[i] + guess)
    return cost[n]


def find(text: str, words: Set[str] = frozenset()) -> tuple[list[Span], list[Span]]:
    """Spans of known formats by start, then kind, and the hard-to-guess values that reach beyond them."""
    base = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    base += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    base.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    found = [("guess", *m.span(m.lastindex)) for m in _CONTEXT.finditer(text)]
    return base, [s for s in not_within(found, base) if guesses(text[s[1] : s[2]], words) >= LEAST_GUESSES]


SCHEMA = "n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with counts by kind, the digest of the format spans, and all spans as text.

    A null or empty text has no spans, and a text of any length takes time in proportion to
    it. An empty table gives no rows. Columns of docs that clash with the new ones
    are replaced; repeated rows get equal results.
    """
    words = common_words(docs.select(text))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.parts(batches):
            out: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans")}
            for value in batch.column(text):
                base, more = find(value.as_py() or "", words)
                kinds = [s[0] for s in base + more]
                for kind in KINDS:
                    out[f"n_{kind}"].append(kinds.count(kind))
                out["base_sha256"].append(digest(base))
                out["spans"].append(listed(sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))))
            yield tables.with_columns(batch, out)

    return tables.map_arrow(docs, scan, SCHEMA)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(tables.read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
