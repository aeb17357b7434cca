"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text finds the longest match from any
point of a new text. Cutting the text into such matches takes few, long phrases in its own
language and many short ones in others. The count, weighted by how much labelled text there
was, estimates the cross entropy; the language with the least wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import tables

#: Labelled documents per language, drawn by hash, what is read of each, and of all together, in characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, TRAINING_CHARS = 60, 2_000, 40_000
#: Texts are parsed in stretches of this many letters side by side; a stretch ends a phrase.
STRETCH = 512
#: Letters that are parsed together.
BLOCK_CHARS = 500_000
UNKNOWN = "und"
#: Symbols: anything between words is 0, a letter that the labelled texts lack is 1.
_GAP, _STRANGE = 0, 1


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point, its small letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            small = c.lower()
            table[ord(c)] = ord(small) if len(small) == 1 else ord(c)
    return table


def letters(text: str) -> np.ndarray:
    return _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]


def _no_double_gaps(symbols: np.ndarray) -> np.ndarray:
    keep = symbols != _GAP
    keep[1:] |= symbols[:-1] != _GAP
    return symbols[keep]


def automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton; every path from state 0 spells a substring."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        new, at = len(steps) - 1, last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = steps[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                copy = len(steps) - 1
                while at >= 0 and steps[at].get(symbol) == to:
                    steps[at][symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return steps


class Languages:
    """Automata of all languages in one table of transitions; 0 stands for no transition."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in texts]
        spelled = [letters(text) for _, text in texts]
        alphabet = np.unique(np.concatenate([*spelled, np.zeros(1, np.uint32)]))
        self.symbol = np.full(0x110000, _STRANGE, np.int64)
        self.symbol[alphabet] = np.arange(len(alphabet)) + 1
        self.symbol[0] = _GAP
        self.width = len(alphabet) + 1
        tables_, self.roots, states = [], [], 1
        for text in spelled:
            steps = automaton(_no_double_gaps(self.symbol[text]).tolist())
            table = np.zeros((len(steps), self.width), np.int32)
            for state, step in enumerate(steps):
                for symbol, to in step.items():
                    table[state, symbol] = (states + to) * self.width
            tables_.append(table)
            self.roots.append(states * self.width)
            states += len(steps)
        self.steps = np.concatenate([np.zeros((1, self.width), np.int32), *tables_]).ravel()
        self.roots = np.array(self.roots, np.int64)[:, None]
        self.bits = np.array([log2(len(text) + 2) for text in spelled])

    def phrases(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (rows: languages, columns: texts) that the texts are cut into, and letters that the labelled text lacks."""
        n = np.array([max(1, -(-len(t) // STRETCH)) for t in texts])
        lanes = np.full((n.sum(), STRETCH), -1, np.int64)
        flat, first = lanes.reshape(-1), np.concatenate([[0], np.cumsum(n)])
        for i, text in enumerate(texts):
            flat[first[i] * STRETCH : first[i] * STRETCH + len(text)] = text
        lanes = np.ascontiguousarray(lanes.T)
        state = np.broadcast_to(self.roots, (len(self.names), n.sum())).copy()
        count, lacking = np.ones(state.shape, np.int64), np.zeros(state.shape, np.int64)
        for symbols in lanes:
            there = symbols >= 0
            symbol = np.where(there, symbols, 0)
            to = self.steps[state + symbol]
            ends = (to == 0) & there
            again = self.steps[self.roots + symbol]
            state = np.where(to == 0, np.where(again == 0, self.roots, again), to)
            count += ends
            lacking += ends & (again == 0)
        return np.add.reduceat(count, first[:-1], axis=1), np.add.reduceat(lacking, first[:-1], axis=1)

    def best(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, and by what share its entropy is below the runner-up's."""
        spelled = [letters(text or "") for text in texts]
        has_letter = [bool(s.any()) for s in spelled]
        if not self.names:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        parsed = [_no_double_gaps(self.symbol[s]) for s in spelled]
        phrases, lacking = self.phrases(parsed)
        size = np.array([len(p) for p in parsed]) + phrases
        share = phrases / size
        ends = -size * (share * np.log2(share) + (1 - share) * np.log2(np.maximum(1 - share, 1e-12)))
        entropy = phrases * self.bits[:, None] + ends + lacking * log2(self.width)
        order = np.argsort(entropy, axis=0, kind="stable")
        least = np.take_along_axis(entropy, order, 0)
        score = 1 - least[0] / least[1] if len(self.names) > 1 else np.ones(len(texts))
        return (
            [self.names[k] if known else UNKNOWN for k, known in zip(order[0], has_letter)],
            [float(s) if known else 0.0 for s, known in zip(score, has_letter)],
        )


@lru_cache(1)
def _languages(texts: tuple[tuple[str, str], ...]) -> Languages:
    return Languages(texts)


def training_texts(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """For each language of docs (text, lang), in order, a bounded sample of its texts, drawn by hash."""
    sample = (
        docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", F.xxhash64("text").alias("drawn"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "text")))
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r.lang, r.place)):
        texts.setdefault(row.lang, []).append(row.text)
    return tuple((lang, "\n".join(parts)[:TRAINING_CHARS]) for lang, parts in texts.items())


def identify(docs: DataFrame, training: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """docs with lang_pred and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    there is nothing to learn from. On a tie the first language by code point wins.
    Columns of docs that clash with the new ones are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _languages(training)
        for batch in tables.parts(batches):
            texts, first, chars = batch.column(text).to_pylist(), 0, 0
            for i, value in enumerate(texts):
                chars += len(value or "")
                if chars >= BLOCK_CHARS or i == len(texts) - 1:
                    names, scores = languages.best(texts[first : i + 1])
                    yield tables.with_columns(batch.slice(first, i + 1 - first), {"lang_pred": names, "score": scores})
                    first, chars = i + 1, 0

    return tables.map_arrow(docs, predict, "lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    return identify(docs.select("doc_id", "held_out", "text"), training_texts(docs.where(~F.col("held_out")))).drop("text")
