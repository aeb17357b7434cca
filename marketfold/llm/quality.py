"""Quality rules for whole documents: word rules first, then compression bands.

Text that zstandard shrinks far more than prose of its length repeats itself; text
that it hardly shrinks is keys, encoded data or random characters. Both the whole
text and its fixed-size chunks are compressed, so a long document with a large
repetitive or random part fails though its total ratio looks ordinary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from marketfold.llm import tables, words

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """Bands of the compression ratio (bytes before to bytes after).

    ``bands`` holds (bytes from which it holds, least ratio, greatest ratio), longest
    last; shorter texts than the first have no band. A document fails when its whole
    ratio leaves its band, or when more than ``bad_share`` of its chunks leave the
    band of the chunk size.
    """

    least_words: int = 10
    repeat_percent: int = 20
    level: int = 3
    chunk_bytes: int = 4096
    bad_share: float = 0.3
    bands: tuple[tuple[int, float, float], ...] = ((128, 0.0, 2.4), (256, 1.25, 2.8), (1024, 1.45, 3.5), (4096, 1.6, 4.0), (32768, 1.8, 4.5))

    def within(self, n_bytes: int, ratio: float) -> bool:
        fits = True
        for start, least, most in self.bands:
            if n_bytes >= start:
                fits = least <= ratio <= most
        return fits


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "zstd_ratio double, bad_chunks long, n_chunks long, kept boolean"
)


def _totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeats(hashed: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: is it found again in its text, and is it a later copy."""
    order = np.lexsort((hashed, text))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (hashed[order][1:] == hashed[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    twice[order] = same[:-1] | same[1:]
    later[order] = same[:-1]
    return twice, later


def word_rules(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text in data."""
    n = len(offsets) - 1
    start, end, first = words.word_spans(data, offsets)
    n_words = np.diff(first)
    is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
    begins = (data & 0xC0) != 0x80

    cut = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    line_start = cut[cut < len(data)].astype(np.int64)
    line_end = np.append(line_start[1:], len(data))
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    line_end = line_end - ((line_end > line_start) & (data[np.maximum(line_end - 1, 0)] == 10))
    has_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end, line_text = line_start[has_word], line_end[has_word], line_text[has_word]
    lines = words.word_hashes(data, line_start, line_end, lower=False)
    n_dup = np.bincount(line_text[_repeats(lines, line_text)[1]], minlength=n)

    hashed, bounds = words.windows(words.word_hashes(data, start, end, lower=False), first, 5)
    text = np.repeat(np.arange(n), np.diff(bounds))
    at = np.flatnonzero(_repeats(hashed, text)[0])
    at = at + (first[:-1] - bounds[:-1])[text[at]]
    covered = np.zeros(len(start), bool)
    for k in range(5):
        covered[at + k] = True
    return {
        "n_words": n_words,
        "word_chars": _totals(begins & ~words.SPACE[data], offsets),
        "n_symbols": _totals(is_symbol[data], offsets),
        "n_dup_lines": n_dup,
        "n_repeat_words": _totals(covered, first),
    }


def compression(text: bytes, limits: Limits, press: zstandard.ZstdCompressor) -> tuple[float, int, int]:
    """Ratio of the whole text, chunks outside their band, chunks. The rest after the last full chunk joins it."""
    if not text:
        return 1.0, 0, 0
    ratio = lambda part: len(part) / len(press.compress(part))
    size, n = limits.chunk_bytes, max(1, len(text) // limits.chunk_bytes)
    whole = ratio(text)
    if n == 1:
        return whole, int(not limits.within(len(text), whole)), 1
    chunks = [text[k * size : (k + 1) * size if k < n - 1 else None] for k in range(n)]
    return whole, sum(not limits.within(len(c), ratio(c)) for c in chunks), n


def quality_rules(docs: DataFrame, limits: Limits = Limits(), text: str = "text") -> DataFrame:
    """docs with the counts, the compression figures and ``kept``.

    A null text counts as empty and is not kept. Columns of docs that clash with the
    new ones are replaced. Repeated rows are judged alike.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=limits.level, write_content_size=False)
        for batch in tables.parts(batches):
            data, offsets = words.text_buffers(batch.column(text))
            for a, b in words.blocks(offsets):
                part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                cols = word_rules(part, own)
                failed = (cols["n_words"] < limits.least_words) | (100 * cols["n_repeat_words"] > limits.repeat_percent * cols["n_words"])
                raw = part.tobytes()
                pressed = [compression(raw[own[i] : own[i + 1]], limits, press) for i in range(b - a)]
                whole, bad, chunks = (np.array(x) for x in zip(*pressed))
                inside = np.array([limits.within(int(n), r) for n, r in zip(np.diff(own), whole)])
                cols |= {"base_failed": failed, "zstd_ratio": whole, "bad_chunks": bad, "n_chunks": chunks}
                cols["kept"] = ~failed & inside & (bad <= limits.bad_share * chunks)
                yield tables.with_columns(batch.slice(a, b - a), cols)

    return tables.map_arrow(docs, judge, SCHEMA)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict for every document."""
    return quality_rules(tables.read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
