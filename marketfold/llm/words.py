"""Word and shingle hashes of whole texts, computed over Arrow buffers.

A word is a maximal run of characters other than space and U+0009 to U+000D.
These separators are single ASCII bytes in UTF-8, so words are found on the bytes.
Hashes have 64 bits; two different shingles of one pair of texts share a hash
with a chance of about one in 10^13 for texts of a thousand words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes, a longer text alone.
BLOCK_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _byte_values(lower: bool) -> np.ndarray:
    byte = np.arange(256)
    if lower:
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return mix((byte + 1).astype(np.uint64) * _BASE)


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets (one more than texts) of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to BLOCK_BYTES each, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in data, and the first word of each text (one more than texts).

    data holds just these texts; offsets starts at 0.
    """
    word = ~SPACE[data]
    inner = word.copy()
    inner[1:] &= word[:-1]
    inner[:1] = False
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    inner[starts_text] = False
    start = np.flatnonzero(word & ~inner)
    last = word.copy()
    last[:-1] &= ~inner[1:]
    end = np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash of each word: a polynomial in its bytes, taken from prefix sums."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all width-word windows, and the first window of each text (one more than texts)."""
    n_words = np.diff(first)
    n = np.maximum(n_words - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n)
    hashed = np.zeros(len(at), np.uint64)
    for k in range(width):
        hashed = hashed * _BASE + words[at + k]
    return mix(hashed), bounds


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, in blocks of (first text, shingles, bounds).

    The shingles of text ``first + i`` are ``shingles[bounds[i]:bounds[i + 1]]``, in
    ascending order. Letters A-Z count as a-z. A text of fewer words has its whole
    sequence as its one shingle; a null, empty or blank text has none.
    """
    data, offsets = text_buffers(texts)
    for a, b in blocks(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        start, end, first = word_spans(part, own)
        words = word_hashes(part, start, end)
        hashed, bounds = windows(words, first, width)
        text = np.repeat(np.arange(b - a), np.diff(bounds))
        n_words = np.diff(first)
        short = np.flatnonzero((n_words > 0) & (n_words < width))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for k in range(width - 1):
                has = n_words[short] > k
                whole[has] = whole[has] * _BASE + words[first[short][has] + k]
            hashed = np.concatenate([hashed, mix(whole + n_words[short].astype(np.uint64))])
            text = np.concatenate([text, short])
        order = np.argsort(hashed)
        order = order[np.argsort(text[order], kind="stable")]
        hashed, text = hashed[order], text[order]
        new = np.ones(len(hashed), bool)
        new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
        hashed, text = hashed[new], text[new]
        yield a, hashed, np.searchsorted(text, np.arange(b - a + 1))
