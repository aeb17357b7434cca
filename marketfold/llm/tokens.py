"""Token ids of whole texts from a byte-level BPE tokenizer file.

Such a tokenizer cuts a text into pieces first and encodes each piece by itself. No piece
crosses the place before the last white space in front of a word, so texts are cut there,
many at a time. Each worker keeps the ids of the words it has met, and the tokenizer
encodes the new ones together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Id that ends every document.
END_ID = 0
#: Words that a worker keeps at most; beyond half of them, the least recent half goes.
CACHE_WORDS = 500_000
#: Marks that are a piece of their own at the end of a word.
MARKS = ",.;:!?"
#: Texts are encoded together up to this many bytes, a longer text alone.
BLOCK_BYTES = 4 << 20
#: White space as tokenizers see it.
_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: How byte-level vocabularies write each byte: printable ones as themselves, the
#: others as the characters from U+0100 on, in order.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
SHOWN = [chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256)]


def default_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, end id included.

    The string of a special token in a text becomes that token, unless ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        # the same model for words that are one piece each, written as its vocabulary writes them
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.marks = {mark: self.whole(mark) for mark in MARKS}
        self.end = pack([END_ID])
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def letters(self, words: list[str]) -> list[bytes]:
        """Ids of words that consist of letters, with or without a space before them."""
        shown = ["".join([SHOWN[b] for b in word.encode()]) if not word.isascii() else "\u0120" + word[1:] if word[0] == " " else word for word in words]
        ids = np.array(self.merges.encode_batch_fast(["\n".join(shown)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word) for word in shown])) + 1)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words to the known ones."""
        known, marks, stems, made, others = self.known, self.marks, {}, [], []
        for word in words:
            if word.isalpha() or word[:1] == " " and word[1:].isalpha():
                stems[word] = None
            elif word[-1:] in marks and (word[:-1].isalpha() or word[:1] == " " and word[1:-1].isalpha()):
                made.append(word)
                if word[:-1] not in known:
                    stems[word[:-1]] = None
            else:
                others.append(word)
        if stems:
            known.update(zip(stems, self.letters(list(stems))))
        for word in made:
            known[word] = known[word[:-1]] + marks[word[-1]]
        if others:
            known.update((word, pack(found.ids)) for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))

    def lookup(self, words: list[str]) -> list[bytes]:
        """Ids of words; the least recent half of the known ones goes when they are many."""
        if len(self.known) > CACHE_WORDS // 2:
            self.known, self.old = {}, self.known
        found = list(map(self.known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        if new and self.old:
            for k in new:
                ids = found[k] = self.old.get(words[k])
                if ids is not None:
                    self.known[words[k]] = ids
            new = [k for k in new if found[k] is None]
        if new:
            self.learn([words[k] for k in new])
            for k in new:
                found[k] = self.known[words[k]]
        return found

    def block(self, texts: pa.Array) -> pa.Array:
        """Ids of texts that are encoded together."""
        alone = pc.match_substring(texts, "\0")
        for string in self.special:
            alone = pc.or_(alone, pc.match_substring(texts, string))
        cut = pc.if_else(alone, "", texts)
        marked = pc.replace_substring(pc.replace_substring(cut, " ", "\0 "), "\n", "\0\n\0")
        runs = pc.match_substring_regex(cut, f"[{_SPACE}][{_SPACE}]")
        if runs.true_count:  # of several white spaces only the last belongs to the word behind
            marked = pc.replace_with_mask(marked, runs, pc.replace_substring_regex(cut.filter(runs), f"([{_SPACE}]?[^{_SPACE}]+)", "\0\\1"))
        lists = pc.split_pattern(marked, "\0")
        words = lists.flatten().dictionary_encode()
        ends = lists.offsets.to_numpy()[1:]
        ids = pa.array([*self.lookup(words.dictionary.to_numpy(zero_copy_only=False).tolist()), self.end], pa.large_binary())
        ids = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
        found = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), ids.buffers()[2]])
        return pc.replace_with_mask(found, alone, pa.array([self.whole(t.as_py()) + self.end for t in texts.filter(alone)], pa.large_binary())) if alone.true_count else found

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text and the end id; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        before = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(before, before[first] + BLOCK_BYTES, "right")) - 1)
            for ids in self.block(texts.slice(first, last - first)):
                yield ids.as_py()
            first = last

    def encode(self, text: str | None) -> bytes:
        """Ids of one text and the end id."""
        return next(self.encode_all(pa.array([text], pa.string())))


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
