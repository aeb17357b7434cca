"""Token alignment against a plain version over the same tokenizers."""

import collections
import hashlib
import os

import numpy as np
import sentencepiece
import tokenizers

from marketfold.llm import alignment, tables, tokens
from tests.llm.conftest import SCHEMA, rows

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello, wörld! <|endoftext|> <s>x", " two  spaces\tand\nlines ", "½ ﬁ ▁ literal", "日本語 text 🙂", "a", " ", "\x00\x1c", "don't stop", "ＡＢ fullwidth"]


def _tokens(text):
    """(end, id) of each token of both sides; empty if the bytes differ."""
    a, b = _tokens.a, _tokens.b
    sides = []
    for ids, name, shown in ((a.encode(" " + text, add_special_tokens=False).ids, a.id_to_token, True), (b.encode(text), b.id_to_piece, False)):
        end, joined, side = 0, b"", []
        for i in ids:
            piece = name(i)
            if shown:
                data = bytes(tokens.SHOWN.index(c) for c in piece)
            else:
                data = bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
            joined, end = joined + data, end + len(data)
            side.append((end, i))
        sides.append(side if joined == (" " + text).encode() else None)
    return ([], []) if not text or None in sides else sides


_tokens.a = tokenizers.Tokenizer.from_file(tokens.default_path())
_tokens.a.encode_special_tokens = True
_tokens.b = sentencepiece.SentencePieceProcessor(model_file=PIECES)


def _expected(table):
    sides = [_tokens(text or "") for _, text in table]
    links = [[(i, j) for end, i in a for j in [dict(b).get(end)] if j is not None] for a, b in sides]
    count = collections.Counter(pair for found in links for pair in found)
    top = collections.Counter()
    for (_, j), n in count.items():
        top[j] = max(top[j], n)
    out = collections.Counter()
    for (doc_id, _), (a, b), found in zip(table, sides, links):
        cuts, groups, last = sorted({e for e, _ in a} & {e for e, _ in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for e, i in side if last < e <= cut) for side in (a, b)))
            last = cut
        written = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out[doc_id, len(a), len(b), len(groups), len(found), sum(count[p] == top[p[1]] for p in found), sum(count[p] for p in found), written] += 1
    return out


def test_alignment_matches_plain_version(spark, docs, monkeypatch):
    short = [r[:2] for r in rows() if r[1] is None or len(r[1]) < 5000] + [(1000 + k, t) for k, t in enumerate(TEXTS)]
    table = spark.createDataFrame(short, "doc_id long, text string").repartition(3)
    expected = _expected(short)
    assert collections.Counter(map(tuple, alignment.align_corpus(table, tokens.default_path(), PIECES).collect())) == expected
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)  # counts of many id pairs are joined by a shuffle
    assert collections.Counter(map(tuple, alignment.align_corpus(table, tokens.default_path(), PIECES).collect())) == expected


def test_long_and_clashing_rows(docs, no_docs):
    found = alignment.align_corpus(docs, tokens.default_path(), PIECES).collect()
    assert len(found) == len(rows()) and max(r.n_a for r in found) > 30_000
    assert alignment.align_corpus(no_docs, tokens.default_path(), PIECES).count() == 0


def test_pointers_lead_to_the_last_token_of_a_group():
    # bytes 0-4 hold a chain of overlaps, byte 5 a pair of equal tokens
    assert alignment.terminal_tokens(np.array([2, 4, 5, 6]), np.array([1, 3, 5, 6])).tolist() == [6, 6, 6, 7, 6, 6, 6, 7]
