"""Personal data in texts, also where it is disguised.

Addresses and numbers are found as written first. Then a transducer rewrites look-alike
characters, spelled digits and words for "@" and "." while it keeps where each piece came
from; what the same rules find in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketfold.llm import tables
from marketfold.llm.spans import Span, digest, listed, not_within

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?:[0-9][\x20-]?){12,}[0-9]")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each "@": the local part reaches back to the last match at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain(text: str) -> list[Span]:
    """Spans of data as written, by kind, then start."""
    spans: list[Span] = [("email", *s) for s in emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


#: Digits as words: English, German, French, Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())}
#: Cyrillic and Greek letters that look like Latin ones, and what they look like.
_LOOKALIKES = dict(zip("асеіјорѕхуАВЕКМНОРСТХοΟ", "aceijopsxyABEKMHOPCTXoO"))
_HIDDEN = re.compile("[\u00ad\u0370-\u052f\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u200b-\u200d\u2060\u2460-\u249b\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]")
_WORD = "|".join(sorted(_DIGIT, key=len, reverse=True))
_SPELLED = re.compile(rf"(?i)\b(?:(?:plus[ -]{{1,2}})?(?:{_WORD}|[0-9]+)(?:[ ,-]{{1,2}}(?:{_WORD}|[0-9]+)){{3,}})\b")
_ANY_DIGIT_WORD = re.compile(rf"(?i)\b(?:{_WORD})[ ,-]{{1,2}}(?:{_WORD})[ ,-]{{1,2}}(?:{_WORD})\b")
_DOT = r"(?i:\x20{0,2}[\[({<]\x20?(?:dot|punkt|point|punto|\.)\x20?[\])}>]\x20{0,2}|\x20{1,2}(?:dot|punkt|punto)\x20{1,2})"
_AT = r"(?i:\x20{0,2}[\[({<]\x20?(?:at|arroba|@)\x20?[\])}>]\x20{0,2})"
#: "at" between spaces only counts before names with spelled dots that end in one of these.
_ENDS = "com|org|net|edu|gov|info|io|co|eu|uk|us|de|fr|es|it|nl|ch|at"
_REWRITE = re.compile(rf"(?P<at>{_AT}|\x20{{1,2}}(?i:at|arroba)\x20{{1,2}}(?=(?:[A-Za-z0-9-]{{1,63}}{_DOT}){{1,4}}(?i:{_ENDS})\b))|(?P<dot>(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9]))")
_MAYBE = re.compile(r"(?i)[\[({<]\x20?(?:at|arroba|@|dot|punkt|point|punto|\.)\x20?[\])}>]|\x20(?:dot|punkt|punto)\x20")


class Rewritten:
    """A text after rewriting, with the source span of each of its pieces."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        """edits: source start, source end and new text, in order and apart."""
        parts, self.starts, self.source, self.length, last = [], [], [], 0, 0
        for start, end, new in [*edits, (len(text), len(text), "")]:
            for a, b, piece, kept in ((last, start, text[last:start], True), (start, end, new, False)):
                if piece:
                    self.starts.append(self.length)
                    self.source.append((a, b, kept))
                    parts.append(piece)
                    self.length += len(piece)
            last = end
        self.text = "".join(parts)

    def back(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of a span, and whether it holds anything rewritten."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (a, _, kept), (b, stop, last_kept) = self.source[i], self.source[j]
        rewritten = any(not s[2] for s in self.source[i : j + 1])
        return a + (start - self.starts[i]) * kept, b + end - self.starts[j] if last_kept else stop, rewritten


def _visible(c: str) -> str:
    if c in _LOOKALIKES:
        return _LOOKALIKES[c]
    if (digit := unicodedata.decimal(c, None)) is not None:
        return str(digit)
    if unicodedata.category(c) == "Cf":
        return ""
    shown = unicodedata.normalize("NFKC", c)
    return shown if shown.isascii() else c


def _digits(run: str) -> str:
    words = re.findall(r"[^\W\d_]+|[0-9]+", run.lower())
    return "".join("+" if w == "plus" else _DIGIT.get(w, w) for w in words)


def disguised(text: str) -> list[Span]:
    """Spans in text of data that only shows after rewriting."""
    steps = []
    if not text.isascii() and _HIDDEN.search(text):
        steps.append(lambda t: [(m.start(), m.end(), new) for m in _HIDDEN.finditer(t) if (new := _visible(m[0])) != m[0]])
    if steps or _MAYBE.search(text):
        steps.append(lambda t: [(m.start(), m.end(), "@" if m["at"] else ".") for m in _REWRITE.finditer(t)])
    if steps or _ANY_DIGIT_WORD.search(text):
        steps.append(lambda t: [(m.start(), m.end(), _digits(m[0])) for m in _SPELLED.finditer(t) if not _NOT_WORDS.fullmatch(m[0])])
    chain: list[Rewritten] = []
    for step in steps:
        now = chain[-1].text if chain else text
        if edits := step(now):
            chain.append(Rewritten(now, edits))
    spans = []
    for kind, start, end in plain(chain[-1].text) if chain else []:
        changed = False
        for rewritten in reversed(chain):
            start, end, here = rewritten.back(start, end)
            changed |= here
        if changed:
            spans.append((kind, start, end))
    return spans


_NOT_WORDS = re.compile(r"[0-9 ,-]+")


def find(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of data as written, and those of disguised data that reach beyond them."""
    base = plain(text)
    return base, not_within(disguised(text), base)


SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def scan_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with counts and digest of the data as written, and all spans as text.

    A null or empty text has no spans. Columns of docs that clash with the new ones
    are replaced; repeated rows get equal results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.parts(batches):
            out: dict[str, list] = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
            for value in batch.column(text):
                base, more = find(value.as_py() or "")
                kinds = [s[0] for s in base]
                for kind in KINDS:
                    out[f"n_{kind}"].append(kinds.count(kind))
                out["base_sha256"].append(digest(base))
                out["spans"].append(listed(_sorted(base + more)))
            yield tables.with_columns(batch, out)

    return tables.map_arrow(docs, scan, SCHEMA)


def masked(text: str) -> str:
    """text with each span replaced by its kind in angle brackets; of overlapping ones the first and longest counts."""
    parts, last = [], 0
    base, more = find(text)
    for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """docs with personal data in ``text`` masked, and ``n_chars``, if there, counted anew. Null stays null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.parts(batches):
            texts = [None if v is None else masked(v) for v in batch.column("text").to_pylist()]
            new = {"text": pa.array(texts, batch.schema.field("text").type)}
            if "n_chars" in batch.schema.names:
                old = batch.column("n_chars").to_pylist()
                new["n_chars"] = pa.array([n if t is None else len(t) for t, n in zip(texts, old)], batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)], names=batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return scan_personal_data(tables.read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
