"""Spans of a text by kind, their list form and their digest."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import accumulate

#: kind, start and end in code points, end exclusive
Span = tuple[str, int, int]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(listed(spans).encode()).hexdigest()


def not_within(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that lie in none of ``taken``; takes little more time than sorting them."""
    taken = sorted(taken, key=lambda s: s[1])
    starts, reach = [t[1] for t in taken], [0, *accumulate((t[2] for t in taken), max)]
    return [s for s in spans if reach[bisect_right(starts, s[1])] < s[2]]
