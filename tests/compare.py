"""Compare a Spark result with rows from elsewhere as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_text(x) -> str:
    return str(round(x, 6)) if isinstance(x, float) else str(x)


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _same(a, b) -> bool:
    """Equal, with doubles equal up to summation-order noise."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return norm_rows([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def assert_same(left: list[tuple], right: list[tuple], label: str = "") -> None:
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
        assert ok, f"{label}: row {i} differs\n  {a}\n  {b}"
