"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the tables as views named after them and is
used by the tests as an independent statement of the query's result.
Instants are compared in UTC; local dates and text use UTC+8.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
