"""The interval join against all pairs, on made-up intervals."""

import random

import pytest

from marketfold.operators import intervals


@pytest.mark.parametrize("key", [(), ("k",)])
def test_overlaps_equal_all_pairs(spark, key):
    rng = random.Random(6)
    made = lambda n: [(i, rng.choice("ab"), s := rng.randint(-300, 300), s + rng.choice([-1, 0, 0, 1, 3, 8, 100, 5000])) for i in range(n)]
    a, b = made(60) + [(99, "a", None, 3), (98, None, 0, 5)], made(50)
    frame = lambda rows: spark.createDataFrame(rows, "i int, k string, s long, e long")
    found = [(r.left.i, r.right.i) for r in intervals.overlapping(frame(a), frame(b), ("s", "e"), ("s", "e"), key).collect()]
    whole = lambda r: r[2] is not None and r[2] <= r[3]
    expected = {(x[0], y[0]) for x in a for y in b if whole(x) and whole(y) and x[2] <= y[3] and y[2] <= x[3] and (not key or x[1] == y[1])}
    assert len(found) == len(set(found)) and set(found) == expected
