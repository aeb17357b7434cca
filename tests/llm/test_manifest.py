"""The manifest against a tree built in memory."""

import collections
import hashlib
import zlib

import pytest

from marketfold.llm import manifest
from tests.llm.conftest import SCHEMA, rows


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top of a tree and each leaf's runs of siblings, as (before, after)."""
    paths, above = [[] for _ in nodes], {k: [k] for k in range(len(nodes))}
    while len(nodes) > 1:
        for k in range(len(nodes)):
            first = k - k % 8
            for leaf in above[k]:
                paths[leaf].append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 8])))
        above = {k: [leaf for j in range(8 * k, min(8 * k + 8, len(nodes))) for leaf in above[j]] for k in range(-(-len(nodes) // 8))}
        nodes = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def _leaf(row, text):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)])


def _expected(table):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = collections.defaultdict(list)
    for row in table:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
        trees[g] = _tree([_leaf(r, r[1]) for r in groups[g]])
    root, tops = _tree([trees[g][0] for g in order])
    out = collections.Counter()
    for g, top in zip(order, tops):
        for row, path in zip(groups[g], trees[g][1]):
            edit = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            node = _leaf(row, row[1].translate(low) if edit else row[1])
            for before, after in path + top:
                node = _hash(before, node, after)
            proof = _hash(*[b + a for b, a in path + top])
            out[row[0], _leaf(row, row[1]), trees[g][0], root, proof, node, node == root] += 1
    return out


def test_proofs_match_a_tree_in_memory(docs):
    assert collections.Counter(map(tuple, manifest.verified_after_edits(docs).collect())) == _expected(rows())


@pytest.mark.parametrize("n", [1, 512, 513, 4200])
def test_trees_of_several_stored_levels(spark, n):
    table = [(k, f"Text {k}", "xx" if k % 5 else "yy", "s", 1, None, None) for k in range(n)]
    found = manifest.verified_after_edits(spark.createDataFrame(table, SCHEMA).repartition(5)).collect()
    assert collections.Counter(map(tuple, found)) == _expected(table)


def test_no_rows(no_docs):
    assert manifest.verified_after_edits(no_docs).count() == 0
