"""Hash trees against a plain recursion over lists."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chatsieve.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string, rank long, node string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root over ``nodes``, and for each of them its left and right siblings on every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def plain_manifest(rows, later):
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in by_source[s]]) for s in sources]
    root, above = tree([t[0] for t in trees])
    out = []
    for source, (subroot, paths), top in zip(sources, trees, above, strict=True):
        for row, path in zip(by_source[source], paths, strict=True):
            node = leaf(later(row))
            for left, right in path + top:
                node = digest(left, node, right)
            siblings = [left + right for left, right in path + top]
            out.append((row[0], leaf(row), subroot, root, digest(*siblings), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("digits", [1, 3])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FAN_OUT**digits)
    sizes = {None: 17, "": 1, "a": 300, "é": 16, "z": 257, "b": 2} | {f"s{i}": 1 for i in range(20)}
    rows = [(i * 7 + len(s or ""), s, None if i % 9 == 0 else f"Text {i} ü") for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "no id"), (3, "a", ""), (3, "a", ""), (3, "a", "other")]
    table = spark.createDataFrame([(*r, "x", 0, "y") for r in rows], SCHEMA)
    columns = ["doc_id", "source", "text"]
    found = manifest.manifest(table, columns, {"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))})
    expected = plain_manifest(rows, lambda r: (*r[:2], r[2].lower() if r[2] and r[0] is not None and r[0] % 5 == 0 else r[2]))
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_a_single_row_is_the_root_and_no_row_gives_none(spark):
    table = spark.createDataFrame([(1, "a", "t", "x", 0, "y")], SCHEMA)
    (row,) = manifest.manifest(table, ["doc_id", "text"]).collect()
    assert row.leaf == row.root == row.folded_root == leaf((1, "t")) and row.verified and row.proof_sha256 == digest()
    assert manifest.manifest(table.limit(0), ["doc_id", "text"]).collect() == []
