"""The manifest's root and proofs against a tree built in plain Python."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm.manifest import build_manifest, verify_rows

SCHEMA = "doc_id long, source string, text string, address string, leaf string"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root(level):
    while len(level) > 1:
        level = [digest(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, "é": 1, None: 300}, {f"s{i}": i % 5 + 1 for i in range(40)}])
def test_roots_and_tampered_rows(spark, sizes):
    # The texts are made up for the test, and some are changed after the manifest is made.
    rows = [(n * 1000 + i, source, None if i % 7 == 3 else f"Text {i} ü") for n, (source, size) in enumerate(sizes.items())
            for i in range(size)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    trees = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        trees[row[1]].append(leaf(row))
    manifest = build_manifest(docs, COLUMNS)
    assert manifest.root == root([root(t) for t in trees.values()])
    received = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in verify_rows(manifest, received, COLUMNS).collect()}
    assert len(got) == len(rows)
    for row in rows:
        found = got[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf(row), root(trees[row[1]]), manifest.root)
        assert found.verified == (row[0] % 3 != 0 or row[2] is None) == (found.folded_root == manifest.root)


def test_repeated_unknown_and_missing_rows(spark):
    rows = [(1, "a", "x")] * 40 + [(None, "a", "y"), (None, None, None), (2, "a", "")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    manifest = build_manifest(docs, COLUMNS)
    assert all(r.verified for r in verify_rows(manifest, docs, COLUMNS).collect())
    stranger = spark.createDataFrame([(9, "a", "x", "", "")], SCHEMA)
    found = verify_rows(manifest, stranger, COLUMNS).collect()
    assert [(r.doc_id, r.leaf, r.verified) for r in found] == [(9, None, False)]
    empty = build_manifest(docs.limit(0), COLUMNS)
    assert empty.root is None and verify_rows(empty, docs.limit(0), COLUMNS).count() == 0
    assert not verify_rows(empty, stranger, COLUMNS).first().verified
