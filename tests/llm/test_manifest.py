"""The manifest against a tree built by hand, and proofs for some rows only."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vaultline.llm import merkle

SCHEMA = "doc_id long, source string, leaf string, claimed string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [h(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0]


def rows(sizes: dict) -> list[tuple]:
    made = [(i, s, h(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(made)
    return [(i, s, leaf, leaf if i % 5 else h("changed")) for i, s, leaf in made]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4}, {"b": 3, "a": 1}, {None: 2, "é": 28, "z": 1, "Z": 2500, "a": 9}])
def test_roots_and_proofs(spark, sizes, monkeypatch):
    monkeypatch.setattr(merkle, "PROOF_LEAVES", 700)
    by_source = defaultdict(list)
    for _, source, leaf, _ in sorted(rows(sizes), key=lambda r: r[0]):
        by_source[source].append(leaf)
    subroots = {s: plain_root(by_source[s]) for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))}
    root = plain_root(list(subroots.values()))
    manifest = merkle.build_manifest(spark.createDataFrame(rows(sizes), SCHEMA))
    assert manifest.root == root
    proven = merkle.prove(manifest, claimed="claimed").collect()
    assert len(proven) == sum(sizes.values())
    for r in proven:
        assert (r.root, r.subroot) == (root, subroots[r.source])
        assert r.verified == (r.doc_id % 5 > 0) == (r.folded_root == root)


def test_some_rows_are_proven_with_few_nodes(spark):
    manifest = merkle.build_manifest(spark.createDataFrame(rows({"a": 100, "b": 7}), SCHEMA))
    manifest.leaves = manifest.leaves.where(F.col("doc_id").isin(0, 1, 50))
    proven = merkle.prove(manifest).collect()
    assert len(proven) == 5 and all(r.verified for r in proven)


def test_missing_nodes_are_the_fewest():
    assert list(merkle.missing_nodes(range(9), 9)) == []
    assert list(merkle.missing_nodes([4], 10)) == [(0, 3), (0, 5), (1, 0), (1, 2), (2, 1)]
    assert list(merkle.missing_nodes([3, 4, 5], 9)) == [(1, 0), (1, 2)]
    assert list(merkle.missing_nodes([0], 1)) == []


def test_a_digest_tells_fields_and_nulls_apart(spark):
    row = spark.range(1).select(
        merkle.leaf_digest(F.lit(12), F.lit(None), F.lit("é\n")).alias("a"), merkle.leaf_digest(F.lit("-"), F.lit("")).alias("b")
    ).first()
    assert tuple(row) == (h("2:12-3:é\n"), h("1:-0:"))


def test_odd_rows(spark):
    empty = merkle.build_manifest(spark.createDataFrame([], SCHEMA))
    assert empty.root is None and merkle.prove(empty).count() == 0
    odd = [(None, None, h("x"), None), (None, None, h("x"), None), (7, None, h("y"), None), (7, None, h("w"), None)]
    first, again = (
        merkle.build_manifest(spark.createDataFrame([(*r, 1, 2) for r in part], SCHEMA + ", idx2 int, extra int"))
        for part in (odd, odd[::-1])
    )
    assert first.root == again.root == plain_root([h("x"), h("x"), h("w"), h("y")])
    assert all(r.verified and r.extra == 2 for r in merkle.prove(first).collect())
