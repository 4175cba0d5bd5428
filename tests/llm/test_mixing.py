"""Target weights, whole copies and repeatable choices of the source mix."""

from __future__ import annotations

import random
from collections import defaultdict

from vaultline.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def rows(n: int = 3000) -> list[tuple]:
    rng = random.Random(3)
    names = ["a", "a", "a", "a", "b", "c", "d", None]
    return [(i, rng.choice(names), "word " * rng.randint(1, 60)) for i in range(n)]


def test_sources_meet_their_targets(spark):
    got = mixing.mix_sources(spark.createDataFrame(rows(), SCHEMA), (5.0, 2.0, 1.0)).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    for source, want in target.items():
        assert abs(taken[source] - want) <= 60
        assert want <= 3 * size[source] + 1e-6
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3


def test_small_sources_come_near_their_targets(spark):
    """A few long documents decide a small source; its short ones make up for what they miss."""
    rng = random.Random(8)
    docs = [(i, "abc"[i % 3], "word " * rng.choice([1, 3, 8, 20, 60, 900, 2500])) for i in range(240)]
    taken, target = defaultdict(int), {}
    for r in mixing.mix_sources(spark.createDataFrame(docs, SCHEMA), (5.0, 2.0, 1.0)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)


def test_reruns_agree_whatever_the_partitions(spark):
    docs = spark.createDataFrame(rows(500), SCHEMA)
    first, second = (
        {r.doc_id: r.copies for r in mixing.mix_sources(d, (5.0, 2.0, 1.0)).collect()} for d in (docs, docs.repartition(7))
    )
    assert first == second


def test_expected_copies_are_kept(spark):
    docs = spark.createDataFrame([(i, "a" if i % 4 else "b", "one two") for i in range(400)], SCHEMA)
    total = defaultdict(int)
    for seed in range(4):
        for r in mixing.mix_sources(docs, (1.0, 1.0), seed=seed).collect():
            total[r.source] += r.copies
    assert total == {"a": 4 * 200, "b": 4 * 200}


def test_excess_over_the_bound_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5.0, 2.0, 1.0), 3).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 670.0}


def test_rows_without_an_id_are_dealt_over_all_buckets(spark, monkeypatch):
    largest, level = [], mixing._level

    def watched(units, buckets, seed):
        folded = level(units, buckets, seed)
        largest.append(max(len(r.done) for r in folded.select("done").collect()))
        return folded

    monkeypatch.setattr(mixing, "_level", watched)
    docs = spark.createDataFrame([(None, "a" if i % 4 else "b", "one two") for i in range(2000)], SCHEMA)
    assert mixing.mix_sources(docs, (1.0, 1.0)).count() == 2000
    assert max(largest) < 3 * mixing.BUCKET


def test_odd_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), (1.0,)).count() == 0
    odd = [(1, None, None), (1, None, None), (None, "a", ""), (2, "a", "x"), (2, "a", "x"), (3, "b", "y " * 30_000)]
    got = mixing.mix_sources(spark.createDataFrame(odd, SCHEMA), (1.0,)).collect()
    assert len(got) == len(odd)
    assert all(r.taken == 0 for r in got if r["size"] == 0)
