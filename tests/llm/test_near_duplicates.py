"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from vaultline.llm import simhash
from vaultline.llm.components import components


def plain_fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = list(base)
    for text in base[:6]:  # near copies: one word replaced
        for _ in range(3):
            parts = text.split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    texts += [base[0], base[0].upper(), None, "", " \t\n", "one", "one two", "x " * 70_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clashing name"))
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs, 3, 3).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in rows}
    groups = plain_groups(prints, 3)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) <= len(texts) - 8  # the texts do form groups


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_links_miss_no_pair(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        p = rng.getrandbits(64)
        prints |= {p} | {p ^ sum(1 << b for b in rng.sample(range(64), n)) for n in range(1, max_bits + 2)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(p,) for p in signed.values()], "fp long")
    got = {frozenset((r.a, r.b)) for r in simhash.links(rows, max_bits).collect()}
    want = {frozenset((signed[a], signed[b])) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= max_bits}
    assert got == want


def test_components_of_chain_star_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(2, 30)]
    links = spark.createDataFrame(chain + star + star + [(5, 5), (7, 8)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 30)}


def test_empty_table_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 3).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "other words here now")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(rows, 3, 3).collect()), key=str)
    assert got == [(4, 4), (None, 4), (None, None)]
