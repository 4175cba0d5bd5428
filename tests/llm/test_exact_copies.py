"""Exact copies against a plain grouping, and an index that outlives deliveries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from vaultline.llm import exact

SCHEMA = "doc_id long, text string"


def result(df) -> dict:
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_copies_match_a_plain_grouping(spark, workdir):
    rng = random.Random(5)
    pool = ["Tea", "tEA", "tea ", "", None, "É", "é", "İ", "ﬀ", "x" * 100_000, "line\nbreak"]
    rows = [(i, rng.choice(pool)) for i in range(400)] + [(1000 + i, "HOT text") for i in range(300)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        groups[hashlib.sha256(plain.encode()).digest()].append(doc_id)
    want = {i: (max(ids), len(ids), i == max(ids), d) for d, ids in groups.items() for i in ids}
    got = exact.deduplicate(spark.createDataFrame(rows, SCHEMA), f"{workdir}/index", "first").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in got} == want


def test_later_deliveries_meet_the_stored_index(spark, workdir):
    folder = f"{workdir}/index"
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], SCHEMA)
    second = spark.createDataFrame([(9, "A"), (10, "c"), (11, "c")], SCHEMA)
    want = {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True)}
    assert result(exact.deduplicate(first, folder, "first")) == want
    later = {9: (2, 1, False), 10: (11, 2, False), 11: (11, 2, True)}
    assert result(exact.deduplicate(second, folder, "second")) == later
    # A new session knows nothing of the table, only its folder.
    spark.sql(f"DROP TABLE {exact.open_index(spark, folder)}")
    assert result(exact.deduplicate(first, folder, "first")) == want
    assert result(exact.deduplicate(second, folder, "second")) == later
    assert spark.table(exact.open_index(spark, folder)).count() == 3


def test_the_index_is_not_shuffled(spark, workdir):
    exact.deduplicate(spark.createDataFrame([(1, "a")], SCHEMA), f"{workdir}/index", "first")
    index = spark.table(exact.open_index(spark, f"{workdir}/index"))
    joined = spark.range(9).selectExpr("cast(string(id) as binary) digest").join(index.hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_odd_rows(spark, workdir):
    assert exact.deduplicate(spark.createDataFrame([], SCHEMA), f"{workdir}/none", "first").count() == 0
    rows = [(None, "a", 0), (None, "a", 0), (5, "a", 1), (5, "a", 1), (None, None, 2), (None, "", 2)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = exact.deduplicate(odd, f"{workdir}/odd", "first").collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 2, False), (0, 2, True), (5, 4, False), (5, 4, False), (5, 4, False), (5, 4, True)
    ]
