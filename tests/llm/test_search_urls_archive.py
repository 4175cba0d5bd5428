"""Exact search, URL rules and web archives against plain versions and round trips."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vaultline.llm import topk, urls, warc


def plain_top(rows: list[tuple], query: tuple, k: int) -> list[tuple]:
    scored = [(-sum(a * b for a, b in zip(v, query[1])), i) for i, v in rows if i != query[0]]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_search_equals_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(topk, "RANGE_VALUES", 400)
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (5, 8))
    rows = [(i, [int(x) for x in centres[i % 5] + rng.integers(-20, 20, 8)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(30)]  # ties
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in topk.top_k(frame, frame.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q[0]: plain_top(rows, q, 10) for q in rows if q[0] % 100 == 0}


def test_repeated_queries_keep_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [int(x) for x in rng.integers(-300, 300, 4)]) for i in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    other = (0, [7, -7, 7, -7])
    queries = spark.createDataFrame([rows[0], rows[0], rows[0], rows[1], other], "vec_id long, vector array<long>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(frame, queries, 10).collect())
    assert got == sorted((q[0], n, *hit) for q in (rows[0], rows[1], other) for n, hit in enumerate(plain_top(rows, q, 10), 1))


def test_blocks_are_pruned_without_loss(monkeypatch):
    scored = []
    products = topk._products
    monkeypatch.setattr(topk, "_products", lambda rows, queries: scored.append(len(rows) * len(queries)) or products(rows, queries))
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, (3000, 4)) + np.repeat(rng.integers(-900, 900, (12, 4)), 250, 0)
    ids, queries = np.arange(3000), rows[::500]
    found, scores = topk.search_blocks(topk.build_blocks(ids, rows), ids[::500], queries, 5)
    assert sum(scored) < 0.4 * len(rows) * len(queries)
    for n, q in enumerate(queries):
        assert list(zip(found[n], scores[n])) == plain_top(list(zip(ids, rows.tolist())), (n * 500, q.tolist()), 5)


def test_unusable_vectors_and_large_values(spark):
    rows = [(0, [0.5, -0.0004]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (None, [9.0, 9.0]), (7, [3e12, 3e12])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = frame.select("vec_id", topk.quantise(F.col("embedding"), 1024).alias("vector"))
    got = topk.top_k(whole, whole.where("vec_id = 0"), 10).orderBy("rank").collect()
    big = int(3e12 * 1024)
    assert [tuple(r) for r in got] == [(0, 1, 7, 512 * big - big), (0, 2, 1, 512 * 1024 - 2048)]
    assert topk.top_k(whole.limit(0), whole, 10).count() == 0


RULES = (("allow", "org", "/"), ("block", "bad.org", "/a"), ("allow", "bad.org", "/ab/"), ("block", "com", ""))


def plain_rule(host: str, path: str) -> tuple[str | None, str]:
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_url_rules_match_a_plain_check(spark):
    rng = random.Random(6)
    hosts = ["bad.org", "www.Bad.org", "notbad.org", "org", "x.y.com", "com", "net", "a..org", "", "münchen.net"]
    paths = ["", "/", "/a", "/ab/c", "/ab", "/A", "/b?x=/a", "?q", "#f", "/a#/ab/"]
    pages = [(i, f"http://{rng.choice(hosts)}{rng.choice(paths)}", "x") for i in range(400)]
    pages += [(900, None, "x"), (901, "no scheme/a", "x"), (902, "http://" + "a." * 5000 + "bad.org/ab/", "x"), (902, "http://bad.org/a", "x")]
    got = urls.judge(spark.createDataFrame(pages, "page_id long, url string, rule string"), RULES).collect()
    assert len(got) == len(pages)
    for r in got:
        rest = (r.url or "").partition("://")[2]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *plain_rule(host, path))


def test_cascade_is_exact_over_its_universe(spark):
    def keys(ids: range):
        return spark.createDataFrame([(i,) for i in ids], "i long").select(F.xxhash64("i").alias("a"), F.xxhash64("i", F.lit(1)).alias("b"))

    universe = keys(range(5000))
    levels = urls.build_cascade(keys(range(0, 400)), universe)
    every = universe.toPandas()
    wanted = set(keys(range(0, 400)).toPandas().a)
    assert len(levels) > 1
    assert (urls.listed(levels, every.a.to_numpy(), every.b.to_numpy()) == every.a.isin(wanted)).all()


def test_archive_round_trip(spark, workdir):
    pages = [
        (5, "http://a/", "same é"), (3, "http://b/ x\r\n", "same é"), (9, None, "same é"), (1, "http://c/", None), (2, "http://d/", ""),
        (4, "http://e/", "WARC/1.1\r\n\r\n0\r\n\r\n" * 20_000), (6, "http://f/", "ü" * 70_000), (None, "http://g/", "alone"),
    ]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/warc")
    got = {r.record_id.split(":")[2]: r for r in warc.read_archive(spark, f"{workdir}/warc").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        r = got["" if page_id is None else str(page_id)]
        if page_id in (5, 9, 2):
            assert r.type == "revisit" and r.payload is None
            assert r.refers_to.split(":")[2] == ("1" if page_id == 2 else "3")
        else:
            assert r.type == "response" and bytes(r.payload) == (html or "").encode()
    assert got["3"].uri == "http://b/%20x%0D%0A"
    parts = warc.read_records(spark, f"{workdir}/warc").where("segment is not null")
    assert parts.where("type = 'continuation'").count() >= 5


def test_repeated_pages_are_stored_each(spark, workdir):
    long, other = "ab" * warc.SEGMENT_BYTES, "cd" * warc.SEGMENT_BYTES
    pages = [(1, "u", long), (1, "u", long), (1, "v", long), (2, "u", long), (2, "u", long), (None, "u", other), (None, "u", other)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/warc")
    got = warc.read_archive(spark, f"{workdir}/warc").collect()
    stored = {r.record_id: bytes(r.payload).decode() for r in got if r.type == "response"}
    assert len({r.record_id for r in got}) == len(got) == len(pages)
    assert sorted(stored.values()) == [long] * 3 + [other] * 2
    assert [stored[r.refers_to] for r in got if r.type == "revisit"] == [long] * 2


def test_payloads_below_the_limit_are_stored_each(spark, workdir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{workdir}/warc", least_bytes=3)
    got = {r.record_id.split(":")[2]: r.type for r in warc.read_archive(spark, f"{workdir}/warc").collect()}
    assert got == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_broken_records_have_no_payload():
    assert warc.unchunked(warc.chunked(b"x" * 20_000)) == b"x" * 20_000
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None and warc.unchunked(b"") is None
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain" and warc.http_payload(None) is None
    parts = pd.DataFrame({"segment": [2, 1], "block": [b"b", b"a"], "total_length": [2, None]})
    assert warc.join_segments(parts) == b"ab"
    assert warc.join_segments(parts.assign(total_length=[3, None])) is None
    assert warc.join_segments(parts[:1]) is None


@pytest.mark.parametrize("empty", ["page_id long, url string, html string"])
def test_empty_tables(spark, workdir, empty):
    pages = spark.createDataFrame([], empty)
    assert urls.judge(pages, RULES).count() == 0
    warc.write_archive(pages, f"{workdir}/none")
    assert warc.read_archive(spark, f"{workdir}/none").count() == 0
