"""Stages of the corpus pipeline on documents with missing labels, and with missing and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from vaultline.llm import decontamination

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_with_a_letter_stay_whatever_their_labels(spark, workdir, lang):
    texts = ["some words", "\u00e9", "12 345 !?", "", None, "more words"]
    docs = spark.createDataFrame([(i, text, lang, "a") for i, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, workdir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]


def words(seed: int, n: int = 40) -> str:
    return " ".join(f"w{i}" for i in random.Random(seed).choices(range(9000), k=n))


def test_near_copies_take_no_other_rows_of_their_id_along(spark, workdir):
    rows = [(1, words(1)), (None, words(1)), (None, words(2)), (5, words(1)), (5, words(3)), (None, words(4)), (None, words(4))]
    docs = spark.createDataFrame([(i, text, None, "a") for i, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, workdir)
    want = [(1, words(1)), (None, words(2)), (5, words(3)), (None, words(4))]
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_a_passage_condemns_its_own_row_only(spark):
    rows = [(None, words(1)), (None, words(2)), (3, "before " + words(1)), (3, words(3)), (4, None)]
    benchmark = spark.createDataFrame([(7, words(1))], "item_id long, text string")
    kept = decontamination.decontaminate(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_mix_counts_each_row_of_an_id(spark, workdir):
    sources = ["a"] * 50 + ["b"] * 150
    docs = spark.createDataFrame([(None if i % 2 else 1, f"{i} word", None, s) for i, s in enumerate(sources)], SCHEMA)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, workdir).collect()
    taken = [sum(r.source == s for r in mixed) for s in "ab"]
    # Weights 5 to 2 of 200 rows, each source within half a document of its target.
    assert abs(taken[0] - 200 * 5 / 7) <= 1 and abs(taken[1] - 200 * 2 / 7) <= 1
