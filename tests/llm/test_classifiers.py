"""Held-out accuracy of the language and toxicity models on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from vaultline.llm import language, toxicity

SYLLABLES = {"aa": "ka lo mi ru té no".split(), "bb": "sch pfe ung öst ein ber".split(), "cc": "ción que ado ñar los mi".split()}


def text_in(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, text_in(lang, rng, 40), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=240))]
    schema = "doc_id long, text string, lang string"
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 345 !?", "cc"), (903, text_in("bb", rng, 9), None), (904, text_in("cc", rng, 60_000), "cc")]
    docs = spark.createDataFrame(rows + odd, schema).withColumn("score", F.lit("replaced"))
    model = language.learn(docs.where("doc_id % 2 = 0 and doc_id < 900"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert len(got) == len(rows + odd)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 2]) > 0.98
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[903].lang_pred == "bb" and got[904].lang_pred == "cc"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_code_lengths_match_a_context_tree():
    text = b"abracadabra abracadabra"
    s = language._folded(text)
    grams = pd.Series([int.from_bytes(bytes(s[i - 3 : i + 1]), "big") for i in range(3, len(s))]).value_counts()
    model = language.build(pd.DataFrame({"lang": "xx", "gram": grams.index, "n": grams.to_numpy()}))
    history = [tuple(s[i - 3 : i + 1]) for i in range(3, len(s))]

    def bits(context: tuple, symbol: int) -> float:
        escapes = 0.0
        for k in range(3, -1, -1):
            after = [h[-1] for h in history if h[3 - k : 3] == context[3 - k :]]
            if symbol in after:
                return escapes + np.log2((len(after) + len(set(after))) / after.count(symbol))
            escapes += np.log2((len(after) + len(set(after))) / len(set(after))) if after else 0.0
        return escapes + np.log2(model.size)

    def bits_of(text: bytes) -> float:
        f = language._folded(text)
        return sum(bits(tuple(f[i - 3 : i]), f[i]) for i in range(3, len(f)))

    for sample in (text, b"cab", b"bra bra", b"dad"):
        assert abs(model.code_lengths(sample)[0] - bits_of(sample)) < 1e-3


def test_more_languages_keep_the_same_context():
    """A language is told from its neighbours as before when fifty others, made up of shifted letters, join them."""
    def grams(lang: str, text: bytes) -> pd.DataFrame:
        return next(language._count_grams(iter([pd.DataFrame({"lang": [lang], "text": [text]})])))

    text = b"the quick brown fox jumps over the lazy dog and runs away from the angry bees "
    shifted = {f"l{i:02}": bytes((b - 97 + i) % 26 + 97 if b != 32 else 32 for b in text) if i < 26 else f"word{i} ".encode() * 9 for i in range(50)}
    few = language.build(pd.concat([grams(k, v) for k, v in [*shifted.items()][:4]]))
    many = language.build(pd.concat([grams(k, v) for k, v in shifted.items()]))
    for sample in (b"lazy bees", b"unseen words \xc3\xa9", text):
        assert np.allclose(few.code_lengths(sample), many.code_lengths(sample)[:4], atol=1e-3)
    assert len(many.levels) == 4 and many.predict(b"the angry fox")[0] == "l00"


def test_no_labelled_text_means_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.learn(docs)).first().lang_pred == "und"
    assert language.identify(docs.limit(0), language.learn(docs)).count() == 0


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        toxic = int(i % 6 == 0)
        words = text_in(rng.choice(list(SYLLABLES)), rng, 50).split()
        if toxic:  # made-up insults, in inflected forms
            for _ in range(4):
                words[rng.randrange(50)] = "blargh" + rng.choice(["", "en", "s"])
        rows.append((i, " ".join(words), "x"))
        labels.append((i, toxic))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "lo mi " * 50_000, "x")]
    labels += [(2000, None), (3000, 1), (1, 0), (None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prediction string")
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 5 != 0"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).where("prediction = 'x'").collect()}
    held = [i for i in range(900) if i % 5 == 0]
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 6 == 0) for i in held]) > 0.97
    assert max(got[2000], got[2001], got[2002]) < 0.5


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().score == 0.0
