"""Toxicity of documents by gradient-boosted trees over a few dense features.

The features are densities of a lexicon learned from labelled documents, how close its
words stand to a second-person address, and the rates of capitals, of exclamation and
question marks and of disguised spellings. An isotonic regression turns the trees' output
into a frequency. Lexicon, trees and calibration are learned from separate documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import packed, uniform, written

#: Labelled documents that are learned from, on average; all if there are fewer.
SAMPLE = 20_000
#: A lexicon entry stands in so many toxic documents at least, and so many times more often than in others.
LEAST_TOXIC, LIFT = 4, 20.0
LEXICON_SIZE = 5_000
#: Common insults, which count as entries even where labels are few.
INSULTS = (
    "bastard clown disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic scum stupid trash worthless".split()
)
#: Beginnings of words that count as entries beside whole words, which catches inflected forms.
STEMS = (4, 5, 6)
NEAR = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie ihnen tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros os vuestro vuestra".split()
)
#: Digits and signs that stand for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_]+(?:[@$!*.\-_0-9]+[^\W_]+)*")
FEATURES = (
    "lexicon_density", "lexicon_words", "strongest_word", "weight_per_word", "near_second_person",
    "capitals", "exclamations", "disguised", "disguised_lexicon",
)


def entries(word: str) -> Iterator[str]:
    """The lexicon entries a word can match: itself and its beginnings."""
    yield word
    for n in STEMS:
        if len(word) >= n:
            yield word[:n] + "*"


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries: the logarithm of how much more often toxic documents hold them."""

    weight: dict[str, float]

    def of(self, word: str) -> float:
        return max(self.weight.get(e, 0.0) for e in entries(word))


def measure(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all 0 for a text without words."""
    text = text or ""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    weights = {w: x for w in set(words) if (x := lexicon.of(w))}
    odd = {w: w.translate(DISGUISE) for w in set(words) if not w.isalpha() and not w.isdigit()}
    plain = {w: x for w, p in odd.items() if (x := lexicon.of(re.sub(r"[^\w]|_", "", p))) and w not in weights}
    at = [i for i, w in enumerate(words) if w in weights or w in plain] if weights or plain else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    every = weights | plain
    return [
        len(at) / len(words), float(len(every)), max(every.values(), default=0.0),
        sum(every[words[i]] for i in at) / len(words), near / len(at) if at else 0.0,
        sum(map(str.isupper, text)) / len(text), (text.count("!") + text.count("?")) / len(words),
        sum(w in odd for w in words) / len(words) if odd else 0.0, float(len(plain)),
    ]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words and beginnings of words that mark the toxic rows of ``labelled(text, toxic)``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame.text, frame.toxic):
                held[toxic].update({e for w in set(WORD.findall(text.lower())) for e in entries(w)})
                held[toxic][""] += 1
            for toxic, n in held.items():
                yield pd.DataFrame({"entry": list(n), "toxic": toxic, "n": list(n.values())}).astype({"toxic": "int64", "n": "int64"})

    rows = labelled.where("text is not null").select("text", F.col("toxic").cast("long").alias("toxic"))
    counts = written(rows.mapInPandas(count, "entry string, toxic long, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"),
    ), "lexicon")
    known = dict.fromkeys(INSULTS, float(np.log(LIFT)))
    total = counts.where("entry = ''").first()
    if total is None:
        return Lexicon(known)
    lift = ((F.col("t") + 0.5) / (total.t + 1)) / ((F.col("c") + 0.5) / (total.c + 1))
    best = counts.where(f"entry != '' and t >= {LEAST_TOXIC}").withColumn("lift", lift).where(f"lift >= {LIFT}")
    learned = best.orderBy(F.desc("lift"), "entry").limit(LEXICON_SIZE).collect()
    return Lexicon(known | {r.entry: float(np.log(r.lift)) for r in learned})


@dataclass(frozen=True)
class Model:
    """``trees`` and ``calibration`` are null if the labels did not allow them."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def features(text: Column, lexicon: Lexicon) -> Column:
    """The values of ``FEATURES`` for a text column."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t, lexicon) for t in texts])

    return measured(text)


def _raw(measured: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(measured.withColumn("features", array_to_vector("measured")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def learn(docs: DataFrame, labels: DataFrame, seed: int = 7) -> Model:
    """Learn from ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``, ``toxic`` being 0 or 1.

    Other labels, null ones included, are left out. Of more than ``SAMPLE`` labelled documents
    about that many are used, chosen by a hash of ``doc_id``: half for the lexicon, three tenths for
    the trees, the rest for calibration. Trees need both labels, or else every score is 0.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rate = SAMPLE / max(1, labels.count())
    draw = uniform(F.lit(seed), F.col("doc_id"))
    chosen = labels.where(draw < rate).withColumn("part", uniform(F.lit(seed + 1), F.col("doc_id")))
    rows = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    lexicon = learn_lexicon(rows.where("part < 0.5"))
    measured = written(rows.where("part >= 0.5").select(
        F.col("toxic").cast("double").alias("label"), "part", features(F.col("text"), lexicon).alias("measured")
    ), "measured")
    fit, rest = measured.where("part < 0.8"), measured.where("part >= 0.8")
    if fit.select("label").distinct().count() < 2:
        return Model(lexicon, None, None)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=seed).fit(
        fit.select("label", array_to_vector("measured").alias("features"))
    )
    if rest.select("label").distinct().count() < 2:
        return Model(lexicon, trees, None)
    return Model(lexicon, trees, IsotonicRegression(featuresCol="raw", predictionCol="frequency").fit(_raw(rest, trees)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the calibrated frequency of toxic documents among similar ones.

    Equal frequencies are told apart by the trees' own output, with a hundredth of the weight.
    Texts that are null or empty are scored like any other text without lexicon words.
    """
    if model.trees is None:
        return docs.select(packed(docs, "score"), F.lit(0.0).alias("score")).select("row.*", "score")
    measured = docs.select(packed(docs, "score"), features(F.col("text"), model.lexicon).alias("measured"))
    found, blended = _raw(measured, model.trees), F.col("raw")
    if model.calibration is not None:
        found, blended = model.calibration.transform(found), 0.99 * F.col("frequency") + 0.01 * F.col("raw")
    return found.select("row.*", F.least(F.lit(1.0), F.greatest(F.lit(0.0), blended)).alias("score"))
