"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the bytes that followed them. A byte that a
context has not seen costs an escape and is looked up in the next shorter context. The
language whose frozen statistics encode a text in the fewest bits is its language.

Code lengths of every sequence that some language has seen are worked out once, escapes included, for all
languages together. Encoding a text is then one lookup a byte; only sequences that no language has seen are looked up again,
a byte shorter. Just what occurs is stored, so the context is as long for many languages as for few.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, packed, uniform

#: Documents a language is learned from, on average; all if it has fewer.
SAMPLE = 1500
#: Bytes of context that the longest statistics have.
ORDER = 3
#: Languages that can be told apart. Each takes four bytes for every sequence that any of them has seen.
MAX_LANGUAGES = 500
#: Bytes that are encoded at a time, whatever the length of a text.
BLOCK = 1 << 18
UNKNOWN = "und"

#: Letters A-Z are lower-cased; all other ASCII characters separate words.
FOLD = bytes(c if c >= 128 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def _folded(text: bytes) -> np.ndarray:
    """The bytes to encode, after three spaces that give the first one its context."""
    return np.frombuffer(b"   " + b" ".join(text.translate(FOLD).split()) + b" ", np.uint8)


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([t is not None and _has_letter(t) for t in texts], dtype=bool)

    return found(text.cast("binary"))


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequences of four bytes for each language, counted within a batch."""
    for frame in frames:
        for lang, texts in frame.groupby("lang").text:
            keys = []
            for text in texts:
                b = _folded(text).astype(np.uint32)
                keys.append(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
            gram, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})


@dataclass(frozen=True)
class Level:
    """Statistics for one length of context: sorted byte sequences, ``(context and byte)`` and ``context`` alone, and
    what the last byte or the escape costs after them, one column a language."""

    sequences: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class Model:
    """``levels[k]`` has the statistics after ``k`` bytes; a byte that none of them knows costs ``log2(size)``."""

    languages: tuple[str, ...]
    levels: tuple[Level, ...]
    size: int = 256

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that the whole text takes in each language."""
        s = _folded(text)
        total = np.zeros(len(self.languages))
        for start in range(ORDER, len(s), BLOCK):
            end = min(len(s), start + BLOCK)
            left = np.zeros(end - start, np.int64)
            for back in range(ORDER, -1, -1):
                left = left << 8 | s[start - back : end - back]
            for k, level in reversed([*enumerate(self.levels)]):
                left = left & ((1 << 8 * (k + 1)) - 1)
                at, known = _find(level.sequences, left)
                total += level.bits[at[known]].sum(0, dtype=np.float64)
                left = left[~known]
                if not len(left):
                    break
                at, known = _find(level.contexts, left >> 8)
                total += level.escapes[at[known]].sum(0, dtype=np.float64)
            total += len(left) * np.log2(self.size)
        return total

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability among those learned."""
        if not text or not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def build(grams: pd.DataFrame) -> Model:
    """A model from ``grams(lang, gram, n)``, counted sequences of four bytes, with escape method C."""
    languages, lang = np.unique(grams.lang.to_numpy(str), return_inverse=True)
    gram, n, levels = grams.gram.to_numpy(np.int64), grams.n.to_numpy(float), []
    for k in range(ORDER + 1 if len(gram) else 0):
        sequences, row = np.unique(gram & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        counts = np.bincount(row * len(languages) + lang, n, len(sequences) * len(languages)).reshape(-1, len(languages))
        contexts, first, of = np.unique(sequences >> 8, return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(counts, first), np.add.reduceat((counts > 0).astype(float), first)
        if k:
            shorter = levels[-1].bits[_find(levels[-1].sequences, sequences & ((1 << 8 * k) - 1))[0]]
        else:
            shorter = np.log2(Model.size)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            bits = np.where(counts > 0, np.log2((total + kinds)[of] / counts), shorter + escapes[of])
        levels.append(Level(sequences, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return Model(tuple(map(str, languages)), tuple(levels))


def learn(labelled: DataFrame, seed: int = 7) -> Model:
    """Learn languages from ``labelled(doc_id, text, lang)``; null texts and labels are left out.

    A language with more than ``SAMPLE`` documents is learned from about that many, chosen by a
    hash of ``doc_id``. Counting is distributed; the driver gets the counts of a bounded sample.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    known = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(known) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be told apart")
    rates = labelled.sparkSession.createDataFrame([(r["lang"], SAMPLE / r["count"]) for r in known], "lang string, rate double")
    chosen = labelled.join(F.broadcast(rates), "lang").where(uniform(F.lit(seed), F.col("doc_id")) < F.col("rate"))
    counted = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInPandas(_count_grams, "lang string, gram long, n long")
    return build(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy("lang", "gram").toPandas())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from the whole ``text`` alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if
    no language was learned. Of equally likely languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = predict(F.col("text").cast("binary")).alias("found")
    return docs.select(packed(docs, "lang_pred", "score"), found).select("row.*", "found.*")
