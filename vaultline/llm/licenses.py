"""Licence notices in documents by a positional index of rare words.

Templates of licence notices are indexed by their rarest words, with the place of each
word in its template. The rarest words are found by counting the documents that hold
each licence word. A document's words are looked up in that index; index words that stand at
the same distance as in a template point to the same start. There the template's key phrase
must stand word for word, and the share of its other words that agree is the score.

Whole licence texts are found in the same way by the rarest words anywhere in them. Copies differ in
names, numbering and line ends, so these words may be shifted by a few places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import packed

#: Rarest words of a template that are indexed.
INDEXED = 3
#: Share of a template's words that must stand in place.
AGREE = 0.6
#: Rarest words of a whole text that are indexed, and words that a copy may have more or fewer before one of them.
TEXT_INDEXED, SHIFT = 16, 24
#: Characters of whole texts that one scan takes, since every task holds their index.
TEXT_CHARS = 50_000_000

#: A-Z are lower-cased; ASCII characters other than letters and digits separate words.
FOLD = bytes(
    c if c >= 128 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256)
)


class Template(NamedTuple):
    """A licence notice; ``key`` is the part of ``text`` that must stand word for word."""

    label: str
    text: str
    key: str


#: Names of licences, which count wherever they stand.
NAMES = (
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
)

#: Notices that tell versions and variants apart, or that name no licence.
NOTICES = (
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
)

#: What must stand in a copy of each text in ``license_texts``.
TEXT_KEYS = {
    "Apache-2.0": "grant of patent license",
    "BSD-3-Clause": "endorse or promote products derived from this software",
    "GPL-2.0": "you may modify your copy or copies of the program",
    "GPL-3.0": "conveying modified source versions",
    "ISC": "this permission notice appear in all copies",
    "LGPL-2.1": "you may modify your copy or copies of the library",
    "MIT": "this permission notice shall be included in all copies",
    "MPL-2.0": "distribution of executable form",
    "Zlib": "altered source versions must be plainly marked as such",
}


def known_texts() -> tuple[Template, ...]:
    """The whole licence texts that come with the library."""
    folder = resources.files(__package__) / "license_texts"
    return tuple(Template(label, (folder / f"{label}.txt").read_text("utf-8"), key) for label, key in TEXT_KEYS.items())


def texts_of(table: DataFrame) -> tuple[Template, ...]:
    """Whole texts from a table ``(label, text, key)``. Rows with a null are left out, repeated rows count once."""
    rows = table.select("label", "text", "key").dropna().distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > TEXT_CHARS:
        raise ValueError(f"licence texts have {size} characters; one scan takes {TEXT_CHARS}")
    return tuple(sorted(Template(*r) for r in rows.collect()))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Index:
    """Postings ``word -> (template, place)`` of the rarest words of each template."""

    def __init__(self, templates: tuple[Template, ...], documents: dict[str, int]):
        self.templates, self.postings = templates, defaultdict(list)
        self.words, self.keys, self.indexed = [], [], []
        for t, template in enumerate(templates):
            words, key = template.text.encode().split(), template.key.encode().split()
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            # Taken from the key phrase, so that every place where it stands is found.
            rare = sorted(range(at, at + len(key)), key=lambda i: (documents.get(words[i].decode(), 0), i))[:INDEXED]
            for i in rare:
                self.postings[words[i]].append((t, i))
            self.words.append(words)
            self.keys.append((at, key))
            self.indexed.append(len(rare))

    def find(self, words: list[bytes]) -> list[tuple[str, int, float]]:
        """``(label, first word of the key phrase, share of agreeing words)`` for each notice."""
        starts: Counter = Counter()
        for i, word in enumerate(words):
            if word in self.postings:
                starts.update((t, i - place) for t, place in self.postings[word])
        found = []
        for (t, start), n in starts.items():
            at, key = self.keys[t]
            if n == self.indexed[t] and words[start + at : start + at + len(key)] == key:
                template = self.words[t]
                same = sum(start + i >= 0 and words[start + i : start + i + 1] == [w] for i, w in enumerate(template))
                if same >= AGREE * len(template):
                    found.append((self.templates[t].label, start + at, same / len(template)))
        return sorted(found)


class TextIndex:
    """Postings ``word -> (text, place)`` of the rarest words of whole licence texts."""

    def __init__(self, texts: tuple[Template, ...], documents: dict[str, int]):
        self.labels, self.postings = [t.label for t in texts], defaultdict(list)
        self.counts, self.keys, self.indexed = [], [], []
        for t, template in enumerate(texts):
            words, key = words_of(template.text.encode()), words_of(template.key.encode())
            at = _place(words, key, 0, len(words))
            if at is None:
                raise ValueError(f"the key phrase of {template.label} does not stand in its text")
            counts = Counter(words)
            # Words that no document holds find nothing, and repeated ones do not tell where the text starts.
            useful = (i for i, w in enumerate(words) if counts[w] == 1 and documents.get(w.decode(), 0))
            rare = sorted(useful, key=lambda i: (documents[words[i].decode()], i))[:TEXT_INDEXED]
            for i in rare:
                self.postings[words[i]].append((t, i))
            self.counts.append(counts)
            self.keys.append((at, key))
            self.indexed.append(len(rare))

    def find(self, words: list[bytes]) -> list[tuple[str, int, float]]:
        """``(label, first word of the key phrase, share of the text's words that are there)`` for each copy."""
        starts = defaultdict(list)
        for i, word in enumerate(words):
            for t, place in self.postings.get(word, ()):
                starts[t].append((i - place, place))
        return sorted(copy for t, votes in starts.items() for copy in self._copies(words, t, sorted(votes)))

    def _copies(self, words: list[bytes], t: int, votes: list[tuple[int, int]]) -> Iterator[tuple[str, int, float]]:
        (at, key), counts, done = self.keys[t], self.counts[t], -1
        length = counts.total()
        for n, (start, _) in enumerate(votes):
            together = votes[n : bisect_right(votes, (start + SHIFT, length))]
            if 2 * len({place for _, place in together}) < self.indexed[t]:
                continue
            found = _place(words, key, max(start + at - SHIFT, done + 1), start + at + 2 * SHIFT)
            if found is None:
                continue
            here = Counter(words[max(start - SHIFT, 0) : start + length + 2 * SHIFT])
            share = (here & counts).total() / length
            if share >= AGREE:
                done = found
                yield self.labels[t], found, share


def _place(words: list[bytes], phrase: list[bytes], first: int, last: int) -> int | None:
    """The first place from ``first`` to ``last`` where ``phrase`` stands."""
    return next((i for i in range(max(first, 0), last + 1) if phrase and words[i : i + len(phrase)] == phrase), None)


def count_documents(text: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """In how many rows of ``text(text)`` each word of the templates occurs."""
    vocabulary = frozenset(w for t in templates for w in words_of(t.text.encode()))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for frame in frames:
            for text in frame.text:
                held.update(vocabulary.intersection(words_of(text)))
        if held:
            yield pd.DataFrame({"word": [w.decode() for w in held], "n": list(held.values())})

    counted = text.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word string, n long")
    return {r.word: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def notices(text: Column, *indexes: Index | TextIndex) -> Column:
    """``(n_words, found)`` of a text column, with ``found`` an array of ``(label, start, share)``.

    Words count from 0, and ``start`` is the first word of the key phrase. Null and empty texts
    have no words. Repeated notices are listed each.
    """

    @F.pandas_udf("n_words long, found array<struct<label: string, start: long, share: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            found = (notice for index in indexes for notice in index.find(words))
            rows.append((len(words), [{"label": a, "start": b, "share": c} for a, b, c in found]))
        return pd.DataFrame(rows, columns=["n_words", "found"])

    return scan(text.cast("binary"))


def scan_licenses(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``names`` and ``notices``: the places where licences are named
    and where a notice or a whole licence text stands, each an array of ``(label, start, share)``.

    ``texts(label, text, key)`` are the whole texts to look for, in place of those that come with the library; a copy
    must hold the phrase ``key``. Null and empty texts of documents have no words and empty arrays, repeated rows are
    scanned each, and an empty table gives an empty result. Columns of ``docs`` with the names of new ones are replaced.
    """
    whole = known_texts() if texts is None else texts_of(texts)
    documents = count_documents(docs, NAMES + NOTICES + whole)
    indexes = Index(NAMES + NOTICES, documents), TextIndex(whole, documents)
    named = F.array(*(F.lit(t.label) for t in NAMES))
    held = docs.select(packed(docs, "n_words", "names", "notices"), notices(F.col("text"), *indexes).alias("scan"))
    return held.select(
        "row.*", "scan.n_words",
        F.filter("scan.found", lambda f: F.array_contains(named, f["label"])).alias("names"),
        F.filter("scan.found", lambda f: ~F.array_contains(named, f["label"])).alias("notices"),
    )
