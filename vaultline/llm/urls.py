"""URL filtering by rules for hosts and paths, looked up in cascades of Bloom filters.

A rule names a host and the beginning of a path. All keys that a rule could have for a page of the
corpus are known: the ends of its host, each with a beginning of its path. The first
filter of a cascade holds the listed keys; the second holds the other keys of the corpus that
pass the first by accident; the third those listed keys that pass the second, and so on until
none is left. So the number of filters that a key passes in a row tells exactly whether it is
listed, and pages are judged without a join. A cascade's size depends on the number of listed keys
and only on the logarithm of the corpus.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import written

#: Bits a filter may take, which is sent to all tasks.
MAX_BITS = 1 << 30
VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Filter:
    """A Bloom filter over keys that come as two hashes."""

    words: np.ndarray
    bits: int
    hashes: int
    salt: int

    def places(self, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
        a, b = a.astype(np.uint64), b.astype(np.uint64)
        mixed = (a ^ np.uint64(self.salt * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        return [(mixed + np.uint64(i) * (b | np.uint64(1))) % np.uint64(self.bits) for i in range(self.hashes)]

    def passes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        held = np.ones(len(a), bool)
        for place in self.places(a, b):
            held &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held


def listed(levels: list[Filter], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it passes an odd number of filters before one that it fails."""
    depth, going = np.zeros(len(a), int), np.ones(len(a), bool)
    for level in levels:
        going &= level.passes(a, b)
        depth += going
    return depth % 2 == 1


def _fill(keys: DataFrame, n: int, rate: float, salt: int) -> Filter:
    """A filter of ``n`` keys ``(a, b)`` that others pass at ``rate``; only its set bits reach the driver."""
    hashes = max(1, math.ceil(-math.log2(rate)))
    bits = max(64, math.ceil(n * hashes / math.log(2)))
    if bits > MAX_BITS:
        raise ValueError(f"{n} keys need a filter of more than {MAX_BITS} bits; list fewer, shorter rules")
    empty = Filter(np.zeros(-(-bits // 64), np.uint64), bits, hashes, salt)

    @F.pandas_udf("array<long>")
    def places(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(empty.places(a.to_numpy(), b.to_numpy()), 1).astype(np.int64)))

    place = keys.select(F.explode(places("a", "b")).alias("place"))
    word = F.shiftright("place", 6).alias("word")
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    filled = place.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
    empty.words[filled.word.to_numpy(np.int64)] = filled.bits.to_numpy(np.int64).view(np.uint64)
    return empty


def _passes(level: Filter) -> Column:
    @F.pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(level.passes(a.to_numpy(), b.to_numpy()))

    return passes("a", "b")


def build_cascade(keys: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell the listed ``keys(a, b)`` from all others of ``universe(a, b)`` exactly."""
    inside = written(keys.distinct(), "listed")
    outside = written(universe.join(inside, ["a", "b"], "left_anti").distinct(), "unlisted")
    n, others, levels = inside.count(), outside.count(), []
    while n:
        # The first filter lets about as many others pass as there are listed keys; then half.
        rate = min(0.5, n / max(1, others) / math.sqrt(2)) if not levels else 0.5
        level = _fill(inside, n, rate, len(levels) + 1)
        levels.append(level)
        inside, outside = written(outside.where(_passes(level)), "passing"), inside
        n = inside.count()
    return levels


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key, F.lit(1)), F.xxhash64(key, F.lit(2))


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are ``(verdict, host, path)``. A rule fits its host and all subdomains if the page's path
    starts with the rule's. The longest fitting rule wins, host and path taken together; of equally
    long ones that with the longer host. Pages without one get a null ``rule`` and the verdict
    ``otherwise``. URLs without a host fit no rule.
    """
    host, path = host_and_path(F.col("url"))
    labels = sorted({h.count(".") + 1 for _, h, _ in rules})
    starts = sorted({len(p) for _, _, p in rules})
    parts = F.split(F.col("host"), r"\.")

    def key(n: int, length: int) -> Column:
        end = F.when((F.size(parts) >= n) & (F.col("host") != ""), F.array_join(F.slice(parts, -n, n), "."))
        return F.when(F.length("path") >= length, F.concat(end, F.substring("path", 1, length)))

    held = pages.select(*(pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")), host.alias("host"), path.alias("path"))
    if not rules:
        return held.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keyed = held.withColumn("_keys", F.array(*(key(n, length) for n in labels for length in starts)))
    universe = keyed.select(F.explode("_keys").alias("key")).where("key is not null").distinct()
    universe = written(universe.select(*(h.alias(c) for h, c in zip(_hashes(F.col("key")), "ab"))), "keys")
    cascades = {}
    for verdict in VERDICTS:
        own = pages.sparkSession.createDataFrame([(h + p,) for v, h, p in rules if v == verdict], "key string")
        cascades[verdict] = build_cascade(own.select(*(h.alias(c) for h, c in zip(_hashes(F.col("key")), "ab"))), universe)
    shared = pages.sparkSession.sparkContext.broadcast(cascades)
    width = len(labels) * len(starts)

    @F.pandas_udf("array<string>")
    def verdicts(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (a, b))
        named = np.full(len(a), None, object)
        for verdict, levels in shared.value.items():
            named[listed(levels, a, b)] = verdict
        return pd.Series(list(named.reshape(-1, width)))

    a, b = F.transform("_keys", lambda k: _hashes(k)[0]), F.transform("_keys", lambda k: _hashes(k)[1])
    found = F.filter(
        F.arrays_zip(F.col("_keys").alias("key"), verdicts(a, b).alias("verdict")), lambda x: x["key"].isNotNull() & x["verdict"].isNotNull()
    )
    best = F.array_max(F.transform(found, lambda x: F.struct(
        F.length(x["key"]).alias("n"), F.length(F.substring_index(x["key"], "/", 1)).alias("host"), x["key"].alias("key"), x["verdict"].alias("verdict")
    )))
    judged = keyed.withColumn("_best", best)
    return judged.select(*held.columns, F.col("_best.key").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
