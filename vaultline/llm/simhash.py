"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into two-bit segments and mapped to the number of set bits in
each: a point on a grid. One differing bit moves the point by at most one step, so the
Manhattan distance between two points is a lower bound of the bit distance. Fingerprints
that differ in few bits therefore lie in the same or in adjoining grid cells in at least one
part of the segments. An equality join finds these, the lower bound thins them, and the
fingerprints themselves decide.

The counts are kept in unary form (0, 1, 2 as 00, 01, 11), so that the Manhattan
distance of two points is the number of bits in which their codes differ.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import written
from vaultline.llm.components import components

SEED = 42
#: Shingles that are hashed and counted at a time, whatever the length of a text.
BLOCK = 1 << 16
LOW_BITS = 0x5555555555555555


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The unsigned 64-bit SimHash of one text; see ``fingerprints``."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a signed long (the same 64 bits).

    Letters A-Z are lower-cased, words are runs without ASCII white space, and each
    run of ``shingle`` words counts, repeats included. A text of fewer words is one
    shingle; a text without words, or a null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def _grid_point(fp: Column) -> Column:
    """Set bits per two-bit segment, in unary form."""
    low, high = fp.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _bits(first: int, last: int) -> int:
    """A signed mask of the bits of segments ``first`` to ``last - 1``."""
    mask = (1 << 2 * last) - (1 << 2 * first)
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints ``fp`` that differ in 1 to ``max_bits`` bits.

    With ``max_bits // 2 + 1`` parts, the grid points of a pair are at most one step
    apart in some part. The lower of the two looks one step up in each segment; so
    each fingerprint makes about 13 short rows a part, however the data are spread.
    """
    parts = max_bits // 2 + 1
    edges = [32 * p // parts for p in range(parts + 1)]
    points = prints.where("fp is not null").select("fp").distinct().withColumn("point", _grid_point(F.col("fp")))

    def cells(p: int) -> Column:
        own = F.col("point").bitwiseAND(F.lit(_bits(edges[p], edges[p + 1])))
        up = []
        for s in range(edges[p], edges[p + 1]):
            one, two = (F.lit(b - (1 << 64) if b >> 63 else b) for b in (1 << 2 * s, 1 << 2 * s + 1))
            step = F.when(own.bitwiseAND(one) == 0, one).when(own.bitwiseAND(two) == 0, two)
            up.append(own.bitwiseOR(step))
        return F.struct(F.lit(p).alias("part"), own.alias("own"), F.array_compact(F.array(own, *up)).alias("near"))

    spread = points.select("fp", "point", F.inline(F.array(*(cells(p) for p in range(parts)))))
    spread = written(spread, "grid")
    here = spread.select("part", F.col("own").alias("cell"), F.col("fp").alias("a"), F.col("point").alias("pa"))
    near = spread.select("part", F.explode("near").alias("cell"), F.col("fp").alias("b"), F.col("point").alias("pb"))
    bound = F.bit_count(F.col("pa").bitwiseXOR(F.col("pb"))) <= max_bits
    exact = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return here.join(near, ["part", "cell"]).where((F.col("a") != F.col("b")) & bound & exact).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal texts share
    one fingerprint, so copies cost no pairs. Rows without words are linked to each other.
    A null ``doc_id`` keeps its row but never names a component unless all its ids are
    null. An empty table gives an empty result. ``fingerprint`` is a signed long.
    """
    prints = written(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    joined = written(components(links(prints, max_bits)), "components")
    least = joined.join(firsts, joined.node == firsts.fp).groupBy("root").agg(F.min("first").alias("component_id"))
    linked = joined.join(least, "root").select(F.col("node").alias("fp"), "component_id")
    named = firsts.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    # Stored, so that the join below shuffles both sides, and adaptive execution can split a very common fingerprint.
    named = written(named, "named")
    return prints.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
