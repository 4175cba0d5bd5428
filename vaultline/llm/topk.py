"""Exact top-k search by inner product, a block of documents at a time.

Rows are dealt into ranges, and each range into blocks of similar vectors. A block keeps the
largest and smallest value of every component, whose products with a query add up to a bound
on all its scores. Each query visits the blocks of a range with the highest bounds first, and
skips those whose bound is below its k-th best score, so the result is exact.

Queries reach the ranges by a shuffle and stream past the rows, so there may be any number of them.
Vectors that fill their space evenly in many dimensions leave bounds too wide to skip blocks; the
search then scores every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import written

#: Components that one task holds (32 MB), and rows of one block.
RANGE_VALUES, BLOCK_ROWS = 4_000_000, 256
#: Blocks that each query visits in its own order; all queries visit the rest together.
FIRST_BLOCKS = 4
EXACT = float(1 << 53)
NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products as integers. Values too large for exact floating-point sums take the slow way."""
    most = np.abs(rows.astype(float)).max(initial=0) * np.abs(queries.astype(float)).max(initial=0) * rows.shape[1]
    if most < EXACT:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    exact = queries.astype(object) @ rows.astype(object).T
    return np.clip(exact, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


class Blocks(NamedTuple):
    """Rows of one range in blocks, with the largest and smallest value of every component in each."""

    ids: np.ndarray
    rows: np.ndarray
    high: np.ndarray
    low: np.ndarray


def build_blocks(ids: np.ndarray, rows: np.ndarray) -> Blocks:
    """Put rows that agree in the components of largest spread into the same blocks."""
    spread = np.argsort(-rows.astype(float).var(0), kind="stable")[:12]
    order = np.lexsort([ids, *(rows[:, d] > np.median(rows[:, d]) for d in spread[::-1])])
    ids, rows = ids[order], rows[order]
    parts = [rows[s : s + BLOCK_ROWS] for s in range(0, len(ids), BLOCK_ROWS)]
    return Blocks(ids, rows, np.stack([p.max(0) for p in parts]).astype(float), np.stack([p.min(0) for p in parts]).astype(float))


def search_blocks(blocks: Blocks, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` rows for each query, best first; ``NO_SCORE`` where there are fewer."""
    wide = queries.astype(float)
    bounds = np.maximum(wide, 0) @ blocks.high.T + np.minimum(wide, 0) @ blocks.low.T
    bounds += 1 + np.abs(bounds) * 1e-9  # rounding never hides a row
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), NO_SCORE)

    def visit(b: int, own: np.ndarray) -> None:
        own = own[bounds[own, b] >= best[own, -1]]
        part = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
        scores = _products(blocks.rows[part], queries[own])
        scores[query_ids[own, None] == blocks.ids[part]] = NO_SCORE
        better = (scores >= best[own, -1:]).any(1)
        own, scores = own[better], scores[better]
        every = np.concatenate([best[own], scores], 1)
        named = np.concatenate([best_ids[own], np.broadcast_to(blocks.ids[part], scores.shape)], 1)
        top = np.lexsort([named, -np.maximum(every, NO_SCORE + 1)], axis=1)[:, :k]
        best[own], best_ids[own] = np.take_along_axis(every, top, 1), np.take_along_axis(named, top, 1)

    first = np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST_BLOCKS]
    left = np.ones(bounds.shape, bool)
    np.put_along_axis(left, first, False, 1)
    for block in first.T:
        for b in np.unique(block):
            visit(b, np.flatnonzero(block == b))
    for b in np.argsort(-bounds.max(0, initial=-np.inf), kind="stable"):
        visit(b, np.flatnonzero(left[:, b]))
    return best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, vector)`` with the highest inner product for each query.

    ``queries`` has the same columns; vectors are arrays of long. Returns ``query_id, rank, vec_id,
    score``, with ranks from 1 and ties to the smaller ``vec_id``. A query never finds rows of its own
    id. Null ids and vectors take no part, and vectors only meet queries of their length. Repeated
    rows are found each, but a repeated query is answered once; queries that share an id and differ in
    their vectors are ranked each. Queries without candidates have no row.
    """
    usable = "vec_id is not null and vector is not null and size(vector) > 0"
    vectors = written(vectors.select("vec_id", "vector").where(usable), "vectors")
    queries = queries.select("vec_id", "vector", F.xxhash64("vector").alias("digest")).where(usable).distinct()
    values = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    ranges = max(-(-values // RANGE_VALUES), vectors.sparkSession.sparkContext.defaultParallelism)
    dealt = vectors.select(F.pmod(F.monotonically_increasing_id(), F.lit(ranges)).cast("int").alias("range"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("range"), "vec_id", "vector", "digest")
    # The rows of a range come first, then all queries pass by them; rows have no digest.
    together = dealt.withColumn("digest", F.lit(None).cast("long")).unionByName(asked)
    together = together.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", F.col("digest").isNotNull())
    found = together.mapInPandas(partial(_search, k=k), "query_id long, digest long, vec_id long, score long")
    best = Window.partitionBy("query_id", "digest").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Search sorted ranges one after the other. A range is held in memory, its queries are not."""
    current, rows, blocks = None, [], {}
    for frame in frames:
        for (number, asked), part in frame.groupby(["range", frame.digest.notna()]):
            if number != current:
                current, rows, blocks = number, [], {}
            if not asked:
                rows.append(part[["vec_id", "vector"]])
                continue
            if rows:
                held = pd.concat(rows)
                blocks = {n: build_blocks(own.vec_id.to_numpy(), np.stack(own.vector.to_list())) for n, own in held.groupby(held.vector.map(len))}
                rows = []
            for n, own in part.groupby(part.vector.map(len)):
                if n in blocks:
                    yield _answers(blocks[n], own, k)


def _answers(blocks: Blocks, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    ids = queries.vec_id.to_numpy()
    found, scores = search_blocks(blocks, ids, np.stack(queries.vector.to_list()), k)
    real = scores != NO_SCORE
    asked = {"query_id": np.repeat(ids, real.sum(1)), "digest": np.repeat(queries.digest.to_numpy(), real.sum(1))}
    return pd.DataFrame({**asked, "vec_id": found[real], "score": scores[real]})
