"""A Merkle manifest of a dataset, and proofs for any of its rows.

The rows of each group are the leaves of a tree, in order of their ids. The roots of these trees,
in order of the groups, are the leaves of one more tree, whose root stands for the whole dataset.

Proofs are made for a partition of leaves at a time, as one multiproof: climbing from all its leaves at
once shows which nodes the partition can't work out by itself. Only these are fetched, once for all leaves;
the shared interior is hashed from below, and each leaf's own proof is then read off locally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import written
from vaultline.session import scratch_dir

#: Children of a node; the last node of a level may have fewer.
FAN = 3
#: Levels that are built in one step, from blocks of ``FAN ** STEP`` nodes.
STEP = 7
#: Leaves whose proofs are made together.
PROOF_LEAVES = 8192
#: Number of the tree over all groups. The groups' own trees count from 0.
TOP = -1


@dataclass
class Manifest:
    """``leaves`` has the given rows with ``tree, idx, size`` (leaves of their tree) and ``rank``;
    ``nodes`` has ``tree, level, idx, digest``, leaves included; ``trees`` is the number of groups."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) over columns, each as ``<bytes>:<value>``, or ``-`` for a null."""
    texts = (v.cast("string") for v in values)
    fields = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their position ``rank`` (from 0) in the given order, nulls first.

    Each task writes one sorted file; a row's rank is its place there plus the rows of all earlier files.
    """
    spark, path = rows.sparkSession, scratch_dir(rows.sparkSession, "ranked")
    part = F.spark_partition_id().alias("part")
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", part)
    sorted_.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    stored = spark.read.schema(sorted_.schema).parquet(path).select("*", F.col("_metadata.row_index").alias("place"))
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored.groupBy("part").count().select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("place")).drop("part", "start", "place")


def height(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    powers = F.array(*(F.lit(FAN**p) for p in range(39)))
    return F.size(F.filter(powers, lambda p: p < size))


def grow(leaves: DataFrame) -> DataFrame:
    """All nodes ``tree, size, level, idx, digest`` above and with ``leaves(tree, size, idx, digest)``."""
    columns = ["tree", "size", "level", "idx", "digest"]
    nodes = leaves.withColumn("level", F.lit(0)).select(columns)
    most, level, held = leaves.agg(F.max("size")).first()[0] or 0, 0, nodes
    while FAN**level < most:
        block = F.floor(F.col("idx") / F.lit(FAN**STEP)).alias("block")
        here = F.sort_array(F.collect_list(F.struct("idx", "digest")))["digest"].alias("level0")
        built = held.where((F.col("level") == level) & (F.col("size") > FAN**level)).groupBy("tree", "size", block).agg(here)
        for up in range(1, STEP + 1):
            below = F.col(f"level{up - 1}")
            runs = F.sequence(F.lit(1), F.size(below), F.lit(FAN))
            joined = F.transform(runs, lambda first: F.sha2(F.array_join(F.slice(below, first, F.lit(FAN)), "").cast("binary"), 256))
            built = built.withColumn(f"level{up}", joined)
        every = F.flatten(F.array(*(
            F.transform(f"level{up}", lambda d, i: F.struct(
                F.lit(level + up).alias("level"), (F.col("block") * FAN ** (STEP - up) + i).alias("idx"), d.alias("digest")
            )) for up in range(1, STEP + 1)
        )))
        held = written(built.select("tree", "size", F.inline(every)).where(F.col("level") <= height(F.col("size"))), "tree-levels")
        nodes, level = nodes.union(held.select(columns)), level + STEP
    return nodes


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` holds their digests; other columns are carried along.

    Groups and ids may be null, which comes first, and repeated: equal ids are ordered by digest, so that the root
    depends on the rows alone. A table without rows has no root.
    """
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "leaves")
    # The last key only divides the copies of one row, which would otherwise all go to one task.
    in_order = ranked(rows, group, order, leaf, "row").drop("row")
    groups = in_order.groupBy(F.col(group).alias("of")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    trees = written(ranked(groups, "first").withColumnRenamed("rank", "tree"), "trees")
    leaves = written(in_order.join(trees, in_order[group].eqNullSafe(trees.of)).select(
        *rows.drop("row").columns, "rank", "tree", "size", (F.col("rank") - F.col("first")).alias("idx")
    ), "ordered-leaves")
    count = trees.count()
    nodes = grow(leaves.select("tree", "size", "idx", F.col(leaf).alias("digest")))
    subroots = nodes.where(F.col("level") == height(F.col("size")))
    top = grow(written(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("idx"), "digest"), "subroots"))
    root = top.where(F.col("level") == height(F.col("size"))).select("digest").first()
    return Manifest(leaves, nodes.union(top).drop("size"), count, root and root.digest)


def missing_nodes(known: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """The fewest further nodes ``(level, idx)`` that lead from ``known`` leaves to the root of their tree."""
    level, known = 0, set(known)
    while size > 1:
        parents = {i // FAN for i in known}
        for parent in sorted(parents):
            yield from ((level, i) for i in range(FAN * parent, min(FAN * parent + FAN, size)) if i not in known)
        level, known, size = level + 1, parents, -(-size // FAN)


def siblings(nodes: dict[tuple[int, int], str], idx: int, size: int) -> list[tuple[list[str], list[str]]]:
    """For each level from a leaf up, the other digests of its run: those before it and those after it."""
    path, level = [], 0
    while size > 1:
        first = idx - idx % FAN
        run = range(first, min(first + FAN, size))
        path.append(([nodes[level, i] for i in run if i < idx], [nodes[level, i] for i in run if i > idx]))
        level, idx, size = level + 1, idx // FAN, -(-size // FAN)
    return path


def _hash(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def derive(nodes: dict[tuple[int, int], str], known: Iterable[int], size: int) -> str:
    """Add all nodes above the ``known`` leaves to ``nodes``, which has the missing ones; returns the root."""
    level, known = 0, set(known)
    while size > 1:
        known = {i // FAN for i in known}
        for parent in known:
            run = range(FAN * parent, min(FAN * parent + FAN, size))
            nodes[level + 1, parent] = _hash(nodes[level, i] for i in run)
        level, size = level + 1, -(-size // FAN)
    return nodes[level, 0]


def prove(manifest: Manifest, claimed: str = "leaf", leaf: str = "leaf") -> DataFrame:
    """Prove every row of ``manifest.leaves``, or of a part of them put in its place.

    Adds ``subroot, root``; ``proof``, the digests beside the leaf's path from left to right, level by level;
    ``folded_root``, which the ``claimed`` digest gives with that proof; and ``verified``, whether it is the root.
    """
    trees, root = manifest.trees, manifest.root
    leaves = manifest.leaves.withColumn("part", F.floor(F.col("rank") / PROOF_LEAVES))

    def ask(held: pa.Table) -> pa.Table:
        sizes, known = _by_tree(held)
        wanted = [(tree, *node) for tree, idx in known.items() for node in missing_nodes(idx, sizes[tree])]
        wanted += [(TOP, *node) for node in missing_nodes(known, trees)]
        part = held["part"][0].as_py()
        return pa.Table.from_pylist([{"part": part, "tree": t, "level": v, "idx": i} for t, v, i in wanted], asked)

    def expand(held: pa.Table, fetched: pa.Table) -> pa.Table:
        sizes, known = _by_tree(held)
        nodes: dict[int, dict[tuple[int, int], str]] = defaultdict(dict)
        for tree, level, idx, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "idx", "digest"))):
            nodes[tree][level, idx] = digest
        at = list(zip(held["tree"].to_pylist(), held["idx"].to_pylist()))
        for (tree, idx), digest in zip(at, held[leaf].to_pylist()):
            nodes[tree][0, idx] = digest
        for tree, idx in known.items():
            nodes[TOP][0, tree] = derive(nodes[tree], idx, sizes[tree])
        derive(nodes[TOP], known, trees)
        above = {tree: siblings(nodes[TOP], tree, trees) for tree in known}
        proofs, folded = [], []
        for (tree, idx), digest in zip(at, held[claimed].to_pylist()):
            path = siblings(nodes[tree], idx, sizes[tree]) + above[tree]
            proofs.append([d for left, right in path for d in left + right])
            for left, right in path:
                digest = _hash([*left, digest, *right])
            folded.append(digest)
        new = {
            "subroot": [nodes[TOP][0, tree] for tree, _ in at], "root": [root] * len(at), "proof": proofs,
            "folded_root": folded, "verified": [digest == root for digest in folded],
        }
        held = held.select(kept)
        for name, values in new.items():
            held = held.append_column(name, pa.array(values, pa.list_(pa.string()) if name == "proof" else None))
        return held

    asked = pa.schema([("part", pa.int64()), ("tree", pa.int64()), ("level", pa.int32()), ("idx", pa.int64())])
    kept = manifest.leaves.drop("rank", "tree", "size", "idx").columns
    wanted = leaves.select("part", "tree", "size", "idx").groupBy("part").applyInArrow(ask, "part long, tree long, level int, idx long")
    fetched = written(written(wanted, "wanted-nodes").join(manifest.nodes, ["tree", "level", "idx"]), "fetched-nodes")
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.leaves.select(kept).schema)
    return leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        expand, f"{given}, subroot string, root string, proof array<string>, folded_root string, verified boolean"
    )


def _by_tree(held: pa.Table) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Size and known leaves of every tree that a partition of leaves touches."""
    sizes, known = {}, defaultdict(list)
    for tree, size, idx in zip(*(held[c].to_pylist() for c in ("tree", "size", "idx"))):
        sizes[tree] = size
        known[tree].append(idx)
    return sizes, known
