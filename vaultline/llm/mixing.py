"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should occur equally often: the source's target divided by
its size. The whole part of that number is taken as it is. The fraction is a probability,
and probabilities are rounded in pairs: mass, measured in words, moves at random
from one document to the other until one of them is 0 or 1. Each document keeps its expected
number of copies, and each pair keeps its words, so a source misses its target by at most
half of its last open document, which goes to the nearer bound. Its shortest documents, taken once more or once less,
then make up for that.

Pairing runs in bounded buckets. Each bucket leaves one open document; these meet in
the next level's buckets, up to one bucket a source: a reduction tree that a source of any
size climbs in a few levels. Only ids and sizes move, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import uniform, written

#: Documents that are paired off in one bucket, on average.
BUCKET = 64
#: Sources a mix may have. Their targets are shared out together and then broadcast.
MAX_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """``(source, source_size, n, target)`` for each source of ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn and share the total
    size. No target exceeds ``max_repeats`` times its source's size; the excess is shared
    among the others by weight until none is above. If all are at that bound, the rest stays
    unshared. A source without words has target 0.
    """
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rows = known.orderBy(F.col("source").asc_nulls_last()).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group smaller ones first")
    weight = [float(weights[i % len(weights)]) for i in range(len(rows))]
    most = [float(max_repeats * r.source_size) for r in rows]
    left, open_, target = float(sum(r.source_size for r in rows)), {*range(len(rows))}, [0.0] * len(rows)
    while open_:
        share = left / (sum(weight[i] for i in open_) or 1.0)
        full = {i for i in open_ if share * weight[i] > most[i]}
        for i in full or open_:
            target[i] = most[i] if full else share * weight[i]
            left -= target[i]
        open_ = open_ - full if full else set()
    schema = "source string, source_size long, n long, target double"
    return sizes.sparkSession.createDataFrame([(*r, t) for r, t in zip(rows, target)], schema)


def _pair(state: Column, unit: Column, seed: int) -> Column:
    """Settle one of two documents: the open one of ``state`` or the next ``unit``."""
    a, b = state["open"], unit
    up = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
    down = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    pick = uniform(F.lit(seed), a["draw"], b["draw"]) * (up + down) < down
    moved = F.array(F.struct(a.alias("a"), b.alias("b"), up.alias("up"), down.alias("down"), pick.alias("pick")))

    def settle(x: Column) -> Column:
        a, b, by = x["a"], x["b"], F.when(x["pick"], x["up"]).otherwise(-x["down"])
        # The one that reaches its bound is set to it exactly.
        a_ends = F.when(x["pick"], (1 - a["p"]) * a["size"] <= b["p"] * b["size"]).otherwise(
            a["p"] * a["size"] <= (1 - b["p"]) * b["size"]
        )
        a_full, b_full = x["pick"], ~x["pick"]
        rest = F.when(a_ends, b["p"] - by / b["size"]).otherwise(a["p"] + by / a["size"])
        inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest))
        done = F.when(a_ends, _unit(a, a_full.cast("double"))).otherwise(_unit(b, b_full.cast("double")))
        still = F.when(a_ends, _unit(b, inside)).otherwise(_unit(a, inside))
        return F.struct(F.array_append(state["done"], done).alias("done"), still.alias("open"))

    return F.transform(moved, settle)[0]


def _unit(u: Column, p: Column) -> Column:
    return F.struct(
        u["size"].alias("size"), u["draw"].alias("draw"), u["doc_id"].alias("doc_id"), u["row"].alias("row"),
        u["whole"].alias("whole"), p.alias("p"),
    )


def _level(units: DataFrame, buckets: DataFrame, seed: int) -> DataFrame:
    """Pair off each bucket from the largest document on; one document stays open."""
    dealt = units.join(F.broadcast(buckets), units.source.eqNullSafe(buckets.s)).drop("s")
    bucket = F.floor(uniform(F.lit(seed), F.col("draw")) * F.col("buckets"))
    grouped = dealt.groupBy("source", bucket.alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("size", "draw", "doc_id", "row", "whole", "p")), asc=False).alias("units")
    )
    first = F.struct(F.filter("units", lambda u: F.lit(False)).alias("done"), F.col("units")[0].alias("open"))
    folded = F.aggregate(
        F.slice("units", F.lit(2), F.greatest(F.size("units") - 1, F.lit(0))), first,
        lambda state, unit: _pair(state, unit, seed),
    )
    return grouped.select("source", folded.alias("f")).select("source", "f.done", "f.open")


def mix_sources(docs: DataFrame, weights: tuple[float, ...], max_repeats: int = 3, seed: int = 7, key: str | None = None) -> DataFrame:
    """How often each row of ``docs(doc_id, source, text)`` occurs in the mix.

    Returns ``doc_id, source, size, source_size, target, copies, taken``: one row for each
    row of ``docs``, with ``taken = copies * size`` and ``copies <= max_repeats``. The choice
    depends on ids, sizes and ``seed`` only, so reruns agree. Null sources are a source
    of their own. Documents without words are taken as often as their source's whole part. Rows
    that repeat, ids included, are rounded one by one. An empty table gives an empty result.
    Rows that share an id are dealt out by their number in the table. ``key`` names a column of
    stored row numbers that the result is to carry, for finding the rows again.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row.alias("row")), "sizes")
    targets = source_targets(sizes, weights, max_repeats).select(F.col("source").alias("s"), "source_size", "n", "target")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rate = F.broadcast(targets.select("s", copies.alias("rate")))
    often = sizes.groupBy(F.col("doc_id").alias("again")).count().where("count > 1")
    often = written(often.select("again", F.lit(True).alias("often")), "repeated-ids")
    dealt = sizes.join(rate, sizes.source.eqNullSafe(rate.s)).join(often, sizes.doc_id.eqNullSafe(often.again), "left")
    # A null adds nothing to the hash: the draw of an id that occurs once depends on the id alone.
    units = dealt.select(
        "source", "doc_id", "row", "size", F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("often"), F.col("row"))).alias("draw"),
        F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("p"),
    )
    settled = [units.where("size = 0 or p = 0").withColumn("p", F.lit(0.0))]
    units, counts, level = units.where("size > 0 and p > 0"), targets.select("s", "n"), 0
    while True:
        buckets = counts.select("s", F.ceil(F.col("n") / BUCKET).alias("buckets"))
        last = buckets.agg(F.max("buckets")).first()[0] in (None, 1)
        folded = written(_level(units, buckets, seed + level), "mix-level")
        settled.append(folded.select("source", F.inline("done")))
        units = folded.select("source", "open.*")
        if last:
            break
        counts, level = buckets.select("s", F.col("buckets").alias("n")), level + 1
    settled.append(units.withColumn("p", (F.col("p") >= 0.5).cast("double")))
    names = ["doc_id", "row", "source", "size", "whole", "p"]
    every = reduce(DataFrame.union, (part.select(*names) for part in settled))
    rounded = written(every.select("doc_id", "row", "source", "size", (F.col("whole") + F.col("p")).cast("int").alias("copies")), "rounded")
    corrected = written(_corrections(rounded, targets, max_repeats, seed), "corrections").withColumnRenamed("row", "of")
    copies = (F.col("copies") + F.coalesce("change", F.lit(0))).cast("int")
    taken = F.broadcast(targets)
    return rounded.join(corrected, rounded.row == corrected.of, "left").join(taken, rounded.source.eqNullSafe(taken.s)).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies.cast("long") * F.col("size")).alias("taken"),
        *([F.col("row").alias(key)] if key else []),
    )


def _corrections(rounded: DataFrame, targets: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Rows ``(row, change)`` that are to occur once more or once less, so that each source comes near its target.

    The shortest documents are taken as long as they fit into what is missing. How many of each length is worked out
    from counts; of a length of which only some are needed, a few more than that are drawn and ranked.
    """
    sums = rounded.groupBy(F.col("source").alias("from")).agg(F.sum(F.col("copies") * F.col("size")).alias("sum"))
    missing = sums.join(F.broadcast(targets), F.col("from").eqNullSafe(F.col("s"))).select("from", (F.col("target") - F.col("sum")).alias("missing"))
    missing = written(missing, "missing")
    room = F.when(F.col("missing") > 0, F.col("copies") < max_repeats).otherwise(F.col("copies") > 0)
    fits = (F.col("size") > 0) & (F.col("size") <= F.abs("missing")) & room
    open_ = rounded.join(F.broadcast(missing), rounded.source.eqNullSafe(missing["from"])).where(fits)

    shorter = Window.partitionBy("from").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("size") * F.col("count")).over(shorter), F.lit(0))
    needed = F.least(F.col("count"), F.floor((F.abs("missing") - before) / F.col("size")))
    lengths = open_.groupBy("from", "size", "missing").count().withColumn("needed", needed).where("needed > 0")
    lengths = written(lengths.select(F.col("from").alias("of"), F.col("size").alias("length"), "count", "needed"), "lengths")
    draw = uniform(F.lit(seed), F.col("doc_id"), F.col("size"))
    drawn = open_.join(lengths, F.col("from").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
    drawn = drawn.where((draw < (2 * F.col("needed") + 20) / F.col("count")) | F.col("doc_id").isNull())
    rank = F.row_number().over(Window.partitionBy("from", "size").orderBy(draw, "doc_id", "row"))
    return drawn.withColumn("rank", rank).where("rank <= needed").select("row", F.signum("missing").cast("int").alias("change"))
