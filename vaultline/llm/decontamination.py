"""Finding benchmark passages in documents by spaced seeds.

A seed is a fixed mask over consecutive words: the words under it are hashed, the
others are ignored. The two masks below are chosen so that a window of 13 words with any
two words replaced still agrees under one of them somewhere. Shorter items have masks of their own over the whole
item, which leave out as many fifths of it as words may be replaced. Seeds of documents and benchmark are joined by hash. A hit says how the benchmark item lies over the document; the
words that then face each other are compared, and a window of them must agree in the
required share.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import written

#: Offsets of the words that each mask reads: 1111011 and 111010011.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
WINDOW = 13
#: Share of a window's words that must agree; 11 of 13.
AGREE = 0.8
#: Benchmark words that are broadcast at a time; a larger benchmark takes several passes.
BLOCK_WORDS = 200_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; empty for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for items of ``size`` words, of which one agrees whichever words are replaced within ``AGREE``."""
    replaced = size - ceil(size * AGREE)
    return [tuple(i for i in range(size) if i * 5 // size not in gone) for gone in combinations(range(5), replaced)]


#: The number of words in the items that a mask is for (``WINDOW`` for all longer ones), and its offsets.
Masks = list[tuple[int, tuple[int, ...]]]


def _seeds(words: DataFrame, at: str, masks: Masks, of_items: bool = False) -> DataFrame:
    """One row for each mask and place of ``words``; masks that reach past the end give none.

    An item has only the masks for its length, and a short one only at its start.
    """
    short = min((mask[-1] for _, mask in masks), default=0)
    # A null array gives no rows. A filter in its place would be pushed down and hash all words again.
    places = F.when(F.size("words") > short, F.sequence(F.lit(0), F.size("words") - short - 1))
    masked = []
    for m, (size, mask) in enumerate(masks):
        fits = F.col(at) + mask[-1] < F.size("words")
        if of_items:
            fits &= F.size("words") >= WINDOW if size == WINDOW else (F.size("words") == size) & (F.col(at) == 0)
        masked.append(F.when(fits, F.xxhash64(F.lit(m), *(F.get("words", F.col(at) + o) for o in mask))))
    seeds = words.withColumn(at, F.explode(places)).select("*", F.posexplode(F.array(*masked)).alias("mask", "seed"))
    return seeds.where("seed is not null")


def _goes_on(masks: Masks) -> Column:
    """Whether the same mask also agrees one word earlier, so that this hit tells nothing new."""
    earlier = F.lit(False)
    for m, (size, mask) in enumerate(masks):
        if size == WINDOW:
            same = [F.get("words", F.col("doc_at") - 1 + o) == F.get("item", F.col("item_at") - 1 + o) for o in mask]
            earlier = F.when(F.col("item_mask") == m, reduce(Column.__and__, same)).otherwise(earlier)
    return (F.col("doc_at") > 0) & (F.col("item_at") > 0) & earlier


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places of ``docs(doc_id, text)`` that repeat words of ``benchmark(item_id, text)``.

    Returns ``doc_id, item_id, first_word, last_word, agreeing``: for each document and item
    that share at least one window, the span of all agreeing windows (words from 0) and
    the most agreeing words in one. A window is ``WINDOW`` words, or the whole item if that is
    shorter; an item of one to four words must stand in full, so leave out items that are common phrases.
    Empty and null texts match nothing. Rows that share an id are reported together. Either table may be empty.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).distinct()
    items = written(items.withColumn("key", F.xxhash64("item_id", "words")), "benchmark")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]
    masks = [(n, mask) for n in sorted(lengths or [WINDOW], reverse=True) for mask in (MASKS if n == WINDOW else short_masks(n))]
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod("key", F.lit(blocks)) == block)
        seeds = _seeds(part, "item_at", masks, of_items=True).select("seed", "item_at", F.col("mask").alias("item_mask"), "key")
        texts = part.select("key", "item_id", F.col("words").alias("item"))
        hits = _seeds(words, "doc_at", masks).join(F.broadcast(seeds), "seed").join(F.broadcast(texts), "key").where(~_goes_on(masks))
        found.append(hits.select("doc_id", "item_id", *_side_by_side()))
    # One short row for each way to lay an item over a document.
    return _agreeing_windows(written(reduce(DataFrame.union, found).distinct(), "hits"))


def _side_by_side() -> tuple[Column, ...]:
    """The words of document and item that lie over each other if the hit does."""
    shift = F.col("doc_at") - F.col("item_at")
    low = F.greatest(F.lit(0), -shift)
    length = F.least(F.size("item"), F.size("words") - shift) - low
    return (
        (low + shift).alias("start"), F.least(F.lit(WINDOW), F.size("item")).alias("window"),
        F.slice("words", low + shift + 1, length).alias("there"), F.slice("item", low + 1, length).alias("here"),
    )


def _agreeing_windows(pairs: DataFrame) -> DataFrame:
    """Keep the pairs with a window that agrees in enough words, one row a document and item."""
    pairs = pairs.where("size(here) >= window").withColumn("same", F.zip_with("here", "there", lambda a, b: (a == b).cast("int")))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("same") - F.col("window")),
        lambda i: F.struct(i.alias("i"), F.aggregate(F.slice("same", i + 1, F.col("window")), F.lit(0), lambda x, y: x + y).alias("n")),
    )
    good = pairs.withColumn("good", F.filter(windows, lambda w: w["n"] >= F.ceil(F.col("window") * AGREE))).where("size(good) > 0")
    return good.groupBy("doc_id", "item_id").agg(
        F.min(F.col("start") + F.array_min("good.i")).alias("first_word"),
        F.max(F.col("start") + F.array_max("good.i") + F.col("window") - 1).alias("last_word"),
        F.max(F.array_max("good.n")).alias("agreeing"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    Texts are told apart by their digest, so missing and repeated ids do no harm.
    """
    digest = F.sha1(docs.text.cast("binary"))
    found = find_passages(docs.select(digest.alias("doc_id"), "text"), benchmark)
    hit = written(found.select(F.col("doc_id").alias("digest")).distinct(), "contaminated")
    return docs.join(hit, digest == hit.digest, "left_anti")
