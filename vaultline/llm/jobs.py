"""Corpus jobs ``(spark, tables_dir) -> DataFrame`` with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import decontamination, exact, language, licenses, mixing, simhash, topk, toxicity, urls, warc, whitening
from vaultline.session import scratch_dir
from vaultline.sources.tables import read_table

SHINGLE, MAX_BITS = 3, 3
MIX_WEIGHTS = (5.0, 2.0, 1.0)
#: Components of embeddings are rounded down to this part of one; neighbours listed for a query.
VECTOR_SCALE, NEIGHBOURS = 1024, 10
#: For whitening, components of embeddings become whole parts of one, moved up; components that are kept.
WHITENING_SCALE, WHITENING_SHIFT, WHITENED = 64, 1_000_000, 16
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def hash_part(parts: int) -> Column:
    """The part of the documents that a ``doc_id`` belongs to, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest id of its group of near copies."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs, SHINGLE, MAX_BITS).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources at target weights."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the place."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.find_passages(docs, benchmark)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences every document names, where, and how well a known notice fits."""
    held = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    starts, every = F.col("names.start"), F.concat("names", "notices")

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return held.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("names")).alias("base_labels"), labels(every).alias("labels"),
        F.coalesce(F.array_max(every["share"]), F.lit(0.0)).alias("score"),
    )


def learn_languages(docs: DataFrame) -> language.Model:
    """A language model from all labelled documents but the held-out part."""
    return language.learn(docs.where(hash_part(4) != 2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, read from its text; a quarter is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", (hash_part(4) == 2).alias("held_out"), "lang_pred", "score")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model from all labelled documents but the held-out part."""
    return toxicity.learn(docs, labels.where(hash_part(5) != 0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    found = toxicity.score(docs.select("doc_id", "text"), learn_toxicity(docs, labels))
    return found.select(
        "doc_id", (hash_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings, by inner product, of every hundredth one among all others."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", topk.quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return topk.top_k(rows, rows.where("vec_id % 100 = 0"), NEIGHBOURS)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page may be crawled, by the longest rule that fits its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report what they hold for each page."""
    folder = scratch_dir(spark, "archive") + "/warc"
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    read = warc.read_archive(spark, folder)
    page = F.split_part(F.col("record_id"), F.lit(":"), F.lit(3)).try_cast("long").alias("page_id")
    held = warc.written(read.select(
        "record_id", "refers_to", "type", page, F.length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
    ), "archived")
    stored = held.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest", F.col("page_id").alias("stored_id")
    ).distinct()
    again = held.where("type = 'revisit'").drop("payload_bytes", "payload_digest").join(stored, "refers_to", "left")
    columns = ("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"))
    return held.where("type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to")).union(
        again.select(*columns, F.col("stored_id"))
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, with what they explain of the variance."""
    whole = topk.quantise(F.col("embedding"), WHITENING_SCALE)
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform(whole, lambda x: x + WHITENING_SHIFT).alias("vector")
    )
    return whitening.whiten(rows, WHITENED).withColumn("deviation", F.col("deviation").try_cast("long"))


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stands for the text of every document, after adding them all to a new digest index."""
    found = exact.deduplicate(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "digest-index"), "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
