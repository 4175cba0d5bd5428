"""Exact duplicates by a persistent index of text digests.

The index is a table of one short row per text that was ever delivered, bucketed and sorted
by digest. A delivery is reduced to its own distinct digests, and an anti join finds those that the
index lacks. Both sides lie in the same buckets, so the join merges them bucket by bucket
and the index itself is never shuffled. What is new is appended to the buckets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import written
from vaultline.sources import fs

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Digests for each bucket when a new index is laid out: about 100 MB.
BUCKET_DIGESTS = 2_000_000


def lower_ascii(text: Column) -> Column:
    """``text`` with the letters A-Z lower-cased and all others kept."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_digest(text: Column) -> Column:
    """SHA-256 of the text, case of A-Z aside, as 32 bytes; a null is an empty text."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256))


def open_index(spark: SparkSession, folder: str, id_type: str = "bigint", expected: int = 0) -> str:
    """The name of the table that holds the digest index stored in ``folder``.

    An index that is there is opened as it was laid out, by whatever session. A new one gets
    buckets for ``expected`` digests; it may grow beyond them.
    """
    laid_out = fs.child_dirs(spark, folder)
    buckets = int(laid_out[0].split("=")[1]) if laid_out else max(8, -(-expected // BUCKET_DIGESTS))
    path = f"{fs.url(spark, folder)}/buckets={buckets}"
    name = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}, delivery STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, folder: str, delivery: str) -> DataFrame:
    """Which rows of ``docs(doc_id, text)`` bring a text that no earlier delivery had.

    Returns ``doc_id, keep_id, group_size, kept, digest`` for every row: ``keep_id`` is the row that
    stands for the text, ``group_size`` counts the text in this delivery. Of equal new texts the row
    with the largest ``doc_id`` stays; of rows that repeat the id as well, one. Null ids come last. Null
    and empty texts are equal. An empty table gives an empty result.

    The index in ``folder`` takes up the new texts in one commit. A delivery that is repeated under its
    name, after a stop for example, gives the same result and adds nothing. Deliveries must
    not run at the same time.
    """
    spark = docs.sparkSession
    rows = written(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")), "digests")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = written(rows.groupBy("digest").agg(last, F.count("*").alias("group_size")), "digest-groups")
    index = open_index(spark, folder, docs.schema["doc_id"].dataType.simpleString(), groups.count())
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(delivery).alias("delivery")).write.insertInto(index)
    # Stored before the join with all rows, so that adaptive execution can split a text with very many copies.
    held = written(groups.join(spark.table(index).hint("merge"), "digest"), "held-digests")
    kept = (F.col("delivery") == delivery) & (F.col("row") == F.col("last.row"))
    return rows.join(held, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
