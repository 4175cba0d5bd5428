"""Streaming jobs over the stored tables.

Offline, the change topics are replayed from ``change_records`` written as a
topic log (a folder of Parquet files in offset order, consumed file by file),
and the landing bucket's listing from ``landed_files`` written as a listing log
in ``last_modified`` order. On a cluster the same transforms read Kafka and the
bucket directly (:mod:`vaultline.sources.changes`).
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.text import clean_word
from vaultline.operators import cdc, landed
from vaultline.plans import load
from vaultline.session import scratch_dir, use_utc
from vaultline.sources import fs
from vaultline.sources import warehouse as W
from vaultline.sources.changes import RECORD_SCHEMA, read_folder, write_ordered_log, write_topic_log
from vaultline.sources.tables import landed_tables, read_table
from vaultline.streaming import landing as L
from vaultline.streaming import offsets as O

#: A replayed log has at least so many files, and no file has more rows.
LEAST_FILES, ROWS_PER_FILE = 4, 250_000
#: The same for change records, which cost more to decode: files are what the tasks of a batch share out.
RECORDS_PER_FILE = 25_000


def log_files(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    return max(LEAST_FILES, -(-rows.count() // rows_per_file))


def batch_files(spark: SparkSession, log: str, least: int = 1) -> int:
    """Files of a topic log that one batch takes: a quarter of them, so that batches grow with the log and not their number."""
    return max(least, len(spark.read.schema(RECORD_SCHEMA).parquet(log).inputFiles()) // LEAST_FILES)


def topic_log(spark: SparkSession, tables_dir: str) -> str:
    """Replay folder of the change records, Parquet files in offset order."""
    path, records = scratch_dir(spark, "topic-log") + "/records", read_table(spark, tables_dir, "change_records")
    return write_topic_log(records, path, log_files(records, RECORDS_PER_FILE))


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The included topics' records read as a stream from the earliest offset,
    with text values; returns everything the stream delivered."""
    work, log = scratch_dir(spark, "read-changes"), topic_log(spark, tables_dir)
    stream = read_folder(spark, log, stream=True, files_per_trigger=batch_files(spark, log, 2))
    q = L.stream_records_text(stream, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def land_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and land the change topics as a stream; returns the landed images."""
    work, log = scratch_dir(spark, "land-stream"), topic_log(spark, tables_dir)
    stream = read_folder(spark, log, stream=True, files_per_trigger=batch_files(spark, log, 2))
    return L.land_stream(spark, stream, f"{work}/landing", f"{work}/checkpoint")


def resume_landing_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land part of the stream, stop, restart from the same checkpoint, drain.

    Returns the images landed by both runs together.
    """
    work = scratch_dir(spark, "land-resume")
    log = topic_log(spark, tables_dir)
    root, ckpt = f"{work}/landing", f"{work}/checkpoint"
    stream = read_folder(spark, log, stream=True, files_per_trigger=batch_files(spark, log))
    first = L.start_landing(stream, root, ckpt, trigger="1 second")
    L.stop_after_first_batch(first)
    L.await_all(L.start_landing(stream, root, ckpt))
    return L.landed_images(spark, root)


def resume_landing_without_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land part of the topics, stop, lose the checkpoint, and land the rest from the stored offsets."""
    work = scratch_dir(spark, "land-offsets")
    root, records = f"{work}/landing", read_table(spark, tables_dir, "change_records")
    log = write_ordered_log(records, f"{work}/log", log_files(records, RECORDS_PER_FILE))
    stream = read_folder(spark, log, stream=True, files_per_trigger=batch_files(spark, log))
    first = O.start_landing(stream, root, f"{work}/first", "1 minute")
    # Stopped between two batches, since Spark reports an interrupted one as a failure.
    while first.isActive and (first.status["isTriggerActive"] or O.landed_images(spark, root).isEmpty()):
        time.sleep(0.2)
    first.stop()
    O.start_landing(stream, root, f"{work}/second").awaitTermination()
    return O.landed_images(spark, root)


# Live transaction status counts ---------------------------------------------------

FIRST_IMAGE = "id bigint, partition int, offset bigint, txn_type string, status string, new boolean"
STATUS_STEP = "txn_type string, transactions bigint, completed_txn bigint, failed_txn bigint"


def first_images(changes: DataFrame) -> DataFrame:
    """The first image so far, by (partition, offset), of each transaction that a batch of change records touches.

    On a stream, Spark's state store keeps it. ``changed`` tells whether this batch brought the image, and ``new``
    whether no earlier batch held the transaction.
    """
    now = F.current_timestamp()  # the same for all of a batch, and again if the batch is repeated
    images = cdc.decode_table(changes, "transactions").select(
        "id", F.struct("partition", "offset", clean_word("txn_type").alias("txn_type"), clean_word("status").alias("status"), now.alias("batch")).alias("image")
    ).filter("id is not null")
    first = images.groupBy("id").agg(F.min("image").alias("image"), F.min("image.batch").alias("oldest"), F.max("image.batch").alias("newest"))
    return first.select(
        "id", "image.partition", "image.offset", "image.txn_type", "image.status",
        ((F.col("oldest") == now) & (F.col("newest") == now)).alias("new"), (F.col("image.batch") == now).alias("changed"),
    )


def _steps(images: DataFrame, sign: int) -> DataFrame:
    """What ``images`` add to the counts of their types, or take from them."""
    counted = (F.when(F.col("status") == word, sign).otherwise(0).cast("bigint").alias(f"{word}_txn") for word in ("completed", "failed"))
    return images.select("txn_type", F.lit(sign).cast("bigint").alias("transactions"), *counted)


def _latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    versions = [
        int(d.split("=", 1)[1]) for d in fs.child_dirs(spark, path) if d.startswith("v=")
    ]
    versions = [v for v in versions if (below is None or v < below) and fs.committed(spark, f"{path}/v={v}")]
    return max(versions) if versions else None


def count_first_images(work: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: the counts after a batch, one row a type. A repeated batch writes the same version again."""
    counts_dir, images_dir = f"{work}/counts", f"{work}/first_images"

    def apply(images: DataFrame, epoch: int) -> None:
        spark = images.sparkSession
        images.filter("changed").drop("changed").write.mode("overwrite").parquet(f"{images_dir}/v={epoch}")
        held = spark.read.schema(f"{FIRST_IMAGE}, v bigint").parquet(images_dir)
        fresh = held.filter(F.col("v") == epoch)
        steps = _steps(fresh, 1)
        # Only where an earlier image arrives late does the one that counted so far have to be looked up.
        late = fresh.filter("not new").select("id")
        if not late.isEmpty():
            image = F.struct("partition", "offset", "txn_type", "status")
            counted = held.filter(F.col("v") < epoch).join(late, "id", "left_semi").groupBy("id").agg(F.min(image).alias("image"))
            steps = steps.unionByName(_steps(counted.select("image.*"), -1))
        before = _latest_version(spark, counts_dir, below=epoch)
        if before is not None:
            steps = steps.unionByName(spark.read.schema(STATUS_STEP).parquet(f"{counts_dir}/v={before}"))
        sums = [F.sum(c).alias(c) for c in ("transactions", "completed_txn", "failed_txn")]
        steps.groupBy("txn_type").agg(*sums).write.mode("overwrite").parquet(f"{counts_dir}/v={epoch}")

    return apply


def stream_txn_status(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, log: str | None = None
) -> DataFrame:
    """Live completed / failed counts per type over the transaction change stream.

    Each transaction counts by its first image. Counts and checkpoint live in ``work_dir``; given again with
    the same ``log``, a folder of topic records that may have grown, the stream goes on where it stopped.
    """
    work = work_dir or scratch_dir(spark, "txn-status")
    log = log or topic_log(spark, tables_dir)
    stream = read_folder(spark, log, stream=True, files_per_trigger=batch_files(spark, log, 2))
    first_images(stream).writeStream.outputMode("update").foreachBatch(count_first_images(work)).option(
        "checkpointLocation", f"{work}/checkpoint"
    ).trigger(availableNow=True).start().awaitTermination()
    latest = _latest_version(spark, f"{work}/counts")
    if latest is None:
        return spark.createDataFrame([], "txn_type string, completed_txn bigint, failed_txn bigint")
    counts = spark.read.schema(STATUS_STEP).parquet(f"{work}/counts/v={latest}")
    return counts.filter("transactions > 0").select("txn_type", "completed_txn", "failed_txn")


# Scheduled loads of newly landed files ---------------------------------------------

def listing_log(spark: SparkSession, tables_dir: str) -> str:
    """The bucket listing as a folder of files in ``last_modified`` order."""
    path = scratch_dir(spark, "listing-log") + "/objects"
    add_to_listing(read_table(spark, tables_dir, "landed_files"), path)
    return path


def add_to_listing(objects: DataFrame, path: str) -> None:
    objects.repartitionByRange(log_files(objects), "last_modified", "object_key").sortWithinPartitions(
        "last_modified", "object_key"
    ).write.mode("append").parquet(path)


def load_batch(contents: dict[str, DataFrame], warehouse: str, reports: str, stream_id: str):
    """foreachBatch function: load a trigger's newly listed objects.

    ``stream_id`` belongs to the checkpoint: a retried trigger repeats its run, and no
    other stream into the same warehouse is taken for it.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        candidates = landed.discover_files(batch, warn=True)
        report = load.run_load(
            batch.sparkSession, candidates, contents, warehouse, policy="quarantine", run_id=f"{stream_id}-{epoch}"
        )
        report.write.mode("overwrite").parquet(f"{reports}/epoch={epoch}")

    return apply


def start_scheduled_load(
    spark: SparkSession, listing: str, contents: dict[str, DataFrame], warehouse: str, checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load objects as they are added to ``listing``, a folder of listing files.

    ``interval`` runs on a fixed schedule (for example ``"5 minutes"``) until the returned query is
    stopped; None loads what is listed now and ends. Started again with the same ``checkpoint``,
    it goes on where it stopped. Outcomes are kept below ``checkpoint``.
    """
    use_utc(spark)
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    schema = "object_key string, etag string, size_bytes bigint, last_modified timestamp, num_rows bigint, columns array<string>"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(listing)
    writer = stream.writeStream.foreachBatch(
        load_batch(contents, warehouse, f"{checkpoint}/reports", stream_id)
    ).option("checkpointLocation", f"{checkpoint}/stream")
    trigger = {"availableNow": True} if interval is None else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def watch_folder(spark: SparkSession, root: str, warehouse: str, checkpoint: str, interval: str) -> StreamingQuery:
    """Load the new and replaced files of a landing folder every ``interval``, until the returned query is stopped.

    The stream only keeps time: every trigger lists the folder, since a file stream would miss files that are
    replaced under their name. Started again with the same ``checkpoint``, an unfinished load is finished first.
    """
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def apply(_: DataFrame, epoch: int) -> None:
        load.load_folder(spark, root, warehouse, run_id=f"{stream_id}-{epoch}")

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return ticks.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def scheduled_outcomes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The outcome of every object that a scheduled load has handled so far."""
    if not fs.exists(spark, f"{checkpoint}/reports"):
        return spark.createDataFrame(
            [], "object_key string, table_name string, outcome string, rows_loaded bigint"
        )
    return spark.read.parquet(f"{checkpoint}/reports").drop("epoch")


def stream_landed_to_raw(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Load all listed objects trigger by trigger; returns the outcome of every candidate."""
    work = scratch_dir(spark, "landed-to-raw")
    target = warehouse or f"{work}/warehouse"
    W.create_tables(spark, target, seed_manifest=read_table(spark, tables_dir, "loaded_objects"))
    at = checkpoint or f"{work}/checkpoint"
    start_scheduled_load(spark, listing_log(spark, tables_dir), landed_tables(spark, tables_dir), target, at).awaitTermination()
    return scheduled_outcomes(spark, at)


#: Objects listed from here on appear only after the stop in :func:`resume_load_after_stop`.
LISTED_LATER = "2026-03-28"


def resume_load_after_stop(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stop a scheduled load once it has loaded something, list more objects, and start it again.

    Returns the file and position of every row that both runs appended to the raw tables.
    """
    work = work_dir or scratch_dir(spark, "load-resume")
    listing, warehouse, checkpoint = f"{work}/listing", f"{work}/warehouse", f"{work}/checkpoint"
    objects, contents = read_table(spark, tables_dir, "landed_files"), landed_tables(spark, tables_dir)
    early = F.col("last_modified") < F.lit(LISTED_LATER).cast("timestamp")
    W.create_tables(spark, warehouse, seed_manifest=read_table(spark, tables_dir, "loaded_objects"))

    add_to_listing(objects.filter(early), listing)
    first = start_scheduled_load(spark, listing, contents, warehouse, checkpoint)
    while first.isActive and W.manifest(spark, warehouse).filter("load_id IS NOT NULL").isEmpty():
        time.sleep(0.2)
    first.stop()

    add_to_listing(objects.filter(~early), listing)
    start_scheduled_load(spark, listing, contents, warehouse, checkpoint).awaitTermination()
    return reduce(DataFrame.unionByName, (
        W.raw_rows(spark, warehouse, table).select(F.lit(table).alias("table_name"), "object_key", "row_index")
        for table in landed.TABLES
    ))
