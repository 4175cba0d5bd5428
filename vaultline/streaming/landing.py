"""Continuous landing of change topics as Parquet, with exactly-once file output.

One streaming query per table decodes that table's topic and writes its
after-images with Spark's file sink under ``<root>/<table>/date=<UTC processing
date>``. The sink's metadata log makes every micro-batch appear exactly once and
hides files of a batch that did not finish; the checkpoint makes a restart
resume after the last landed batch. A fourth query writes records whose value is
not valid JSON to ``<root>/_quarantine``. Every micro-batch is written, however
few records it holds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaultline.operators import cdc
from vaultline.sources import landing

QUARANTINE = "_quarantine"


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_landing(
    changes: DataFrame, root: str, checkpoint: str, trigger: str | None = None,
    rows_per_file: int | None = None,
) -> list[StreamingQuery]:
    """Start the landing queries over a streaming DataFrame of topic records.

    ``trigger`` is a processing-time interval such as ``"5 seconds"``; None lands
    what is available and stops.
    """
    queries = []
    for table in cdc.TABLES:
        images = landing.conform_to_landed(cdc.decode_table(changes, table), table).withColumn(
            "date", landing.processing_date()
        )
        writer = (
            images.writeStream.format("parquet")
            .partitionBy("date")
            .option("checkpointLocation", f"{checkpoint}/{table}")
            .option("path", f"{root}/{table}")
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", str(rows_per_file))
        queries.append(_trigger(writer, trigger).start())
    bad = cdc.bad_changes(changes)
    writer = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/{QUARANTINE}")
        .option("path", f"{root}/{QUARANTINE}")
    )
    queries.append(_trigger(writer, trigger).start())
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stop_after_first_batch(queries: list[StreamingQuery]) -> None:
    """Stop running queries once each has committed at least one non-empty batch."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            if any(p.get("numInputRows", 0) > 0 for p in q.recentProgress) or not q.isActive:
                q.stop()
                pending.remove(q)
        time.sleep(0.2)


def landed_images(spark: SparkSession, root: str) -> DataFrame:
    """Everything landed under ``root``: ``table_name, partition, offset, op, id``."""
    out = landing.read_landed(spark, root)
    if out is None:
        return spark.createDataFrame(
            [], "table_name string, partition int, offset bigint, op string, id bigint"
        )
    return out


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{QUARANTINE}")


def land_stream(
    spark: SparkSession, changes: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Land what the stream holds now and return the landed images."""
    await_all(start_landing(changes, root, checkpoint))
    return landed_images(spark, root)


def stream_records_text(changes: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write the included topics' records with text values to a Parquet sink."""
    return (
        cdc.change_text(changes)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
        .start()
    )

