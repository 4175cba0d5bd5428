"""Landing that remembers its place in the topics together with the landed data.

Each batch writes its after-images first and then, as the step that makes them count, the next offset of every
topic and partition. Whoever starts again, with a checkpoint or without one, goes on from there. Layout::

    <root>/<table>/batch=<id>/...      images of one batch
    <root>/_offsets/batch=<id>/...     (topic, partition, next_offset) after it
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.operators import cdc
from vaultline.session import cut_lineage
from vaultline.sources import fs

LINEAGE = ("topic", "partition", "offset", "op")
OFFSETS = "topic string, partition int, next_offset bigint"


def _batches(spark: SparkSession, root: str) -> list[str]:
    """Batches whose images count."""
    folder = f"{root}/_offsets"
    return [b for b in fs.child_dirs(spark, folder) if b.startswith("batch=") and fs.committed(spark, f"{folder}/{b}")]


def next_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The next offset to land of every topic and partition that was landed from."""
    paths = [f"{root}/_offsets/{b}" for b in _batches(spark, root)]
    rows = spark.read.schema(OFFSETS).parquet(*paths) if paths else spark.createDataFrame([], OFFSETS)
    return rows.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def kafka_offsets(spark: SparkSession, root: str) -> str:
    """The next offsets in the form of Kafka's ``startingOffsets``."""
    topics: dict[str, dict[str, int]] = {}
    for r in next_offsets(spark, root).collect():
        topics.setdefault(r.topic, {})[str(r.partition)] = r.next_offset
    return json.dumps(topics) if topics else "earliest"


def not_landed(spark: SparkSession, root: str) -> Column:
    """Whether a record lies at or after the next offset of its partition; a filter that scans can use."""
    behind = [
        (F.col("topic") == r.topic) & (F.col("partition") == r.partition) & (F.col("offset") < r.next_offset)
        for r in next_offsets(spark, root).collect()
    ]
    return ~reduce(Column.__or__, behind, F.lit(False))


def land_batch(records: DataFrame, root: str) -> None:
    """Land the images of records that are not landed yet, then their offsets.

    Within a partition, later batches must bring higher offsets, as topics do. Copies of a record land once.
    """
    spark, batch = records.sparkSession, f"batch={uuid.uuid4().hex}"
    new = cdc.route_changes(records).filter(not_landed(spark, root)).drop("table_name")
    following = cut_lineage(new.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")))
    if following.isEmpty():
        return
    for table in cdc.TABLES:
        cdc.decode_table(new, table, LINEAGE).dropDuplicates(["topic", "partition", "offset"]).write.parquet(f"{root}/{table}/{batch}")
    following.write.parquet(f"{root}/_offsets/{batch}")


def start_landing(records: DataFrame, root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Land a stream of topic records batch by batch; without ``interval``, what is there now."""
    trigger = {"availableNow": True} if interval is None else {"processingTime": interval}
    ahead = records.filter(not_landed(records.sparkSession, root))
    return ahead.writeStream.foreachBatch(lambda batch, _: land_batch(batch, root)).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def landed_images(spark: SparkSession, root: str) -> DataFrame:
    """``topic, partition, offset, op, id`` of all images that count."""
    schema = "topic string, partition int, offset bigint, op string, id bigint"
    paths = [f"{root}/{table}/{batch}" for table in cdc.TABLES for batch in _batches(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
