"""Change-topic sources.

On a cluster the topics are read from Kafka (``subscribe`` to the three topics,
``startingOffsets=earliest``). Offline, a folder of Parquet files with the same
columns (``topic, partition, offset, timestamp, key, value``) stands in for the
topics; Structured Streaming reads it file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.session import use_utc
from vaultline.sources import fs

TOPIC_PREFIX = "bankcdc.public."
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def topics(tables: tuple[str, ...], prefix: str = TOPIC_PREFIX) -> list[str]:
    return [prefix + t for t in tables]


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, tables: tuple[str, ...],
    stream: bool = True, prefix: str = TOPIC_PREFIX, max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Records of the tables' topics, from the earliest offset or from given ones (needs the Kafka connector)."""
    use_utc(spark)
    reader = spark.readStream if stream else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics(tables, prefix)))
        .option("startingOffsets", starting_offsets)
    )
    if stream and max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load().select(*RECORD_SCHEMA.fieldNames())


def read_folder(
    spark: SparkSession, path: str, stream: bool = False, files_per_trigger: int | None = None
) -> DataFrame:
    """Records stored as Parquet with the topic columns, as a batch or a stream."""
    use_utc(spark)
    if not stream:
        return spark.read.parquet(path).select(*RECORD_SCHEMA.fieldNames())
    r = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(files_per_trigger))
    return r.parquet(path)


def write_topic_log(records: DataFrame, path: str, files: int) -> str:
    """Store records as a folder of ``files`` Parquet files in (partition, offset)
    order, the offline form of a topic that a stream consumes file by file."""
    records.select(*RECORD_SCHEMA.fieldNames()).repartitionByRange(
        files, "partition", "offset"
    ).sortWithinPartitions("partition", "offset").write.mode("errorifexists").parquet(path)
    return path


def write_ordered_log(records: DataFrame, path: str, files: int) -> str:
    """Store records in ``files`` Parquet files, so that a stream meets the offsets of each partition in order.

    A stream takes up files by their modification times, which are set to follow the offsets.
    """
    records.select(*RECORD_SCHEMA.fieldNames()).filter("offset is not null").repartitionByRange(files, "offset").write.parquet(path)
    fs.date_by_name(records.sparkSession, path)
    return path
