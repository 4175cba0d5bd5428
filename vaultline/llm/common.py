"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import scratch_dir


#: Bytes of a batch that Spark hands to Python; whole texts can make long batches large.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers independent of how long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    The result survives lost executors, is computed once however often it is used,
    and has a known size, so that Spark itself decides whether a join may broadcast it.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, purpose)
    bound_batches(spark)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *replaced: str) -> Column:
    """The columns of ``df``, without those that are to be replaced, as one column ``row``.

    They can be unpacked by ``row.*`` whatever columns a step adds in between.
    """
    return F.struct(*(df[c] for c in df.columns if c not in replaced)).alias("row")


def uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on the key alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))
