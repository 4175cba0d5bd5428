"""Jobs that watch how late changes and landed transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import deliveries
from vaultline.session import scratch_dir
from vaultline.sources.tables import read_table


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long changes take from the source to the topics, per table and hour."""
    return deliveries.delivery_delays(read_table(spark, tables_dir, "change_records"))


def late_arrivals(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Back-dated transactions of every load.

    Writes them to ``late`` and their number per load to ``per_load`` below ``report_dir``.
    """
    target = report_dir or scratch_dir(spark, "late-arrivals")
    loaded = deliveries.loads(*(read_table(spark, tables_dir, t) for t in ("landed_files", "loaded_objects")))
    late = deliveries.late_arrivals(loaded, read_table(spark, tables_dir, "landed_transactions"))
    late.write.mode("overwrite").parquet(f"{target}/late")
    late = spark.read.parquet(f"{target}/late")
    deliveries.late_per_load(loaded, late).write.mode("overwrite").parquet(f"{target}/per_load")
    return late
