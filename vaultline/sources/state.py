"""Tables that are brought up to date part by part.

A state folder holds numbered versions, each with the parts that one update touched. The
newest finished version of a part is the current one, so an update never rewrites other
parts, and one that stopped half-way changes nothing and does not block the next. Updates
of one folder must not run at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.session import cut_lineage
from vaultline.sources import fs

#: Spark's folder name for rows whose part is null.
NO_PART = "__HIVE_DEFAULT_PARTITION__"


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(d.split("=", 1)[1]) for d in fs.child_dirs(spark, folder) if d.startswith("v="))


def current_parts(spark: SparkSession, folder: str) -> dict[str, int]:
    """The newest finished version of each part."""
    newest = {}
    for version in _versions(spark, folder):
        if fs.committed(spark, f"{folder}/v={version}"):
            parts = fs.child_dirs(spark, f"{folder}/v={version}")
            newest |= {p.split("=", 1)[1]: version for p in parts if p.startswith("part=")}
    return newest


def read_state(spark: SparkSession, folder: str, schema: StructType, parts: set[str] | None = None) -> DataFrame:
    """The current rows, those of ``parts`` only if given; empty if there are none."""
    held = current_parts(spark, folder)
    paths = [f"{folder}/v={v}/part={p}" for p, v in held.items() if parts is None or p in parts]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)


def update_state(
    folder: str, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> set[str]:
    """Merge ``changes`` into the parts that its column ``part`` names; returns these parts.

    ``merge(old, changes)`` gets the current rows of these parts and returns their new rows, with the
    columns of ``changes``. There should be few parts: their names reach Spark's driver.
    """
    spark, changes = changes.sparkSession, cut_lineage(changes)
    part = F.coalesce(changes.part.cast("string"), F.lit(NO_PART)).alias("part")
    touched = {r.part for r in changes.select(part).distinct().collect()}
    if touched:
        old = read_state(spark, folder, changes.schema, touched)
        version = max(_versions(spark, folder), default=0) + 1
        rows = merge(old, changes).select(*changes.columns).hint("rebalance", "part")
        rows.write.partitionBy("part").parquet(f"{folder}/v={version}")
    return touched
