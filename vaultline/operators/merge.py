"""Upserts of changes into a current-state table keyed by id, honouring deletes.

The state keeps, per id, the newest change seen so far by (source lsn, partition,
offset), including deletes as tombstones. Merging is therefore a union followed
by a per-id maximum, which is associative, commutative and idempotent: applying
the same changes again, or in any split into batches, gives the same state. The
per-id maximum aggregates partially before the shuffle, so ids with very many
changes do not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.cdc import IMAGE_COLUMNS

ORDER_COLUMNS = ("lsn", "partition", "offset")


def merge_changes(state: DataFrame | None, changes: DataFrame, table: str) -> DataFrame:
    """New state from the previous state (or None) and a batch of changes from
    :func:`vaultline.operators.cdc.keyed_changes`."""
    image = [name for name, _ in IMAGE_COLUMNS[table] if name != "id"]
    cols = ["key", *ORDER_COLUMNS, "deleted", *image]
    both = changes.select(*cols) if state is None else state.select(*cols).unionByName(
        changes.select(*cols)
    )
    newest = F.max(F.struct(*ORDER_COLUMNS, "deleted", *image))
    return both.groupBy("key").agg(newest.alias("w")).select(
        "key", *[F.col(f"w.{c}").alias(c) for c in (*ORDER_COLUMNS, "deleted", *image)]
    )


def present_rows(state: DataFrame, table: str) -> DataFrame:
    """Rows of the current state whose newest change is not a delete."""
    return state.filter(~F.col("deleted")).select(
        F.col("key").alias("id"), *[name for name, _ in IMAGE_COLUMNS[table] if name != "id"]
    )
