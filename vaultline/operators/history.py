"""The history of accounts: every version with the time span in which it was valid.

A busy account may hold a large share of all changes, so its changes are never sorted in one
task. They are cut into spans of the source's log; each span is sorted by itself, and only the
edges of spans are sorted per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.merge import ORDER_COLUMNS

#: Spans of the log. Positions grow with every change, so spans hold about equally many.
LOG_SPANS = 4096


def with_validity(changes: DataFrame) -> DataFrame:
    """``changes`` with ``version``, counted without deletes, and ``valid_to``, the time of the next change.

    Expects each change once, with the columns of :func:`vaultline.operators.cdc.keyed_changes`.
    """
    low, high = changes.agg(F.min("lsn"), F.max("lsn")).first()
    span = F.width_bucket("lsn", F.lit(float(low or 0)), F.lit(float(high or 0) + 1), F.lit(LOG_SPANS))
    # A missing position comes first, as it does in the order of changes.
    rows = changes.drop("version", "valid_to").withColumn("span", F.coalesce(span, F.lit(0)))
    change, image = F.struct(*ORDER_COLUMNS, "changed_at"), F.when(~F.col("deleted"), 1).otherwise(0)

    spans = Window.partitionBy("key").orderBy("span")
    edges = rows.groupBy("key", "span").agg(F.min(change).alias("first"), F.sum(image).alias("images")).select(
        "key", "span", F.lead("first").over(spans).alias("first_of_next"),
        F.coalesce(F.sum("images").over(spans.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
    )
    within = Window.partitionBy("key", "span").orderBy(*ORDER_COLUMNS)
    version = F.col("earlier") + F.sum(image).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.coalesce(F.lead(change).over(within), "first_of_next")
    return rows.join(edges, ["key", "span"]).withColumns(
        {"version": version.cast("bigint"), "valid_to": following["changed_at"]}
    ).drop("span", "first_of_next", "earlier")


def versions(history: DataFrame) -> DataFrame:
    """The versions of accounts in a history; deletes only end them."""
    return history.where("NOT deleted").select(
        F.col("key").alias("id"), "version", "customer_id", "account_type", "balance", "currency",
        F.col("changed_at").alias("valid_from"), "valid_to", F.isnull("valid_to").alias("is_current"),
    )
