"""How late data arrive: delays of the change feed, and back-dated transactions in loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.cdc import body, route_changes, with_envelope
from vaultline.operators.landed import conform_rows


def delivery_delays(records: DataFrame) -> DataFrame:
    """Delay from source to topic per table and UTC hour: median, 95th percentile and greatest.

    A percentile is the smallest delay that the share of records does not exceed. Delays are
    counted before they are ranked, so a busy hour costs one row per distinct millisecond.
    """
    delay = F.unix_millis("timestamp") - body("source.ts_ms", "bigint")
    # A generator keeps the test from being pushed below the parse, where it would parse again.
    known = F.filter(F.array(F.struct(delay.alias("delay"))), lambda x: x["delay"].isNotNull())
    delays = with_envelope(route_changes(records)).select(
        "table_name", "topic", "partition", "offset", F.date_trunc("hour", "timestamp").alias("hour"), F.inline(known)
    ).dropDuplicates(["topic", "partition", "offset"])
    counted = delays.groupBy("table_name", "hour", "delay").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("table_name", "hour").orderBy("delay")
    ranked = counted.withColumn("up_to", F.sum("n").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    total = ranked.groupBy("table_name", "hour").agg(F.sum("n").alias("records"), F.max("delay").alias("max_ms"))

    def smallest(percent: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("records") * percent, F.col("delay")))

    return ranked.join(total, ["table_name", "hour"]).groupBy("table_name", "hour").agg(
        F.first("records").alias("records"), smallest(50).alias("median_ms"), smallest(95).alias("p95_ms"),
        F.first("max_ms").alias("max_ms"),
    )


def loads(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """``object_key, loaded_at`` of every listed file that the manifest records, at its first load."""
    recorded = manifest.groupBy("object_key", "etag").agg(F.min("loaded_at").alias("loaded_at"))
    return listing.select("object_key", "etag").distinct().join(recorded, ["object_key", "etag"]).drop("etag")


def late_arrivals(loaded: DataFrame, transactions: DataFrame) -> DataFrame:
    """Landed transactions created before the newest one that earlier loads brought for their account.

    ``loaded`` comes from :func:`loads`. Files recorded at the same instant do not count as
    earlier. The newest time is kept per account and load, so no account's rows are gathered.
    """
    rows = conform_rows(transactions, "transactions").where("valid").join(loaded, "object_key").select(
        "object_key", "row_index", "loaded_at", F.col("id").alias("transaction_id"), "account_id", "created_at"
    )
    earlier = Window.partitionBy("account_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy("account_id", "loaded_at").agg(F.max("created_at").alias("newest")).select(
        "account_id", "loaded_at", F.max("newest").over(earlier).alias("newest_created_at")
    )
    late = rows.join(newest, ["account_id", "loaded_at"]).where("created_at < newest_created_at")
    return late.select(*rows.columns, "newest_created_at")


def late_per_load(loaded: DataFrame, late: DataFrame) -> DataFrame:
    """Number of late transactions of every load, zeros included."""
    counts = late.groupBy("object_key").agg(F.count(F.lit(1)).alias("n"))
    return loaded.join(counts, "object_key", "left").select(
        "object_key", "loaded_at", F.coalesce("n", F.lit(0)).alias("late_transactions")
    )
