"""Jobs over the change records read from the topics.

Each job reads ``change_records`` (the topic records: ``topic, partition, offset,
timestamp, key, value``) from a tables folder and returns a DataFrame. Jobs that
persist results (landing, quarantine, merged state) write below a fresh folder
under the session's checkpoint root unless a folder is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import balances, cdc, history, merge
from vaultline.session import cut_lineage, scratch_dir
from vaultline.sources import landing, state
from vaultline.sources.changes import TOPIC_PREFIX
from vaultline.sources.tables import raw_tables, read_table

#: Parts that the persisted state of a table is split into.
STATE_PARTS = 64


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_records")


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.parse_envelopes(records(spark, tables_dir))


def after_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.after_images(records(spark, tables_dir))


def decode_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.decode_decimals(records(spark, tables_dir))


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.route_counts(records(spark, tables_dir))


def next_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.next_offsets(records(spark, tables_dir))


def repair_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.repair_amounts(records(spark, tables_dir))


def decode_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.decode_table(records(spark, tables_dir), "customers")


def decode_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.decode_table(records(spark, tables_dir), "accounts")


def decode_transaction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.decode_table(records(spark, tables_dir), "transactions")


def dedupe_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.dedupe_change_records(records(spark, tables_dir))


def delete_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.delete_impact(records(spark, tables_dir))


def quarantine_bad_changes(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write records whose value is not valid JSON to a side table and return it."""
    target = quarantine_dir or scratch_dir(spark, "bad-changes")
    cdc.bad_changes(records(spark, tables_dir)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def land_changes(
    spark: SparkSession, tables_dir: str, root: str | None = None, date: str | None = None
) -> DataFrame:
    """Decode the after-images, land them per table and date, and read them back."""
    target = root or scratch_dir(spark, "landing")
    recs = records(spark, tables_dir)
    for table in cdc.TABLES:
        landing.land_table(cdc.decode_table(recs, table), target, table, date)
    out = landing.read_landed(spark, target)
    if out is None:
        return spark.createDataFrame([], "table_name string, partition int, offset bigint, id bigint")
    return out.select("table_name", "partition", "offset", "id")


def merge_table_changes(
    spark: SparkSession, changes: DataFrame, table: str, state_dir: str
) -> DataFrame:
    """Merge a batch of change records into the persisted state of ``table``.

    The state is split by a hash of the id, and only parts with changes are written anew.
    Returns the present rows.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(STATE_PARTS)).cast("int")
    newest = cdc.keyed_changes(changes, table).drop("id", "changed_at").withColumn("part", part)
    state.update_state(
        state_dir, newest, lambda old, new: merge.merge_changes(old, new, table).withColumn("part", part)
    )
    return merge.present_rows(state.read_state(spark, state_dir, newest.schema), table)


def merge_customer_changes(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    target = state_dir or scratch_dir(spark, "customers-state")
    return merge_table_changes(spark, records(spark, tables_dir), "customers", target)


def merge_account_changes(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    target = state_dir or scratch_dir(spark, "accounts-state")
    return merge_table_changes(spark, records(spark, tables_dir), "accounts", target)


def _iso(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


SNAPSHOT_COLUMNS = {
    "customers": ["id", "first_name", "last_name", "email", "created_at"],
    "accounts": ["id", "customer_id", "account_type", "balance", "currency", "created_at"],
    "transactions": [
        "id", "account_id", "txn_type", "amount", "related_account_id", "status", "created_at",
    ],
}


def snapshot_changes(source: DataFrame, table: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Current source rows as snapshot change records (``op = 'r'``) of a table's topic.

    Money is written as a JSON number with two decimals and times as ISO-8601 UTC
    text with microseconds, so decoding gives the row back exactly.
    """
    cols = []
    for name in SNAPSHOT_COLUMNS[table]:
        if name == "created_at":
            cols.append(_iso(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    payload = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*cols).alias("after"),
        F.struct(
            F.lit("postgresql").alias("connector"),
            F.lit(table).alias("table"),
            F.lit(True).alias("snapshot"),
        ).alias("source"),
        F.lit("r").alias("op"),
    )
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return source.select(
        F.lit(prefix + table).alias("topic"),
        F.col("id").cast("bigint").alias("id"),
        F.lit("r").alias("op"),
        value.alias("value"),
    )


def current_source_rows(raw: DataFrame, table: str) -> DataFrame:
    """Per id, the newest version of a raw table: the source table's current rows."""
    from vaultline.operators.latest import newest_rows

    return newest_rows(raw, SNAPSHOT_COLUMNS[table][1:])


#: Readers of each table of a snapshot.
SNAPSHOT_READERS = 8


def id_ranges(starts: list[int]) -> list[str]:
    """Conditions that divide all ids into ranges, each from one of ``starts`` to the next."""
    edges = sorted(set(starts))[1:]
    if not edges:
        return ["id IS NOT NULL"]
    between = [f"id >= {low} AND id < {high}" for low, high in zip(edges, edges[1:])]
    return [f"id < {edges[0]}", *between, f"id >= {edges[-1]}"]


def snapshot_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot changes of the three source tables, rebuilt from the raw tables and read by ranges of ids."""
    found = []
    for table, raw in zip(cdc.TABLES, raw_tables(spark, tables_dir)):
        source = scratch_dir(spark, f"source-{table}")
        # Sorted by id, so that each reader opens only the row groups of its range.
        current_source_rows(raw, table).repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(source)
        rows = spark.read.parquet(source)
        starts = rows.approxQuantile("id", [i / SNAPSHOT_READERS for i in range(SNAPSHOT_READERS)], 0.001)
        found += [snapshot_changes(rows.where(part), table) for part in id_ranges([int(s) for s in starts])]
    return reduce(DataFrame.unionByName, found)


def snapshot_source(
    spark: SparkSession, url: str, tables: tuple[str, ...] = cdc.TABLES,
    num_partitions: int = 64, properties: dict | None = None,
) -> DataFrame:
    """Snapshot changes read from a live relational source over JDBC.

    The source itself divides each table into ``num_partitions`` ranges of equally many ids, whatever gaps
    they have, and as many readers each fetch one range.
    """
    props, found = dict(properties or {}), []
    for table in tables:
        parts = f"(SELECT MIN(id) AS low FROM (SELECT id, NTILE({num_partitions}) OVER (ORDER BY id) AS part FROM {table}) t GROUP BY part) s"
        starts = [int(r.low) for r in spark.read.jdbc(url, parts, properties=props).collect()]
        found.append(snapshot_changes(spark.read.jdbc(url, table, predicates=id_ranges(starts), properties=props), table))
    return reduce(DataFrame.unionByName, found)


def add_to_history(changes: DataFrame, history_dir: str) -> DataFrame:
    """Bring the persisted history of accounts up to date with change records; returns its versions.

    Records may come in any order and more than once. Late ones split the versions around them.
    """
    spark, part = changes.sparkSession, F.pmod(F.xxhash64("key"), F.lit(STATE_PARTS)).cast("int")
    new = cdc.keyed_changes(changes, "accounts").drop("id").withColumns({
        "version": F.lit(None).cast("bigint"), "valid_to": F.lit(None).cast("timestamp"), "part": part,
    })
    state.update_state(history_dir, new, lambda old, new: history.with_validity(
        cut_lineage(old.unionByName(new).dropDuplicates(["partition", "offset"]))
    ))
    return history.versions(state.read_state(spark, history_dir, new.schema))


def account_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every version of every account with its time span, after adding the change records."""
    return add_to_history(records(spark, tables_dir), history_dir or scratch_dir(spark, "account-history"))


def daily_balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and total balance at the close of every day, per account type and currency."""
    return balances.daily_balance_totals(cdc.keyed_changes(records(spark, tables_dir), "accounts"))
