"""A table of daily activity that follows the deliveries of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.activity import daily_activity as activity_of
from vaultline.operators.staging import stg_transactions
from vaultline.plans.reporting import STAGING_CTES
from vaultline.session import scratch_dir
from vaultline.sources.state import read_state, update_state
from vaultline.sources.tables import read_table


def add_delivery(raw_transactions: DataFrame, table_dir: str) -> DataFrame:
    """Bring the activity table up to date with a delivery of raw transactions; returns the table.

    Known transactions are kept beside it, so replayed rows change nothing and late rows correct
    their day. Days without rows in the delivery are neither read nor written. A delivery that
    was cut off can be added again.
    """
    spark, day = raw_transactions.sparkSession, F.to_date("created_at")
    staged = stg_transactions(raw_transactions).withColumn("part", day)
    days = update_state(f"{table_dir}/transactions", staged, lambda old, new: old.union(new).distinct())
    known = read_state(spark, f"{table_dir}/transactions", staged.schema, days)
    activity = activity_of(known).withColumn("part", F.col("activity_date"))
    update_state(f"{table_dir}/activity", activity, lambda old, new: new)
    return read_state(spark, f"{table_dir}/activity", activity.schema).drop("part")


def daily_activity(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Transactions and active accounts per day and type, after adding the raw transactions."""
    return add_delivery(read_table(spark, tables_dir, "raw_transactions"), table_dir or scratch_dir(spark, "activity"))


DAILY_ACTIVITY_SQL = "WITH " + STAGING_CTES + """
SELECT CAST(created_at AS DATE) AS activity_date, txn_type,
       count(*) FILTER (WHERE status = 'completed') AS completed_txn,
       count(*) FILTER (WHERE status = 'failed') AS failed_txn,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS completed_value,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'failed'), 0) AS DECIMAL(38,2)) AS failed_value,
       count(DISTINCT account_id) AS active_accounts
FROM stg_transactions GROUP BY 1, 2"""
