"""Daily activity of transactions per type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import sum_if


def daily_activity(staged_transactions: DataFrame) -> DataFrame:
    """Completed and failed transactions and the active accounts of each UTC day and type.

    Expects distinct staged rows. Other statuses count only towards the active accounts.
    """
    completed, failed = (F.col("status") == status for status in ("completed", "failed"))
    return staged_transactions.groupBy(F.to_date("created_at").alias("activity_date"), "txn_type").agg(
        F.count_if(completed).alias("completed_txn"), F.count_if(failed).alias("failed_txn"),
        sum_if("amount", completed).alias("completed_value"), sum_if("amount", failed).alias("failed_value"),
        F.countDistinct("account_id").alias("active_accounts"),
    )
