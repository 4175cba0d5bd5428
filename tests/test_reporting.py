"""Staging views, the wide view and the nine marts against their SQL statements."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vaultline.operators import marts, staging
from vaultline.plans import reporting

CASES = [
    ("stg_customers", reporting.STG_CUSTOMERS_SQL),
    ("stg_accounts", reporting.STG_ACCOUNTS_SQL),
    ("stg_transactions", reporting.STG_TRANSACTIONS_SQL),
    ("int_layer", reporting.INT_LAYER_SQL),
    ("int_layer_nulls", reporting.INT_LAYER_NULLS_SQL),
    ("total_customers", reporting.TOTAL_CUSTOMERS_SQL),
    ("total_accounts", reporting.TOTAL_ACCOUNTS_SQL),
    ("total_acct_balance", reporting.TOTAL_ACCT_BALANCE_SQL),
    ("total_txn_value", reporting.TOTAL_TXN_VALUE_SQL),
    ("txn_status", reporting.TXN_STATUS_SQL),
    ("customer_summary", reporting.CUSTOMER_SUMMARY_SQL),
    ("filter_summary", reporting.FILTER_SUMMARY_SQL),
    ("largest_deposit", reporting.LARGEST_DEPOSIT_SQL),
    ("largest_withdrawal", reporting.LARGEST_WITHDRAWAL_SQL),
    ("largest_transfer", reporting.LARGEST_TRANSFER_SQL),
    ("table_counts", reporting.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql):
    df = getattr(reporting, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)


def test_approx_counts_within_five_percent(spark, tables_dir):
    est = reporting.approx_distinct_counts(spark, tables_dir).collect()[0]
    exact_c = reporting.total_customers(spark, tables_dir).collect()[0][0]
    exact_a = reporting.total_accounts(spark, tables_dir).collect()[0][0]
    assert abs(est.est_customers - exact_c) <= 0.05 * exact_c
    assert abs(est.est_accounts - exact_a) <= 0.05 * exact_a


def test_counts_read_only_the_tables_they_need(spark, small_dir):
    def tables(df):
        return {part for f in df.inputFiles() for part in f.split("/") if part.startswith("raw_")}

    assert tables(reporting.total_customers(spark, small_dir)) == {"raw_customers.parquet"}
    assert tables(reporting.total_accounts(spark, small_dir)) == {"raw_customers.parquet", "raw_accounts.parquet"}


def test_no_task_holds_all_versions_of_a_busy_account(spark):
    """Account 10 has most of the versions, 11 has transactions too, and customer 3 has no account."""
    customers = spark.range(1, 4).selectExpr(
        "id", "'Ann' first_name", "'Lee' last_name", "concat(id, '@x.test') email", "timestamp'2026-03-01' created_at"
    )
    versions = spark.range(3000).selectExpr("10L id", "1L customer_id", "id balance").union(
        spark.range(2000).selectExpr("id + 11 id", "2L customer_id", "5L balance")
    )
    accounts = versions.selectExpr(
        "id", "customer_id", "'SAVINGS' account_type", "cast(balance as decimal(18,2)) balance", "'USD' currency", "timestamp'2026-03-01' created_at"
    )
    transactions = spark.range(6).selectExpr(
        "id", "10 + id % 2 account_id", "'DEPOSIT' txn_type", "cast(2 as decimal(18,2)) amount", "cast(null as long) related_account_id",
        "'COMPLETED' status", "timestamp'2026-03-01' created_at",
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        activity = staging.account_activity(customers, accounts, transactions)
        rows = activity.withColumn("task", F.spark_partition_id()).collect()
        summary = marts.customer_summary(activity).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(rows) == 3000 + 2000 + 1
    tasks = Counter(r.task for r in rows if r.account_id == 10)
    assert max(tasks.values()) < 1000
    assert {(r.rows, r.completed_value) for r in rows if r.account_id == 10} == {(3, 6)}
    assert Counter((r.customer_id, r.num_of_account, r.total_deposit) for r in summary) == {(1, 3, 6): 3000, (2, 2002, 6): 1, (3, 1, 0): 1}
