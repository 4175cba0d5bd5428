"""Newest row versions and the true totals built on them.

The raw tables keep every version of a row. The newest version of an id is the
row with the greatest ``(src_partition, src_offset)``; replayed copies are
identical, so ties do not matter. It is found with ``max`` over a struct whose
first fields are the position, which Spark aggregates partially before the
shuffle: an account with a very large number of versions costs no more than its
share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import MONEY, sum_if, total
from vaultline.functions.text import clean_word, simple_lower, trim_spaces
from vaultline.operators.staging import stg_transactions


def _pick(raw: DataFrame, columns: list[str], newest: bool) -> DataFrame:
    """One row per id: the version at the greatest (or smallest) position."""
    agg = F.max if newest else F.min
    key = F.struct("src_partition", "src_offset", *columns)
    return raw.groupBy("id").agg(agg(key).alias("v")).select(
        "id", *[F.col(f"v.{c}").alias(c) for c in columns]
    )


def newest_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    return _pick(raw, columns, newest=True)


def oldest_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    return _pick(raw, columns, newest=False)


ACCOUNT_COLUMNS = ["customer_id", "account_type", "balance", "currency", "created_at"]
CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "created_at"]


def latest_account_versions(raw_accounts: DataFrame) -> DataFrame:
    """The newest version of every account, with staged values."""
    return newest_rows(raw_accounts, ACCOUNT_COLUMNS).select(
        F.col("id").cast("bigint").alias("account_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        clean_word("account_type").alias("account_type"),
        F.col("balance").cast(MONEY).alias("balance"),
        trim_spaces("currency").alias("currency"),
        F.date_trunc("second", "created_at").alias("created_at"),
    )


def latest_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """The newest version of every customer, with staged values."""
    return newest_rows(raw_customers, CUSTOMER_COLUMNS).select(
        F.col("id").cast("bigint").alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        simple_lower(trim_spaces("email")).alias("email"),
        F.date_trunc("second", "created_at").alias("created_at"),
    )


def opening_balances(raw_accounts: DataFrame) -> DataFrame:
    """Per account id, the balance of its earliest version (``account_id, opening``)."""
    return oldest_rows(raw_accounts, ["balance"]).select(
        F.col("id").cast("bigint").alias("account_id"),
        F.col("balance").cast(MONEY).alias("opening"),
    )


def balance_by_type_latest(raw_accounts: DataFrame) -> DataFrame:
    """Newest balances summed once per account, per account type and currency."""
    return latest_account_versions(raw_accounts).groupBy("account_type", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        total("balance").alias("total_balance"),
    )


def txn_value_once(raw_transactions: DataFrame) -> DataFrame:
    """Per transaction type: each distinct staged transaction counted once."""
    completed = F.col("status") == "completed"
    failed = F.col("status") == "failed"
    return stg_transactions(raw_transactions).groupBy("txn_type").agg(
        F.count_if(completed).cast("bigint").alias("completed_txn_count"),
        F.count_if(failed).cast("bigint").alias("failed_txn_count"),
        sum_if("amount", completed).alias("completed_txn_value"),
        sum_if("amount", failed).alias("failed_txn_value"),
    )


def customer_summary_latest(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Per newest account with an existing customer: newest balance and the
    completed withdrawals, transfers and deposits it sent, each transaction once."""
    customers = latest_customer_versions(raw_customers).select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name")
    )
    accounts = latest_account_versions(raw_accounts).select(
        "account_id", "customer_id", "account_type", "balance"
    )
    done = F.col("status") == "completed"
    sent = stg_transactions(raw_transactions).groupBy("account_id").agg(
        sum_if("amount", done & (F.col("txn_type") == "withdrawal")).alias("total_withdrawal"),
        sum_if("amount", done & (F.col("txn_type") == "transfer")).alias("total_transfer"),
        sum_if("amount", done & (F.col("txn_type") == "deposit")).alias("total_deposit"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        accounts.join(customers, "customer_id", "inner")
        .join(sent, "account_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "account_id",
            "account_type",
            "balance",
            F.coalesce("total_withdrawal", zero).alias("total_withdrawal"),
            F.coalesce("total_transfer", zero).alias("total_transfer"),
            F.coalesce("total_deposit", zero).alias("total_deposit"),
        )
    )
