"""Staging models, the wide customer-account-transaction view and its aggregate form.

Staging cleans each raw table and removes repeated rows; every distinct balance
version of an account stays its own row. The wide view joins customers, account
versions and transactions, so a transaction repeats once per version of its
account (and per version of its customer).

Scale notes
-----------
* A customer LEFT JOIN accounts cannot be split by adaptive skew handling on its
  right side, and one account (the clearing desk) carries a large share of all
  balance versions. The join is therefore written as an inner join, which AQE may
  split on either side, plus an anti join for customers without accounts.
* The wide view grows with versions x transactions per account. The marts never
  build it: :func:`account_activity` aggregates transactions per account and
  type first (partial aggregation before the shuffle) and joins the small result
  to the customer-account pairs. Every mart is an exact function of that table.
* Versions of one busy account compress so well that adaptive skew handling
  overlooks them, yet a task must hold them all to join them. In
  :func:`account_activity` they stay where they are, and their few customers and
  statistics come to them by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import MONEY, sum_if
from vaultline.functions.text import clean_word, simple_lower, trim_spaces

#: An account is busy with more than one part in so many of all account rows. There are fewer busy accounts than this.
BUSY_PARTS = 1000

WIDE_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "account_id",
    "account_customer_id",
    "account_type",
    "account_balance",
    "account_currency",
    "transaction_id",
    "transaction_account_id",
    "txn_type",
    "amount",
    "related_account_id",
    "status",
)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Cleaned customers: trimmed names, trimmed lower-case email, times in seconds."""
    return raw_customers.select(
        F.col("id").cast("bigint").alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        simple_lower(trim_spaces("email")).alias("email"),
        F.date_trunc("second", "created_at").alias("created_at"),
    ).distinct()


def stg_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Cleaned account versions: lower-case type, trimmed currency, times in seconds."""
    return raw_accounts.select(
        F.col("id").cast("bigint").alias("account_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        clean_word("account_type").alias("account_type"),
        F.col("balance").cast(MONEY).alias("balance"),
        trim_spaces("currency").alias("currency"),
        F.date_trunc("second", "created_at").alias("created_at"),
    ).distinct()


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Cleaned transactions: lower-case type and status, optional counterparty kept."""
    return raw_transactions.select(
        F.col("id").cast("bigint").alias("transaction_id"),
        F.col("account_id").cast("bigint").alias("account_id"),
        clean_word("txn_type").alias("txn_type"),
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("related_account_id").cast("bigint").alias("related_account_id"),
        clean_word("status").alias("status"),
        F.date_trunc("second", "created_at").alias("created_at"),
    ).distinct()


def join_inputs(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged inputs of the wide view without ``created_at``, de-duplicated again."""
    c = stg_customers(raw_customers).drop("created_at").distinct()
    a = stg_accounts(raw_accounts).drop("created_at").distinct()
    t = stg_transactions(raw_transactions).drop("created_at").distinct()
    return c, a, t


def customer_account_pairs(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer row with each of its account rows; customers without any get one
    row with NULL account columns. Accounts without a customer are dropped."""
    return _with_accounts(customers, accounts).unionByName(_without_accounts(customers, accounts))


def _with_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    acc = accounts.select(
        F.col("account_id"),
        F.col("customer_id").alias("account_customer_id"),
        F.col("account_type"),
        F.col("balance").alias("account_balance"),
        F.col("currency").alias("account_currency"),
    )
    return customers.join(
        acc, customers["customer_id"] == acc["account_customer_id"], "inner"
    )


def _without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    return customers.join(
        accounts.select("customer_id").distinct(), "customer_id", "left_anti"
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit(None).cast("bigint").alias("account_customer_id"),
        F.lit(None).cast("string").alias("account_type"),
        F.lit(None).cast(MONEY).alias("account_balance"),
        F.lit(None).cast("string").alias("account_currency"),
    )


def _wide(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    pairs = customer_account_pairs(customers, accounts)
    txn = transactions.select(
        "transaction_id",
        F.col("account_id").alias("transaction_account_id"),
        "txn_type",
        "amount",
        "related_account_id",
        "status",
    )
    return pairs.join(txn, pairs["account_id"] == txn["transaction_account_id"], "left")


def int_layer_nulls(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """The wide view with standard outer-join NULLs for missing matches."""
    c, a, t = join_inputs(raw_customers, raw_accounts, raw_transactions)
    return _wide(c, a, t).select(*WIDE_COLUMNS)


def int_layer(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """The fifteen-column wide view; missing matches take type defaults (0, 0.00, '')."""
    return with_type_defaults(int_layer_nulls(raw_customers, raw_accounts, raw_transactions))


def int_layer_by_account(
    raw_customers: DataFrame, raw_accounts: DataFrame, bucketed: DataFrame, busy: DataFrame, busy_accounts: DataFrame
) -> DataFrame:
    """:func:`int_layer` over transactions that are stored by account.

    ``bucketed`` transactions stay where they are; only their accounts move. Those of the few
    ``busy_accounts`` are in ``busy`` and join by a shuffle, which may split them.
    """
    apart = F.broadcast(busy_accounts.select(F.col("account_id").alias("id")))
    # Customers without accounts have no account_customer_id. They must come from all accounts, not from a part.
    with_account = F.col("account_customer_id").isNotNull()
    most = int_layer_nulls(raw_customers, raw_accounts.join(apart, "id", "left_anti"), bucketed).where(with_account)
    few = int_layer_nulls(raw_customers, raw_accounts.join(apart, "id", "left_semi"), busy).where(with_account)
    lonely = int_layer_nulls(raw_customers, raw_accounts, busy.limit(0)).where(~with_account)
    return with_type_defaults(most.unionByName(few).unionByName(lonely))


def with_type_defaults(wide: DataFrame) -> DataFrame:
    zero_id = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(MONEY)
    empty = F.lit("")
    defaults = {
        "account_id": zero_id,
        "account_customer_id": zero_id,
        "account_type": empty,
        "account_balance": zero_money,
        "account_currency": empty,
        "transaction_id": zero_id,
        "transaction_account_id": zero_id,
        "txn_type": empty,
        "amount": zero_money,
        "status": empty,
    }
    return wide.select(
        *[
            F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
            for c in WIDE_COLUMNS
        ]
    )


def transaction_stats(transactions: DataFrame) -> DataFrame:
    """Per account and transaction type: rows, and completed / failed counts and sums."""
    completed = F.col("status") == "completed"
    failed = F.col("status") == "failed"
    return transactions.groupBy("account_id", "txn_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(completed).alias("completed_n"),
        F.count_if(failed).alias("failed_n"),
        sum_if("amount", completed).alias("completed_value"),
        sum_if("amount", failed).alias("failed_value"),
    )


def busy_accounts(raw_accounts: DataFrame) -> DataFrame:
    """The few accounts that hold a large share of all account rows, as ``account_id, customer_id``."""
    ids = [F.col(source).cast("bigint").alias(name) for source, name in (("id", "account_id"), ("customer_id", "customer_id"))]
    total = raw_accounts.agg(F.count(F.lit(1)).alias("total"))
    named = raw_accounts.where("id is not null and customer_id is not null")
    counts = named.groupBy(*ids).count().crossJoin(F.broadcast(total))
    return counts.where(F.col("count") * BUSY_PARTS > F.col("total")).select("account_id", "customer_id")


def account_activity(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """The wide view folded per (customer row, account row, transaction type).

    One row per customer-account pair and transaction type of that account; a pair
    whose account has no transactions, or a customer without accounts, gives one
    row with NULL ``txn_type`` and NULL statistics. Summing ``rows`` (NULL counts 1)
    gives the wide view's row counts, and the other statistics its conditional
    sums, without repeating transactions per balance version.
    """
    c, a, t = join_inputs(raw_customers, raw_accounts, raw_transactions)
    stats = transaction_stats(t)
    busy = F.broadcast(busy_accounts(raw_accounts))
    both = ["account_id", "customer_id"]
    # A given number of partitions is not merged. Merged by their compressed size, these rows would fill a task's memory.
    parts = int(raw_accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = _with_accounts(c, a.join(busy, both, "left_anti")).repartition(parts, "account_id")
    few = _with_accounts(
        F.broadcast(c.join(busy, "customer_id", "left_semi")),
        a.join(busy, both, "left_semi").repartition(parts, "account_id", "balance"),
    )
    few_stats = F.broadcast(stats.join(busy, "account_id", "left_semi"))
    matched = _with_stats(most, stats).unionByName(_with_stats(few, few_stats))
    return matched.unionByName(_without_accounts(c, a), allowMissingColumns=True)


def _with_stats(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    stats = stats.withColumnRenamed("account_id", "stats_account_id")
    return pairs.join(
        stats, pairs["account_id"] == stats["stats_account_id"], "left"
    ).drop("stats_account_id")
