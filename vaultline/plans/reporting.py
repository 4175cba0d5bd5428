"""Reporting jobs over the raw tables: staging views, the wide view and the marts.

Every job takes the session and the folder holding the raw tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables named ``raw_customers``, ``raw_accounts`` and ``raw_transactions`` (DuckDB
dialect); the test suite checks each job against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import flows, marts, staging
from vaultline.sources.tables import raw_tables, read_table


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folded wide view (see :func:`staging.account_activity`)."""
    return staging.account_activity(*raw_tables(spark, tables_dir))


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_customers(raw_tables(spark, tables_dir)[0])


def stg_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_accounts(raw_tables(spark, tables_dir)[1])


def stg_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_transactions(raw_tables(spark, tables_dir)[2])


def int_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.int_layer(*raw_tables(spark, tables_dir))


def int_layer_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.int_layer_nulls(*raw_tables(spark, tables_dir))


def total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers. The wide view holds every customer, so one column of one table tells."""
    customers = read_table(spark, tables_dir, "raw_customers")
    return marts.total_customers(customers.select(F.col("id").cast("bigint").alias("customer_id")))


def total_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts of the wide view, which do not depend on transactions; these are not read."""
    customers, accounts, transactions = raw_tables(spark, tables_dir)
    return marts.total_accounts(staging.account_activity(customers, accounts, transactions.limit(0)))


def total_acct_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.total_acct_balance(activity(spark, tables_dir))


def total_txn_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.total_txn_value(activity(spark, tables_dir))


def txn_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.txn_status(activity(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_summary(activity(spark, tables_dir))


def filter_summary(
    spark: SparkSession, tables_dir: str, account_type: str = "savings",
    customer_name: str | None = None,
) -> DataFrame:
    """The customer summary restricted to one account type (savings by default)."""
    return marts.filter_summary(
        customer_summary(spark, tables_dir), account_type=account_type,
        customer_name=customer_name,
    )


def largest_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.largest_deposit(activity(spark, tables_dir))


def largest_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.largest_withdrawal(activity(spark, tables_dir))


def largest_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.largest_transfer(activity(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_distinct_counts(activity(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row counts of the raw tables, the staging views and the wide view."""
    rc, ra, rt = raw_tables(spark, tables_dir)

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    parts = [
        count_of("raw_customers", rc),
        count_of("raw_accounts", ra),
        count_of("raw_transactions", rt),
        count_of("stg_customers", staging.stg_customers(rc)),
        count_of("stg_accounts", staging.stg_accounts(ra)),
        count_of("stg_transactions", staging.stg_transactions(rt)),
        marts.wide_row_count(staging.account_activity(rc, ra, rt)).select(
            F.lit("int_layer").alias("table_name"), "row_count"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same results as SQL statements (DuckDB). The staging and wide-view definitions are shared.
STAGING_CTES = """
stg_customers AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS customer_id, trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name, lower(trim(email, ' ')) AS email,
         date_trunc('second', created_at) AS created_at
  FROM raw_customers),
stg_accounts AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS account_id, CAST(customer_id AS BIGINT) AS customer_id,
         lower(trim(account_type, ' ')) AS account_type, CAST(balance AS DECIMAL(18,2)) AS balance,
         trim(currency, ' ') AS currency, date_trunc('second', created_at) AS created_at
  FROM raw_accounts),
stg_transactions AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS transaction_id, CAST(account_id AS BIGINT) AS account_id,
         lower(trim(txn_type, ' ')) AS txn_type, CAST(amount AS DECIMAL(18,2)) AS amount,
         CAST(related_account_id AS BIGINT) AS related_account_id,
         lower(trim(status, ' ')) AS status, date_trunc('second', created_at) AS created_at
  FROM raw_transactions),
c AS (SELECT DISTINCT customer_id, first_name, last_name, email FROM stg_customers),
a AS (SELECT DISTINCT account_id, customer_id, account_type, balance, currency FROM stg_accounts),
t AS (SELECT DISTINCT transaction_id, account_id, txn_type, amount, related_account_id, status
      FROM stg_transactions),
int_layer AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email,
         coalesce(a.account_id, 0) AS account_id,
         coalesce(a.customer_id, 0) AS account_customer_id,
         coalesce(a.account_type, '') AS account_type,
         coalesce(a.balance, CAST(0 AS DECIMAL(18,2))) AS account_balance,
         coalesce(a.currency, '') AS account_currency,
         coalesce(t.transaction_id, 0) AS transaction_id,
         coalesce(t.account_id, 0) AS transaction_account_id,
         coalesce(t.txn_type, '') AS txn_type,
         coalesce(t.amount, CAST(0 AS DECIMAL(18,2))) AS amount,
         t.related_account_id,
         coalesce(t.status, '') AS status
  FROM c LEFT JOIN a ON c.customer_id = a.customer_id
         LEFT JOIN t ON a.account_id = t.account_id)
"""


def _with(select: str) -> str:
    return "WITH " + STAGING_CTES + select


STG_CUSTOMERS_SQL = _with("SELECT * FROM stg_customers")
STG_ACCOUNTS_SQL = _with("SELECT * FROM stg_accounts")
STG_TRANSACTIONS_SQL = _with("SELECT * FROM stg_transactions")
INT_LAYER_SQL = _with("SELECT * FROM int_layer")
INT_LAYER_NULLS_SQL = _with(
    """SELECT c.customer_id, c.first_name, c.last_name, c.email, a.account_id,
       a.customer_id AS account_customer_id, a.account_type, a.balance AS account_balance,
       a.currency AS account_currency, t.transaction_id, t.account_id AS transaction_account_id,
       t.txn_type, t.amount, t.related_account_id, t.status
FROM c LEFT JOIN a ON c.customer_id = a.customer_id LEFT JOIN t ON a.account_id = t.account_id"""
)
TOTAL_CUSTOMERS_SQL = _with(
    "SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customer FROM int_layer"
)
TOTAL_ACCOUNTS_SQL = _with(
    "SELECT CAST(count(DISTINCT account_id) AS BIGINT) AS total_accounts FROM int_layer"
)
TOTAL_ACCT_BALANCE_SQL = _with(
    """SELECT account_type, account_currency,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN account_balance ELSE 0 END), 0)
            AS DECIMAL(38,2)) AS total_balance_usd
FROM int_layer GROUP BY account_type, account_currency"""
)
TOTAL_TXN_VALUE_SQL = _with(
    """SELECT txn_type,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_txn_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_txn_count,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN amount ELSE 0 END), 0) AS DECIMAL(38,2))
         AS completed_txn_value,
       CAST(coalesce(sum(CASE WHEN status = 'failed' THEN amount ELSE 0 END), 0) AS DECIMAL(38,2))
         AS failed_txn_value
FROM int_layer GROUP BY txn_type"""
)
TXN_STATUS_SQL = _with(
    """SELECT txn_type,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_txn,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_txn
FROM int_layer WHERE txn_type IS NOT NULL GROUP BY txn_type"""
)
_SUMMARY_SELECT = """SELECT customer_id, first_name || ' ' || last_name AS customer_name, email,
       account_type, account_balance, CAST(count(account_id) AS BIGINT) AS num_of_account,
       CAST(coalesce(sum(CASE WHEN txn_type = 'withdrawal' AND status = 'completed' THEN amount ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_withdrawal,
       CAST(coalesce(sum(CASE WHEN txn_type = 'transfer' AND status = 'completed' THEN amount ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_transfer,
       CAST(coalesce(sum(CASE WHEN txn_type = 'deposit' AND status = 'completed' THEN amount ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_deposit,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN amount ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_txn_value
FROM int_layer
GROUP BY customer_id, first_name, last_name, email, account_type, account_balance"""
CUSTOMER_SUMMARY_SQL = _with(_SUMMARY_SELECT)
FILTER_SUMMARY_SQL = _with(
    "SELECT * FROM (" + _SUMMARY_SELECT + ") s WHERE account_type = 'savings'"
)


def _largest_sql(word: str, total_name: str) -> str:
    return _with(
        f"""SELECT first_name || ' ' || last_name AS account_name, email, account_type,
       CAST(coalesce(sum(CASE WHEN txn_type = '{word}' AND status = 'completed' THEN amount ELSE 0 END), 0)
            AS DECIMAL(38,2)) AS {total_name}
FROM int_layer GROUP BY first_name, last_name, email, account_type
ORDER BY {total_name} DESC, email, account_type, account_name LIMIT 10"""
    )


LARGEST_DEPOSIT_SQL = _largest_sql("deposit", "total_deposits")
LARGEST_WITHDRAWAL_SQL = _largest_sql("withdrawal", "total_withdrawal")
LARGEST_TRANSFER_SQL = _largest_sql("transfer", "total_transfers")
TABLE_COUNTS_SQL = _with(
    """SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_accounts', count(*) FROM raw_accounts
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'stg_accounts', count(*) FROM stg_accounts
UNION ALL SELECT 'stg_transactions', count(*) FROM stg_transactions
UNION ALL SELECT 'int_layer', count(*) FROM int_layer"""
)


# Newest versions and true totals -------------------------------------------------

def latest_account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vaultline.operators import latest

    return latest.latest_account_versions(raw_tables(spark, tables_dir)[1])


def balance_by_type_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vaultline.operators import latest

    return latest.balance_by_type_latest(raw_tables(spark, tables_dir)[1])


def txn_value_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vaultline.operators import latest

    return latest.txn_value_once(raw_tables(spark, tables_dir)[2])


def customer_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vaultline.operators import latest

    return latest.customer_summary_latest(*raw_tables(spark, tables_dir))


def transfer_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed transfers between each pair of customers, and what flowed back."""
    _, accounts, transactions = raw_tables(spark, tables_dir)
    return flows.transfer_flows(accounts, transactions)


LATEST_CTES = """
latest_accounts AS (
  SELECT CAST(id AS BIGINT) AS account_id, CAST(customer_id AS BIGINT) AS customer_id,
         lower(trim(account_type, ' ')) AS account_type, CAST(balance AS DECIMAL(18,2)) AS balance,
         trim(currency, ' ') AS currency, date_trunc('second', created_at) AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_partition DESC, src_offset DESC) AS rn
        FROM raw_accounts) WHERE rn = 1),
latest_customers AS (
  SELECT CAST(id AS BIGINT) AS customer_id, trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_partition DESC, src_offset DESC) AS rn
        FROM raw_customers) WHERE rn = 1)
"""
LATEST_ACCOUNT_VERSIONS_SQL = "WITH " + LATEST_CTES + "SELECT * FROM latest_accounts"
BALANCE_BY_TYPE_LATEST_SQL = (
    "WITH " + LATEST_CTES
    + """SELECT account_type, currency, CAST(count(*) AS BIGINT) AS accounts,
       CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance
FROM latest_accounts GROUP BY account_type, currency"""
)
TXN_VALUE_ONCE_SQL = _with(
    """SELECT txn_type,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_txn_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_txn_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS completed_txn_value,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'failed'), 0) AS DECIMAL(38,2)) AS failed_txn_value
FROM stg_transactions GROUP BY txn_type"""
)
CUSTOMER_SUMMARY_LATEST_SQL = (
    "WITH " + STAGING_CTES + "," + LATEST_CTES
    + """, sent AS (
  SELECT account_id,
    sum(amount) FILTER (WHERE status = 'completed' AND txn_type = 'withdrawal') AS w,
    sum(amount) FILTER (WHERE status = 'completed' AND txn_type = 'transfer') AS tr,
    sum(amount) FILTER (WHERE status = 'completed' AND txn_type = 'deposit') AS d
  FROM stg_transactions GROUP BY account_id)
SELECT a.customer_id, c.first_name || ' ' || c.last_name AS customer_name, a.account_id,
       a.account_type, a.balance,
       CAST(coalesce(s.w, 0) AS DECIMAL(38,2)) AS total_withdrawal,
       CAST(coalesce(s.tr, 0) AS DECIMAL(38,2)) AS total_transfer,
       CAST(coalesce(s.d, 0) AS DECIMAL(38,2)) AS total_deposit
FROM latest_accounts a JOIN latest_customers c ON a.customer_id = c.customer_id
LEFT JOIN sent s ON a.account_id = s.account_id"""
)
TRANSFER_FLOWS_SQL = "WITH " + STAGING_CTES + "," + LATEST_CTES + """, moved AS (
  SELECT s.customer_id AS from_customer_id, r.customer_id AS to_customer_id, count(*) AS transfers, sum(t.amount) AS amount
  FROM stg_transactions t LEFT JOIN latest_accounts s ON t.account_id = s.account_id
       LEFT JOIN latest_accounts r ON t.related_account_id = r.account_id
  WHERE t.txn_type = 'transfer' AND t.status = 'completed' AND t.related_account_id IS NOT NULL GROUP BY 1, 2)
SELECT f.from_customer_id, f.to_customer_id, f.transfers, CAST(f.amount AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(b.amount, 0) AS DECIMAL(38,2)) AS amount_back
FROM moved f LEFT JOIN moved b ON f.from_customer_id IS NOT DISTINCT FROM b.to_customer_id
     AND f.to_customer_id IS NOT DISTINCT FROM b.from_customer_id"""
