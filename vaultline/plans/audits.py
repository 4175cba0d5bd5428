"""Data-quality and ledger audit jobs over the raw tables.

The ``*_SQL`` constants restate results in plain SQL (DuckDB dialect) over the raw
tables; the test suite checks each job against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import ledger, quality, staging, statements
from vaultline.plans.reporting import STAGING_CTES
from vaultline.sources.tables import raw_tables

NOT_NULL_TESTS = [
    ("stg_customers", "customer_id"),
    ("stg_accounts", "account_id"),
    ("stg_accounts", "customer_id"),
    ("stg_transactions", "transaction_id"),
    ("stg_transactions", "account_id"),
]
UNIQUE_TESTS = [
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_accounts", "account_id"),
    ("stg_accounts", "customer_id"),
    ("stg_transactions", "transaction_id"),
    ("stg_transactions", "account_id"),
]


def _models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    rc, ra, rt = raw_tables(spark, tables_dir)
    return {
        "stg_customers": staging.stg_customers(rc),
        "stg_accounts": staging.stg_accounts(ra),
        "stg_transactions": staging.stg_transactions(rt),
    }


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared not-null tests of the staging models, with NULL counts."""
    return quality.check_not_null(_models(spark, tables_dir), NOT_NULL_TESTS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared uniqueness tests plus unique email: repeated values."""
    return quality.check_unique(_models(spark, tables_dir), UNIQUE_TESTS)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    rc, ra, rt = raw_tables(spark, tables_dir)
    return quality.check_constraints(
        {"raw_customers": rc, "raw_accounts": ra, "raw_transactions": rt}
    )


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_rows(*raw_tables(spark, tables_dir))


def ledger_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_postings(staging.stg_transactions(raw_tables(spark, tables_dir)[2]))


def running_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, ra, rt = raw_tables(spark, tables_dir)
    return ledger.running_balances_from_raw(ra, rt)


def audit_funds_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, ra, rt = raw_tables(spark, tables_dir)
    return ledger.audit_funds_rule(ra, rt)


def reconcile_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, ra, rt = raw_tables(spark, tables_dir)
    return ledger.reconcile_balances(ra, rt)


def replay_funds_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses re-derived by replaying approvals across all accounts in id order."""
    from vaultline.operators.replay import replay_funds_approval as replay

    _, ra, rt = raw_tables(spark, tables_dir)
    return replay(ra, rt)


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement of every account, each opening with the previous one's closing balance."""
    _, ra, rt = raw_tables(spark, tables_dir)
    return statements.account_statements(ra, rt)


def reconcile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded balance of every account beside the one its postings imply."""
    _, ra, rt = raw_tables(spark, tables_dir)
    return statements.reconcile_versions(ra, rt)


def _with(select: str) -> str:
    return "WITH " + STAGING_CTES + select


CHECK_NOT_NULL_SQL = _with(
    """SELECT 'stg_customers' AS model, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM stg_customers
UNION ALL SELECT 'stg_accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM stg_accounts
UNION ALL SELECT 'stg_accounts', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_accounts
UNION ALL SELECT 'stg_transactions', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM stg_transactions
UNION ALL SELECT 'stg_transactions', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM stg_transactions"""
)


def _dup(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {model} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1"
    )


CHECK_UNIQUE_SQL = _with("\nUNION ALL ".join(_dup(m, c) for m, c in UNIQUE_TESTS))

ORPHAN_ROWS_SQL = """
SELECT DISTINCT 'accounts.customer_id' AS relationship, a.id AS child_id, a.customer_id AS missing_id
FROM raw_accounts a WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = a.customer_id)
UNION ALL
SELECT DISTINCT 'transactions.account_id', t.id, t.account_id
FROM raw_transactions t WHERE t.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.id = t.account_id)
UNION ALL
SELECT DISTINCT 'transactions.related_account_id', t.id, t.related_account_id
FROM raw_transactions t WHERE t.related_account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.id = t.related_account_id)
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'raw_customers' AS table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT count(*) FILTER (WHERE length(first_name) > 100) AS first_name_max_length,
         count(*) FILTER (WHERE length(last_name) > 100) AS last_name_max_length,
         count(*) FILTER (WHERE length(email) > 255) AS email_max_length,
         count(*) FILTER (WHERE id IS NULL) AS id_not_null,
         count(*) FILTER (WHERE first_name IS NULL) AS first_name_not_null,
         count(*) FILTER (WHERE last_name IS NULL) AS last_name_not_null,
         count(*) FILTER (WHERE email IS NULL) AS email_not_null,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at_not_null
  FROM raw_customers) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_accounts', rule, violations FROM (
  SELECT count(*) FILTER (WHERE length(account_type) > 50) AS account_type_max_length,
         count(*) FILTER (WHERE balance < 0) AS balance_non_negative,
         count(*) FILTER (WHERE id IS NULL) AS id_not_null,
         count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_not_null,
         count(*) FILTER (WHERE account_type IS NULL) AS account_type_not_null,
         count(*) FILTER (WHERE balance IS NULL) AS balance_not_null,
         count(*) FILTER (WHERE currency IS NULL) AS currency_not_null,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at_not_null
  FROM raw_accounts) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_transactions', rule, violations FROM (
  SELECT count(*) FILTER (WHERE length(txn_type) > 50) AS txn_type_max_length,
         count(*) FILTER (WHERE length(status) > 20) AS status_max_length,
         count(*) FILTER (WHERE amount <= 0) AS amount_positive,
         count(*) FILTER (WHERE id IS NULL) AS id_not_null,
         count(*) FILTER (WHERE account_id IS NULL) AS account_id_not_null,
         count(*) FILTER (WHERE txn_type IS NULL) AS txn_type_not_null,
         count(*) FILTER (WHERE amount IS NULL) AS amount_not_null,
         count(*) FILTER (WHERE status IS NULL) AS status_not_null,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at_not_null
  FROM raw_transactions) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
"""

_POSTINGS_CTE = """,
t1 AS (SELECT * FROM stg_transactions),
postings AS (
  SELECT transaction_id, 'sender' AS leg, account_id,
         CAST(CASE WHEN status = 'completed' AND txn_type = 'deposit' THEN amount
                   WHEN status = 'completed' AND txn_type IN ('withdrawal', 'transfer') THEN -amount
                   ELSE 0 END AS DECIMAL(18,2)) AS delta
  FROM t1
  UNION ALL
  SELECT transaction_id, 'counterparty', related_account_id, amount FROM t1
  WHERE status = 'completed' AND txn_type = 'transfer' AND related_account_id IS NOT NULL),
opening AS (
  SELECT CAST(id AS BIGINT) AS account_id, CAST(balance AS DECIMAL(18,2)) AS opening FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_partition, src_offset) AS rn
    FROM raw_accounts) WHERE rn = 1),
balances AS (
  SELECT p.account_id, p.transaction_id, p.leg, p.delta,
         CAST(o.opening + sum(p.delta) OVER (
             PARTITION BY p.account_id
             ORDER BY p.transaction_id, CASE WHEN p.leg = 'sender' THEN 0 ELSE 1 END, p.delta
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance_after
  FROM postings p JOIN opening o ON p.account_id = o.account_id)
"""
LEDGER_POSTINGS_SQL = _with(_POSTINGS_CTE + "SELECT * FROM postings")
RUNNING_BALANCES_SQL = _with(_POSTINGS_CTE + "SELECT * FROM balances")
RECONCILE_BALANCES_SQL = _with(
    _POSTINGS_CTE
    + """, recorded AS (
  SELECT CAST(id AS BIGINT) AS account_id, CAST(balance AS DECIMAL(18,2)) AS recorded_balance FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_partition DESC, src_offset DESC) AS rn
    FROM raw_accounts) WHERE rn = 1),
moved AS (SELECT account_id, sum(delta) AS moved FROM postings GROUP BY account_id)
SELECT o.account_id, CAST(o.opening + coalesce(m.moved, 0) AS DECIMAL(38,2)) AS computed_balance,
       r.recorded_balance, CAST(o.opening + coalesce(m.moved, 0) AS DECIMAL(38,2)) = r.recorded_balance AS matches
FROM opening o JOIN recorded r ON o.account_id = r.account_id
LEFT JOIN moved m ON o.account_id = m.account_id"""
)
AUDIT_FUNDS_RULE_SQL = _with(
    _POSTINGS_CTE
    + """, checked AS (
  SELECT t1.*, b.balance_after - b.delta AS prior_balance
  FROM t1 JOIN opening o ON t1.account_id = o.account_id
  LEFT JOIN balances b ON b.transaction_id = t1.transaction_id AND b.leg = 'sender'
                       AND b.account_id = t1.account_id),
expect AS (
  SELECT *, CASE WHEN txn_type = 'deposit' THEN 'completed'
                 WHEN txn_type IN ('withdrawal', 'transfer') THEN
                   CASE WHEN prior_balance >= amount THEN 'completed' ELSE 'failed' END END AS expected_status
  FROM checked)
SELECT transaction_id, account_id, 'status' AS problem, status AS recorded_status, expected_status,
       CAST(prior_balance AS DECIMAL(38,2)) AS prior_balance
FROM expect WHERE expected_status IS NOT NULL AND status IS DISTINCT FROM expected_status
UNION ALL
SELECT transaction_id, account_id, 'counterparty', status, NULL, NULL
FROM expect
WHERE (txn_type = 'transfer' AND (related_account_id IS NULL OR related_account_id = account_id))
   OR (txn_type <> 'transfer' AND related_account_id IS NOT NULL)"""
)
_MOVES_CTE = _POSTINGS_CTE.rstrip() + """,
moves AS (
  SELECT transaction_id, 0 AS leg, account_id, created_at,
         CASE WHEN txn_type = 'deposit' THEN amount ELSE -amount END AS delta
  FROM t1 WHERE status = 'completed' AND txn_type IN ('deposit', 'withdrawal', 'transfer') AND amount <> 0
  UNION ALL
  SELECT transaction_id, 1, related_account_id, created_at, amount
  FROM t1 WHERE status = 'completed' AND txn_type = 'transfer' AND related_account_id IS NOT NULL AND amount <> 0)
"""
ACCOUNT_STATEMENTS_SQL = _with(
    _MOVES_CTE
    + """, months AS (
  SELECT m.account_id, CAST(date_trunc('month', m.created_at) AS DATE) AS month, any_value(o.opening) AS opening,
         coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS money_in,
         coalesce(-sum(delta) FILTER (WHERE delta < 0), 0) AS money_out, count(*) AS postings
  FROM moves m JOIN opening o ON m.account_id = o.account_id GROUP BY 1, 2),
closed AS (
  SELECT *, opening + sum(money_in - money_out) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM months)
SELECT account_id, month, CAST(closing - money_in + money_out AS DECIMAL(38,2)) AS opening_balance,
       CAST(money_in AS DECIMAL(38,2)) AS money_in, CAST(money_out AS DECIMAL(38,2)) AS money_out,
       CAST(closing AS DECIMAL(38,2)) AS closing_balance, postings FROM closed"""
)
RECONCILE_VERSIONS_SQL = _with(
    _MOVES_CTE
    + """, versions AS (
  SELECT account_id, balance, row_number() OVER (PARTITION BY account_id ORDER BY src_partition, src_offset) - 1 AS version
  FROM (SELECT DISTINCT CAST(id AS BIGINT) AS account_id, balance, src_partition, src_offset FROM raw_accounts)),
posted AS (
  SELECT m.account_id, transaction_id, o.opening + sum(delta) OVER w AS expected, row_number() OVER w AS version
  FROM moves m JOIN opening o ON m.account_id = o.account_id
  WINDOW w AS (PARTITION BY m.account_id ORDER BY transaction_id, leg, delta ROWS UNBOUNDED PRECEDING)),
compared AS (
  SELECT account_id, version, transaction_id, v.balance AS recorded_balance,
         CASE WHEN version = 0 THEN v.balance ELSE p.expected END AS expected_balance
  FROM versions v FULL JOIN posted p USING (account_id, version)),
judged AS (SELECT *, coalesce(recorded_balance = expected_balance, false) AS matches FROM compared)
SELECT *, NOT matches AND version = min(version) FILTER (WHERE NOT matches) OVER (PARTITION BY account_id)
  AS first_divergence FROM judged"""
)
