"""The nine reporting marts, the dashboard filter and verification counts.

Each mart takes the folded wide view of :func:`vaultline.operators.staging.account_activity`
(one row per customer-account pair and transaction type) and returns exactly what
grouping the full wide view would, including its repetition of transactions per
balance version and its type defaults for missing matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import MONEY, TOTAL

TOP_K = 10


def _n(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _v(expr: F.Column) -> F.Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(TOTAL)


def _typed(col: str, word: str) -> F.Column:
    """Completed value of rows of one transaction type, 0 for others."""
    return F.when(F.col("txn_type") == word, F.col(col)).otherwise(F.lit(0))


def _defaulted(activity: DataFrame) -> DataFrame:
    return activity.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.coalesce("account_id", F.lit(0).cast("bigint")).alias("account_id"),
        F.coalesce("account_type", F.lit("")).alias("account_type"),
        F.coalesce("account_balance", F.lit(0).cast(MONEY)).alias("account_balance"),
        F.coalesce("account_currency", F.lit("")).alias("account_currency"),
        F.coalesce("txn_type", F.lit("")).alias("txn_type"),
        F.coalesce("rows", F.lit(1).cast("bigint")).alias("rows"),
        F.coalesce("completed_n", F.lit(0).cast("bigint")).alias("completed_n"),
        F.coalesce("failed_n", F.lit(0).cast("bigint")).alias("failed_n"),
        F.coalesce("completed_value", F.lit(0).cast(TOTAL)).alias("completed_value"),
        F.coalesce("failed_value", F.lit(0).cast(TOTAL)).alias("failed_value"),
    )


def total_customers(activity: DataFrame) -> DataFrame:
    """One row: ``total_customer``, distinct customers of the wide view."""
    return activity.agg(F.count_distinct("customer_id").cast("bigint").alias("total_customer"))


def total_accounts(activity: DataFrame) -> DataFrame:
    """One row: distinct account ids of the wide view, the default 0 included."""
    return _defaulted(activity).agg(
        F.count_distinct("account_id").cast("bigint").alias("total_accounts")
    )


def total_acct_balance(activity: DataFrame) -> DataFrame:
    """Balance summed once per completed transaction row, per type and currency."""
    d = _defaulted(activity)
    return d.groupBy("account_type", "account_currency").agg(
        _v(F.col("account_balance") * F.col("completed_n")).alias("total_balance_usd")
    )


def total_txn_value(activity: DataFrame) -> DataFrame:
    """Per transaction type: completed and failed row counts and values."""
    d = _defaulted(activity)
    return d.groupBy("txn_type").agg(
        _n("completed_n").alias("completed_txn_count"),
        _n("failed_n").alias("failed_txn_count"),
        _v(F.col("completed_value")).alias("completed_txn_value"),
        _v(F.col("failed_value")).alias("failed_txn_value"),
    )


def txn_status(activity: DataFrame) -> DataFrame:
    """Per transaction type: completed and failed row counts."""
    d = _defaulted(activity).filter(F.col("txn_type").isNotNull())
    return d.groupBy("txn_type").agg(
        _n("completed_n").alias("completed_txn"),
        _n("failed_n").alias("failed_txn"),
    )


def customer_summary(activity: DataFrame) -> DataFrame:
    """Per customer, account type and balance version: rows and completed totals."""
    d = _defaulted(activity)
    return d.groupBy(
        "customer_id", "first_name", "last_name", "email", "account_type", "account_balance"
    ).agg(
        _n("rows").alias("num_of_account"),
        _v(_typed("completed_value", "withdrawal")).alias("total_withdrawal"),
        _v(_typed("completed_value", "transfer")).alias("total_transfer"),
        _v(_typed("completed_value", "deposit")).alias("total_deposit"),
        _v(F.col("completed_value")).alias("total_txn_value"),
    ).select(
        "customer_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        "email",
        "account_type",
        "account_balance",
        "num_of_account",
        "total_withdrawal",
        "total_transfer",
        "total_deposit",
        "total_txn_value",
    )


def filter_summary(
    summary: DataFrame, account_type: str | list[str] | None = None,
    customer_name: str | list[str] | None = None,
) -> DataFrame:
    """Dashboard filter: rows whose account type and customer name equal the
    given value (or one of the given values); an absent filter keeps everything."""
    out = summary
    for column, wanted in (("account_type", account_type), ("customer_name", customer_name)):
        if wanted is None:
            continue
        values = [wanted] if isinstance(wanted, str) else list(wanted)
        out = out.filter(F.col(column).isin(values))
    return out


def _largest(activity: DataFrame, word: str, total_name: str, k: int) -> DataFrame:
    d = _defaulted(activity)
    grouped = d.groupBy("first_name", "last_name", "email", "account_type").agg(
        _v(_typed("completed_value", word)).alias(total_name)
    ).select(
        F.concat("first_name", F.lit(" "), "last_name").alias("account_name"),
        "email",
        "account_type",
        total_name,
    )
    return grouped.orderBy(
        F.col(total_name).desc(), F.col("email"), F.col("account_type"), F.col("account_name")
    ).limit(k)


def largest_deposit(activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` name, email and account type groups by completed deposits."""
    return _largest(activity, "deposit", "total_deposits", k)


def largest_withdrawal(activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` name, email and account type groups by completed withdrawals."""
    return _largest(activity, "withdrawal", "total_withdrawal", k)


def largest_transfer(activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` name, email and account type groups by completed outgoing transfers."""
    return _largest(activity, "transfer", "total_transfers", k)


def wide_row_count(activity: DataFrame) -> DataFrame:
    """Number of rows of the wide view, computed from the folded form."""
    return _defaulted(activity).agg(_n("rows").alias("row_count"))


def approx_distinct_counts(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and accounts of the wide view.

    ``rsd`` is the relative standard deviation of the sketch; at 0.01 an error of
    5% is five standard deviations away.
    """
    d = _defaulted(activity)
    return d.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("est_accounts"),
    )


MART_NAMES = (
    "total_customers",
    "total_accounts",
    "total_acct_balance",
    "total_txn_value",
    "txn_status",
    "customer_summary",
    "largest_deposit",
    "largest_withdrawal",
    "largest_transfer",
)


def all_marts(activity: DataFrame) -> dict[str, DataFrame]:
    """The nine marts over one folded wide view."""
    return {
        "total_customers": total_customers(activity),
        "total_accounts": total_accounts(activity),
        "total_acct_balance": total_acct_balance(activity),
        "total_txn_value": total_txn_value(activity),
        "txn_status": txn_status(activity),
        "customer_summary": customer_summary(activity),
        "largest_deposit": largest_deposit(activity),
        "largest_withdrawal": largest_withdrawal(activity),
        "largest_transfer": largest_transfer(activity),
    }
