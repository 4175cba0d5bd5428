"""Account statements, and recorded balances checked version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.money import TOTAL
from vaultline.operators.latest import opening_balances
from vaultline.operators.ledger import (
    DEFAULT_BUCKET_WIDTH, POSTING_ORDER, in_posting_order, ledger_postings, running_totals,
)
from vaultline.operators.staging import stg_transactions


def _moves(raw_accounts: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Postings that change a balance, on accounts with a known ``opening`` balance."""
    postings = ledger_postings(stg_transactions(raw_transactions), carry=("created_at",))
    return postings.where("delta != 0").join(opening_balances(raw_accounts), "account_id", "inner")


def account_statements(raw_accounts: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """One row per account and month with postings: opening and closing balance, money in and out.

    Postings are summed per month before balances are carried forward, so only one short row
    per account and month is ever sorted.
    """
    delta = F.col("delta")
    months = _moves(raw_accounts, raw_transactions).groupBy(
        "account_id", F.trunc("created_at", "month").alias("month")
    ).agg(
        F.first("opening").alias("opening"),
        F.sum(F.greatest(delta, F.lit(0))).cast(TOTAL).alias("money_in"),
        F.sum(F.greatest(-delta, F.lit(0))).cast(TOTAL).alias("money_out"),
        F.count(F.lit(1)).alias("postings"),
    )
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("money_in") - F.col("money_out")
    closed = months.withColumn("closing_balance", (F.col("opening") + F.sum(change).over(so_far)).cast(TOTAL))
    return closed.select(
        "account_id", "month", (F.col("closing_balance") - change).cast(TOTAL).alias("opening_balance"),
        "money_in", "money_out", "closing_balance", "postings",
    )


def reconcile_versions(
    raw_accounts: DataFrame, raw_transactions: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Each recorded balance of an account beside the balance its postings imply.

    The n-th posting should have written version n; version 0 is the opening balance. Versions
    without a posting and postings without a version stay, with nulls. ``first_divergence``
    marks the lowest version of an account that does not match.
    """
    one = F.lit(1).cast("bigint")
    written = raw_accounts.select(
        F.col("id").cast("bigint").alias("account_id"), F.col("balance").alias("recorded_balance"),
        "src_partition", "src_offset",
        F.struct("src_partition", F.floor(F.col("src_offset") / bucket_width).alias("part")).alias("bucket"),
    ).distinct()
    versions = running_totals(written, ("src_partition", "src_offset"), number=one).select(
        "account_id", (F.col("number") - 1).alias("version"), "recorded_balance"
    )
    moves = in_posting_order(_moves(raw_accounts, raw_transactions), bucket_width)
    posted = running_totals(moves, POSTING_ORDER, version=one, moved=F.col("delta")).select(
        "account_id", "version", "transaction_id", (F.col("opening") + F.col("moved")).cast(TOTAL).alias("implied")
    )
    expected = F.when(F.col("version") == 0, F.col("recorded_balance")).otherwise(F.col("implied")).cast(TOTAL)
    compared = versions.join(posted, ["account_id", "version"], "full").select(
        "account_id", "version", "transaction_id", "recorded_balance", expected.alias("expected_balance")
    ).withColumn("matches", F.coalesce(F.col("recorded_balance") == F.col("expected_balance"), F.lit(False)))
    first = compared.where("not matches").groupBy("account_id").agg(F.min("version").alias("first"))
    return compared.join(first, "account_id", "left").select(
        *compared.columns, F.coalesce(F.col("version") == F.col("first"), F.lit(False)).alias("first_divergence")
    )
