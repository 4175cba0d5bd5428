"""Ledger operators: postings, running balances, funds audits and reconciliation.

Posting rules: a completed deposit credits the sender's account, a completed
withdrawal debits it, and a completed transfer debits the sender and credits the
counterparty. Anything else posts a zero delta to the sender.

Running balances are a prefix sum per account in transaction-id order. One
account (the clearing desk) receives a large share of all transfers, so a plain
window partitioned by account would put that account in one task. The prefix sum
is therefore computed in two levels: postings are cut into buckets of
``bucket_width`` consecutive transaction ids; bucket totals are aggregated
(partially, before the shuffle) and prefix-summed per account; each bucket then
adds its offset to its own running sum. Both levels partition by
``(account_id, bucket)`` or by a table of bucket totals, never by account alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.money import MONEY, TOTAL
from vaultline.operators.latest import newest_rows, opening_balances
from vaultline.operators.staging import stg_transactions

DEFAULT_BUCKET_WIDTH = 1 << 16
POSTING_ORDER = ("transaction_id", "leg_order", "delta")


def ledger_postings(staged_transactions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per posting: ``transaction_id, leg, account_id, delta``, for every staged row.

    ``carry`` names columns of the transaction that each posting keeps.
    """
    t = staged_transactions
    done = F.col("status") == "completed"
    kind = F.col("txn_type")
    sender_delta = (
        F.when(done & (kind == "deposit"), F.col("amount"))
        .when(done & kind.isin("withdrawal", "transfer"), -F.col("amount"))
        .otherwise(F.lit(0))
        .cast(MONEY)
    )
    sender = F.struct(
        F.lit("sender").alias("leg"),
        F.col("account_id").alias("account_id"),
        sender_delta.alias("delta"),
    )
    counterparty = F.when(
        done & (kind == "transfer") & F.col("related_account_id").isNotNull(),
        F.struct(
            F.lit("counterparty").alias("leg"),
            F.col("related_account_id").alias("account_id"),
            F.col("amount").cast(MONEY).alias("delta"),
        ),
    )
    legs = F.filter(F.array(sender, counterparty), lambda x: x.isNotNull())
    kept = t.select("transaction_id", *(F.col(c).alias(f"txn_{c}") for c in carry), F.inline(legs))
    return kept.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        "leg",
        F.col("account_id").cast("bigint").alias("account_id"),
        "delta",
        *(F.col(f"txn_{c}").alias(c) for c in carry),
    )


def running_balances(
    opening: DataFrame, postings: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Balance after every posting of every account with an opening balance.

    ``opening`` has ``account_id, opening``; ``postings`` comes from
    :func:`ledger_postings`, whose carried columns are kept. A sender leg sorts before a
    counterparty leg of the same transaction.
    """
    carried = [c for c in postings.columns if c not in ("account_id", "transaction_id", "leg", "delta")]
    p = in_posting_order(postings, bucket_width).join(opening, "account_id", "inner")
    return running_totals(p, POSTING_ORDER, moved=F.col("delta")).select(
        "account_id", "transaction_id", "leg", "delta",
        (F.col("opening") + F.col("moved")).cast(TOTAL).alias("balance_after"), *carried,
    )


def in_posting_order(postings: DataFrame, bucket_width: int) -> DataFrame:
    """Adds the columns by which :func:`running_totals` puts postings in order."""
    return postings.withColumns({
        "leg_order": F.when(F.col("leg") == "sender", 0).otherwise(1),
        "bucket": F.floor(F.col("transaction_id") / F.lit(bucket_width)).cast("bigint"),
    })


def running_totals(rows: DataFrame, order: tuple[str, ...], **values: Column) -> DataFrame:
    """``rows`` with the running total of each of ``values`` per ``account_id``.

    Rows count in the order of their ``bucket``, and within it by ``order``. Only the totals
    of buckets are ever sorted per account, so a busy account is spread over its buckets.
    """
    totals = rows.groupBy("account_id", "bucket").agg(*(F.sum(v).alias(n) for n, v in values.items()))
    earlier = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "account_id", "bucket", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in values)
    )
    within = Window.partitionBy("account_id", "bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.join(before, ["account_id", "bucket"], "inner").select(
        *rows.columns, *((F.col(f"{n}_before") + F.sum(v).over(within)).alias(n) for n, v in values.items())
    )


def running_balances_from_raw(
    raw_accounts: DataFrame, raw_transactions: DataFrame,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    postings = ledger_postings(stg_transactions(raw_transactions))
    return running_balances(opening_balances(raw_accounts), postings, bucket_width)


def audit_funds_rule(
    raw_accounts: DataFrame, raw_transactions: DataFrame,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Transactions whose recorded status breaks the funds rule, or whose
    counterparty breaks the transfer rules; one row per transaction and problem."""
    recorded = ("txn_type", "amount", "related_account_id", "status")
    postings = ledger_postings(stg_transactions(raw_transactions), carry=recorded)
    balances = running_balances(opening_balances(raw_accounts), postings, bucket_width)
    kind, status = F.col("txn_type"), F.col("status")
    prior = (F.col("balance_after") - F.col("delta")).cast(TOTAL)
    sent = balances.filter(F.col("leg") == "sender").withColumn("prior_balance", prior)
    expected = F.when(kind == "deposit", F.lit("completed")).when(
        kind.isin("withdrawal", "transfer"),
        F.when(F.col("prior_balance") >= F.col("amount"), F.lit("completed")).otherwise(F.lit("failed")),
    )
    bad_counterparty = F.when(
        kind == "transfer",
        F.col("related_account_id").isNull() | (F.col("related_account_id") == F.col("account_id")),
    ).otherwise(F.col("related_account_id").isNotNull())

    def problem(name: str, found, expected_status, prior_balance):
        return F.when(found, F.struct(
            F.lit(name).alias("problem"), status.alias("recorded_status"),
            expected_status.cast("string").alias("expected_status"), prior_balance.cast(TOTAL).alias("prior_balance"),
        ))

    problems = F.array_compact(F.array(
        problem("status", expected.isNotNull() & ~status.eqNullSafe(expected), expected, F.col("prior_balance")),
        problem("counterparty", bad_counterparty, F.lit(None), F.lit(None)),
    ))
    return sent.select("transaction_id", "account_id", F.inline(problems))


def reconcile_balances(raw_accounts: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Per account: closing balance implied by opening plus postings, against the
    balance of its newest recorded version."""
    opening = opening_balances(raw_accounts)
    moved = ledger_postings(stg_transactions(raw_transactions)).groupBy("account_id").agg(
        F.sum("delta").cast(TOTAL).alias("moved")
    )
    recorded = newest_rows(raw_accounts, ["balance"]).select(
        F.col("id").cast("bigint").alias("account_id"),
        F.col("balance").cast(MONEY).alias("recorded_balance"),
    )
    computed = (F.col("opening") + F.coalesce("moved", F.lit(0))).cast(TOTAL)
    return (
        opening.join(moved, "account_id", "left")
        .join(recorded, "account_id", "inner")
        .select(
            "account_id",
            computed.alias("computed_balance"),
            "recorded_balance",
            (computed == F.col("recorded_balance")).alias("matches"),
        )
    )
