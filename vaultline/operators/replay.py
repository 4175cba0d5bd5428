"""Replay of funds approvals across all accounts, one transaction at a time.

Transactions are approved in ascending id: a deposit completes and credits the
sender; a withdrawal or transfer completes when the sender's current balance
covers it and debits it; a completed transfer credits its counterparty. Because
transfers feed later decisions of other accounts, the rule is sequential across
the whole bank. It is computed without putting the bank into one task:

* Given an assumed status for every transfer (hence every credit), each account
  can be replayed on its own: its own transactions and the credits it receives,
  in id order. Accounts are hash-partitioned, sorted within partitions, and
  scanned by ``mapInPandas`` batch by batch, carrying the running balance.
* The replay yields new transfer statuses, which change some credits. Only the
  accounts that receive these are replayed again, each from its first changed
  credit on; what came before is a sum. Each decision depends only on earlier ids,
  so the first wrong status moves strictly later with every round, and the rounds
  end with the sequential outcome. The recorded statuses are the first guess, so
  few rounds are needed in practice. Each round is checkpointed to cut lineage.

Accounts that never send need no replay, so the credits they receive (the
clearing desk receives a large share of all transfers) are never shipped.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import TOTAL
from vaultline.operators.latest import opening_balances
from vaultline.operators.staging import stg_transactions
from vaultline.session import cut_lineage

log = logging.getLogger(__name__)

KNOWN_TYPES = ("deposit", "withdrawal", "transfer")
#: Order of an account's events; the columns after ``kind`` only settle ties.
EVENT_ORDER = ["account_id", "transaction_id", "kind", "txn_type", "amount", "related_account_id", "row"]
DECISIONS = "row long, account_id long, believed boolean, completed boolean, balance decimal(38,2)"


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential scan of one partition in ``EVENT_ORDER``.

    Kind 0 is the account's own transaction, kind 1 a credit it receives from
    another account; a completed transfer to itself leaves the balance as it is.
    The running balance is carried across batches of the same account.
    """
    current, balance = None, None
    for pdf in batches:
        decided = []
        for row, account, kind, txn_type, amount, to_itself, believed, opening in zip(
            pdf["row"], pdf["account_id"], pdf["kind"], pdf["txn_type"],
            pdf["amount"], pdf["to_itself"], pdf["believed"], pdf["opening"],
        ):
            if account != current:
                current, balance = account, opening
            if kind == 1:
                balance += amount
                continue
            completed = txn_type == "deposit" or balance >= amount
            if completed and not to_itself:
                balance += amount if txn_type == "deposit" else -amount
            decided.append((row, account, believed, completed, balance))
        if decided:
            yield pd.DataFrame(decided, columns=["row", "account_id", "believed", "completed", "balance"])


def _events(transactions: DataFrame) -> DataFrame:
    """The own transactions of every sender (kind 0) and the transfers it may receive (kind 1).

    Both carry the recorded status as ``believed`` and the account's opening balance.
    """
    to_itself = (F.col("txn_type") == "transfer") & F.col("related_account_id").eqNullSafe(F.col("account_id"))
    own = transactions.select(
        "row", "account_id", "transaction_id", F.lit(0).alias("kind"), "txn_type", "amount", "related_account_id",
        to_itself.alias("to_itself"), F.coalesce(F.col("status") == "completed", F.lit(False)).alias("believed"), "opening",
    )
    senders = own.select("account_id", "opening").distinct()
    received = own.filter((F.col("txn_type") == "transfer") & ~F.col("to_itself")).drop("account_id", "opening").withColumns(
        {"account_id": F.col("related_account_id"), "kind": F.lit(1)}
    )
    return own.unionByName(received.join(senders, "account_id"))


def _newest(rounds: list[DataFrame]) -> DataFrame:
    """The last decision on every transaction that the rounds decided."""
    if len(rounds) == 1:
        return rounds[0].select("row", "completed", "balance")
    numbered = reduce(DataFrame.unionByName, (r.withColumn("round", F.lit(n)) for n, r in enumerate(rounds)))
    last = numbered.groupBy("row").agg(F.max_by(F.struct("completed", "balance"), "round").alias("last"))
    return last.select("row", "last.*")


def _reopened(events: DataFrame, first_changes: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """Events of the accounts in ``first_changes(account_id, since)`` from that transaction on.

    Earlier decisions still hold, so their sum moves the opening balance.
    """
    touched = events.join(first_changes, "account_id")
    wanted = touched.select("row").distinct()
    known = _newest([r.join(wanted, "row", "left_semi") for r in rounds]).select("row", F.col("completed").alias("believed"))
    touched = cut_lineage(touched.drop("believed").join(known, "row"))
    gains = (F.col("kind") == 1) | (F.col("txn_type") == "deposit")
    effect = F.when(gains, F.col("amount")).when(~F.col("to_itself"), -F.col("amount")).otherwise(0)
    before = touched.filter("transaction_id < since AND believed").groupBy("account_id").agg(F.sum(effect).alias("moved"))
    later = touched.filter("transaction_id >= since").join(before, "account_id", "left")
    return later.withColumn("opening", (F.col("opening") + F.coalesce("moved", F.lit(0))).cast(TOTAL)).select(events.columns)


def replay_rounds(transactions: DataFrame) -> list[DataFrame]:
    """Decisions ``(row, account_id, believed, completed, balance)`` of each round; later rounds correct earlier ones.

    ``transactions`` are stored staged transactions with a unique ``row`` and their sender's ``opening`` balance.
    """
    events = cut_lineage(_events(transactions))
    open_events, rounds = events, []
    while True:
        rounds.append(cut_lineage(
            open_events.filter("kind = 0 OR believed").repartition("account_id").sortWithinPartitions(*EVENT_ORDER)
            .drop("transaction_id", "related_account_id").mapInPandas(_replay_partition, DECISIONS)
        ))
        changed = rounds[-1].filter("completed != believed").select("row")
        first_changes = cut_lineage(
            events.filter("kind = 1").join(changed, "row").groupBy("account_id").agg(F.min("transaction_id").alias("since"))
        )
        accounts = first_changes.count()
        log.info("funds replay round %d changes the credits of %d accounts", len(rounds), accounts)
        if not accounts:
            return rounds
        open_events = _reopened(events, first_changes, rounds)


def replay_funds_approval(
    raw_accounts: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Derived status and sender balance after every distinct staged transaction."""
    staged = stg_transactions(raw_transactions).join(opening_balances(raw_accounts), "account_id", "left")
    # Stored, so that the numbers of the rows stay the same.
    rows = cut_lineage(staged.withColumn("row", F.monotonically_increasing_id()))
    replayable = F.col("opening").isNotNull() & F.coalesce(F.col("txn_type").isin(*KNOWN_TYPES), F.lit(False))
    decided = _newest(replay_rounds(rows.filter(replayable)))
    status = F.when(F.col("completed"), "completed").otherwise("failed")
    replayed = rows.join(decided, "row").select(
        "transaction_id", status.alias("derived_status"), F.col("balance").alias("sender_balance_after")
    )
    skipped = rows.filter(~replayable).select(
        "transaction_id",
        F.lit(None).cast("string").alias("derived_status"),
        F.lit(None).cast(TOTAL).alias("sender_balance_after"),
    )
    return replayed.unionByName(skipped)
