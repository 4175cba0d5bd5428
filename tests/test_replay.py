"""The distributed funds replay against a one-at-a-time replay in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tests.compare import norm, spark_rows
from vaultline.operators import replay
from vaultline.plans import audits


def _sequential(tables_dir):
    ra = os.path.join(tables_dir, "raw_accounts.parquet")
    rt = os.path.join(tables_dir, "raw_transactions.parquet")
    opening = dict(duckdb.sql(
        f"SELECT id, arg_min(balance, (src_partition, src_offset)) FROM '{ra}' GROUP BY id"
    ).fetchall())
    rows = duckdb.sql(
        f"""SELECT DISTINCT id, account_id, lower(trim(txn_type, ' ')), amount, related_account_id
            FROM '{rt}' ORDER BY 1, 2, 3, 4, 5"""
    ).fetchall()
    balance = dict(opening)
    out = Counter()
    for tid, acct, kind, amount, related in rows:
        if acct not in opening or kind not in ("deposit", "withdrawal", "transfer"):
            out[(tid, None, None)] += 1
            continue
        if kind == "deposit":
            balance[acct] += amount
            status = "completed"
        elif balance[acct] >= amount:
            balance[acct] -= amount
            status = "completed"
            if kind == "transfer" and related is not None and related in opening:
                balance[related] += amount
        else:
            status = "failed"
        out[(tid, status, norm(Decimal(balance[acct])))] += 1
    return out


def test_replay_matches_sequential(spark, tables_dir):
    got = spark_rows(audits.replay_funds_approval(spark, tables_dir))
    assert got == _sequential(tables_dir)


def test_only_accounts_with_changed_credits_are_replayed_again(spark):
    # Made-up bank: every transfer is recorded with the wrong status, and each one decides the next.
    columns = "row long, transaction_id long, account_id long, txn_type string, amount decimal(18,2), related_account_id long, status string, opening decimal(18,2)"
    rows = [
        (0, 1, 1, "transfer", 50, 2, "failed", 60),
        (1, 2, 2, "deposit", 5, None, "completed", 0),
        (2, 3, 2, "transfer", 55, 3, "failed", 0),
        (3, 4, 3, "withdrawal", 55, None, "completed", 0),
        (4, 5, 3, "transfer", 1, 3, "completed", 0),
        (5, 6, 4, "withdrawal", 7, None, "completed", 7),
        (6, 7, 1, "transfer", 10, 9, "failed", 60),
        (7, 2, 3, "deposit", 1, None, None, 0),
    ]
    made = [tuple(Decimal(v) if i in (4, 7) else v for i, v in enumerate(r)) for r in rows]
    rounds = replay.replay_rounds(spark.createDataFrame(made, columns))
    decided = [{r.row: (r.completed, r.balance) for r in found.collect()} for found in rounds]
    assert [sorted(d) for d in decided] == [list(range(8)), [1, 2], [3, 4]]
    last = {k: (done, int(balance)) for d in decided for k, (done, balance) in d.items()}
    assert last == {
        0: (True, 10), 1: (True, 55), 2: (True, 0), 3: (True, 1), 4: (True, 1), 5: (True, 0), 6: (True, 0), 7: (True, 1),
    }


def test_rows_that_differ_only_in_their_status_are_each_replayed(spark):
    t = dt.datetime(2026, 1, 1)
    accounts = spark.createDataFrame(
        [(1, 1, "savings", Decimal(10), "USD", t, 0, 0)],
        "id long, customer_id long, account_type string, balance decimal(18,2), currency string, created_at timestamp, src_partition int, src_offset long",
    )
    transactions = spark.createDataFrame(
        [(1, 1, "transfer", Decimal(10), 1 + i, s, t) for i in (0, 1) for s in ("failed", "completed")] + [(2, 5, "deposit", Decimal(1), None, "completed", t)],
        "id long, account_id long, txn_type string, amount decimal(18,2), related_account_id long, status string, created_at timestamp",
    )
    got = spark_rows(replay.replay_funds_approval(accounts, transactions))
    assert got == Counter({
        (1, "completed", Decimal("10.00")): 2, (1, "completed", Decimal("0.00")): 1,
        (1, "failed", Decimal("0.00")): 1, (2, None, None): 1,
    })
