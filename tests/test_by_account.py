"""Transactions stored by account: the same wide view, without moving them."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck, spark_rows
from vaultline.operators import staging
from vaultline.plans import publish, reporting
from vaultline.sources import by_account
from vaultline.sources.tables import raw_tables


def joined_sides(plan: str) -> list[str]:
    """The lines of a physical plan below each bucketed scan's join, from the join down to the scan."""
    lines, found = plan.splitlines(), []
    for n, line in enumerate(lines):
        if "Bucketed: true" in line:
            depth, path = len(line) - len(line.lstrip(" :+-")), []
            for above in reversed(lines[:n]):
                indent = len(above) - len(above.lstrip(" :+-"))
                if indent < depth:
                    depth = indent
                    path.append(above)
                    if "Join" in above:
                        break
            found.append("\n".join(path))
    return found


def test_same_view_as_from_the_raw_tables(spark, tables_dir):
    assert_same(publish.int_layer_by_account(spark, tables_dir), duck(tables_dir), reporting.INT_LAYER_SQL)


def test_bucketed_transactions_are_not_shuffled(spark, small_dir, workdir):
    customers, accounts, transactions = raw_tables(spark, small_dir)
    stored = by_account.store(accounts, transactions, f"{workdir}/stored")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = staging.int_layer_by_account(customers, accounts, *stored)
        sides = joined_sides(view._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sides and all("SortMergeJoin" in s and "Exchange" not in s for s in sides)


def test_busy_accounts_are_kept_apart(spark, workdir):
    customers = spark.createDataFrame(
        [(i, f"n{i}", "x", f"{i}@x", None) for i in (1, 2, 3)], "id long, first_name string, last_name string, email string, created_at timestamp"
    )
    # Account 10 has most versions, 20 most transactions; customer 2 has only busy accounts and customer 3 none.
    versions = [(10, 1, b) for b in range(30)] + [(20, 2, 5), (11, 1, 7), (12, 1, 8), (13, 9, 8)]
    accounts = spark.createDataFrame(versions, "id long, customer_id long, balance int").selectExpr(
        "id", "customer_id", "'SAVINGS' account_type", "cast(balance as decimal(18,2)) balance", "'USD' currency", "timestamp'2026-03-01' created_at"
    )
    senders = [20] * 40 + [10, 11, 11, 99, None, None]
    transactions = spark.createDataFrame(list(enumerate(senders)), "id long, account_id long").selectExpr(
        "id", "account_id", "'DEPOSIT' txn_type", "cast(1 as decimal(18,2)) amount", "cast(null as long) related_account_id",
        "'COMPLETED' status", "timestamp'2026-03-01' created_at",
    )
    by_account.store(accounts, transactions, f"{workdir}/stored", buckets=4)
    stored = by_account.read(spark.newSession(), f"{workdir}/stored")
    assert {r.account_id for r in stored.busy_accounts.collect()} == {10, 20}
    assert sorted(r.account_id for r in stored.bucketed.collect()) == [11, 11, 99]
    assert stored.busy.count() == 43
    stored = by_account.read(spark, f"{workdir}/stored")
    got = spark_rows(staging.int_layer_by_account(customers, accounts, *stored))
    assert got == spark_rows(staging.int_layer(customers, accounts, transactions))
    assert sum(got.values()) == 30 + 40 + 2 + 1 + 1


def test_a_stopped_run_is_not_read(spark, small_dir, workdir):
    _, accounts, transactions = raw_tables(spark, small_dir)
    for part in (accounts.selectExpr("id as account_id").limit(0), transactions.limit(0)):
        part.write.parquet(f"{workdir}/busy_{'accounts' if len(part.columns) == 1 else 'transactions'}")
    with pytest.raises(FileNotFoundError):
        by_account.read(spark, workdir)
