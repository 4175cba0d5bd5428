"""A tiny hand-built bank with the wide view's quirks pinned down.

The rows are made up for the test: one customer with a replayed copy and untidy
text, one with two accounts, one without accounts; balances with several
versions; a failed and a completed withdrawal, a deposit and a transfer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from vaultline.operators import ledger, marts, staging
from vaultline.operators.latest import opening_balances

T0 = dt.datetime(2026, 1, 31, 10, 0, 0, 123456)


@pytest.fixture(scope="module")
def bank(spark):
    customers = spark.createDataFrame(
        [
            (1, " Ada ", "Stone", " ADA@Example.com ", T0, 0, 0),
            (1, " Ada ", "Stone", " ADA@Example.com ", T0, 0, 0),
            (2, "Bo", "Reed", "bo@example.com", T0, 0, 1),
            (3, "Cy", "Lane", "cy@example.com", T0, 0, 2),
        ],
        "id bigint, first_name string, last_name string, email string, created_at timestamp, "
        "src_partition int, src_offset bigint",
    )
    accounts = spark.createDataFrame(
        [
            (10, 1, "SAVINGS", D("100.00"), "USD", T0, 0, 0),
            (10, 1, "SAVINGS", D("150.00"), "USD", T0, 0, 1),
            (10, 1, "SAVINGS", D("120.00"), "USD", T0, 0, 2),
            (11, 1, "CHECKING", D("40.00"), "USD", T0, 0, 3),
            (20, 2, "CHECKING", D("10.00"), "USD", T0, 0, 4),
            (20, 2, "CHECKING", D("40.00"), "USD", T0, 0, 5),
            (20, 2, "CHECKING", D("15.00"), "USD", T0, 0, 6),
        ],
        "id bigint, customer_id bigint, account_type string, balance decimal(18,2), "
        "currency string, created_at timestamp, src_partition int, src_offset bigint",
    )
    transactions = spark.createDataFrame(
        [
            (100, 10, "DEPOSIT", D("50.00"), None, "COMPLETED", T0, 0, 0),
            (101, 20, "WITHDRAWAL", D("25.00"), None, "FAILED", T0, 0, 1),
            (102, 10, "TRANSFER", D("30.00"), 20, "COMPLETED", T0, 0, 2),
            (103, 20, "WITHDRAWAL", D("25.00"), None, "COMPLETED", T0, 0, 3),
        ],
        "id bigint, account_id bigint, txn_type string, amount decimal(18,2), "
        "related_account_id bigint, status string, created_at timestamp, src_partition int, "
        "src_offset bigint",
    )
    return customers, accounts, transactions


def test_wide_view_and_counts(bank):
    assert staging.int_layer(*bank).count() == 14
    act = staging.account_activity(*bank)
    assert marts.total_customers(act).first()[0] == 3
    assert marts.total_accounts(act).first()[0] == 4
    assert marts.wide_row_count(act).first()[0] == 14


def test_total_acct_balance(bank):
    act = staging.account_activity(*bank)
    got = {(r[0], r[1]): r[2] for r in marts.total_acct_balance(act).collect()}
    assert got == {("savings", "USD"): D("740.00"), ("checking", "USD"): D("65.00"),
                   ("", ""): D("0.00")}


def test_total_txn_value(bank):
    act = staging.account_activity(*bank)
    got = {r[0]: tuple(r[1:]) for r in marts.total_txn_value(act).collect()}
    assert got == {
        "": (0, 0, D("0.00"), D("0.00")),
        "deposit": (3, 0, D("150.00"), D("0.00")),
        "transfer": (3, 0, D("90.00"), D("0.00")),
        "withdrawal": (3, 3, D("75.00"), D("75.00")),
    }


def test_customer_summary(bank):
    act = staging.account_activity(*bank)
    got = sorted(
        (r.customer_id, r.customer_name, r.account_type, r.account_balance, r.num_of_account,
         r.total_withdrawal, r.total_transfer, r.total_deposit, r.total_txn_value)
        for r in marts.customer_summary(act).collect()
    )
    z = D("0.00")
    assert got == sorted([
        (1, "Ada Stone", "checking", D("40.00"), 1, z, z, z, z),
        (1, "Ada Stone", "savings", D("100.00"), 2, z, D("30.00"), D("50.00"), D("80.00")),
        (1, "Ada Stone", "savings", D("120.00"), 2, z, D("30.00"), D("50.00"), D("80.00")),
        (1, "Ada Stone", "savings", D("150.00"), 2, z, D("30.00"), D("50.00"), D("80.00")),
        (2, "Bo Reed", "checking", D("10.00"), 2, D("25.00"), z, z, D("25.00")),
        (2, "Bo Reed", "checking", D("15.00"), 2, D("25.00"), z, z, D("25.00")),
        (2, "Bo Reed", "checking", D("40.00"), 2, D("25.00"), z, z, D("25.00")),
        (3, "Cy Lane", "", z, 1, z, z, z, z),
    ])


def test_top_k_leaders(bank):
    act = staging.account_activity(*bank)
    for fn, leader in (
        (marts.largest_deposit, ("Ada Stone", "savings", D("150.00"))),
        (marts.largest_transfer, ("Ada Stone", "savings", D("90.00"))),
        (marts.largest_withdrawal, ("Bo Reed", "checking", D("75.00"))),
    ):
        rows = fn(act).collect()
        assert len(rows) == 4
        top = max(rows, key=lambda r: r[3])
        assert (top[0], top[2], top[3]) == leader
        assert sum(1 for r in rows if r[3] == 0) == 3


def test_running_balances(bank):
    _, accounts, transactions = bank
    bal = ledger.running_balances(
        opening_balances(accounts), ledger.ledger_postings(staging.stg_transactions(transactions))
    )
    got: dict = {}
    for r in sorted(bal.collect(), key=lambda r: (r.account_id, r.transaction_id, r.leg != "sender")):
        got.setdefault(r.account_id, []).append(r.balance_after)
    assert got == {10: [D("150.00"), D("120.00")], 20: [D("10.00"), D("40.00"), D("15.00")]}
