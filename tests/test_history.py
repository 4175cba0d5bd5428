"""The history of accounts equals one that plain Python builds, however the changes arrive."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from tests.compare import spark_rows
from vaultline.operators import cdc
from vaultline.plans import changes


def expected(spark, records):
    """Each account's changes sorted in memory."""
    accounts, rows = defaultdict(dict), []
    for r in cdc.keyed_changes(records, "accounts").collect():
        accounts[r.key][r.lsn is not None, r.lsn or 0, r.partition, r.offset] = r
    for key, by_position in accounts.items():
        ordered, version = [by_position[k] for k in sorted(by_position)], 0
        for change, following in zip(ordered, [*ordered[1:], None]):
            if not change.deleted:
                version += 1
                end = following and following.changed_at
                rows.append((key, version, change.customer_id, change.account_type, change.balance, change.currency, change.changed_at, end, end is None))
    return spark_rows(spark.createDataFrame(rows, HISTORY)) if rows else {}


HISTORY = ("id long, version long, customer_id long, account_type string, balance decimal(18,2), currency string, "
           "valid_from timestamp, valid_to timestamp, is_current boolean")


def test_history_in_any_split(spark, tables_dir, workdir):
    records = changes.records(spark, tables_dir)
    changes.add_to_history(records.where("offset % 3 != 0"), workdir)
    found = changes.add_to_history(records.where("offset % 3 != 1"), workdir)  # a third comes for the second time
    assert spark_rows(found) == expected(spark, records)


def test_deletes_end_versions_and_late_changes_split_them(spark, workdir):
    def change(offset, lsn, second, op, balance=None):
        """A made-up change of account 7."""
        image = {"id": 7, "customer_id": 1, "account_type": "SAVINGS", "balance": balance, "currency": "USD"}
        body = {"op": op, "source": {"lsn": lsn, "ts_ms": second * 1000}, "before": {"id": 7}, "after": None if op == "d" else image}
        return "bankcdc.public.accounts", 0, offset, dt.datetime(2026, 3, 4), b"{}", bytearray(json.dumps(body).encode())

    def add(*rows):
        batch = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
        found = changes.add_to_history(batch, workdir).selectExpr(
            "version", "int(balance)", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "is_current")
        return sorted(tuple(r) for r in found.collect())

    assert add(change(0, 10, 1, "c", 5), change(3, 40, 9, "d")) == [(1, 5, 1, 9, False)]
    late = change(1, 20, 4, "u", 6)
    assert add(late, late) == [(1, 5, 1, 4, False), (2, 6, 4, 9, False)]
    assert add(change(4, 50, 12, "c", 8), change(5, None, 0, "r", 3)) == [
        (1, 3, 0, 1, False), (2, 5, 1, 4, False), (3, 6, 4, 9, False), (4, 8, 12, None, True)]
