"""Jobs over landed files and changes, on small tables made up for the test."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from vaultline.plans import changes, files, publish
from vaultline.session import use_utc

ACCOUNT = ["id", "customer_id", "account_type", "balance", "currency", "created_at"]
TRANSACTION = ["id", "account_id", "txn_type", "amount", "related_account_id", "status", "created_at"]
A, B, C = "accounts/date=2026-03-01/a.parquet", "Accounts/date=2026-03-01/b.PARQUET", "customers/date=2026-03-01/c.parquet"
D, E = "transactions/date=2026-03-01/d.parquet", "transactions/date=2026-03-01/e.parquet"


@pytest.fixture()
def tables(spark, workdir) -> str:
    use_utc(spark)
    at = dt.datetime(2026, 3, 1)

    def store(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")

    store("landed_files", [
        (A, "e1", 90, at, 2, ACCOUNT), (B, "e2", 90, at, 1, [c for c in ACCOUNT if c != "currency"]), (C, None, 90, at, 1, ["id"]),
        (D, "e4", 0, at, None, None), (E, "e5", 90, at, 0, TRANSACTION), ("audit/f.parquet", "e6", 90, at, 1, ["id"]), ("accounts/g.csv", "e7", 9, at, None, None),
    ], "object_key string, etag string, size_bytes long, last_modified timestamp, num_rows long, columns array<string>")
    place = "object_key string, row_index int, "
    store("landed_accounts", [
        (A, 0, "1", "9", "SAVINGS", "2.665", "USD", "2026-03-01T00:00:00Z"), (A, 1, "2.0", "9", "SAVINGS", "-1", "USD", "2026-02-28T23:00:00"),
        (B, 0, "3", "9", "SAVINGS", None, None, "2026-03-01T00:00:00Z"),
    ], place + ", ".join(f"{c} string" for c in ACCOUNT))
    store("landed_customers", [(C, 0, "9", None, None, None, None)], place + "id string, first_name string, last_name string, email string, created_at string")
    store("landed_transactions", [], place + ", ".join(f"{c} string" for c in TRANSACTION))
    store("loaded_objects", [(A, "e0", at)], "object_key string, etag string, loaded_at timestamp")
    return workdir


def found(df, *columns: str) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


def test_files_are_checked(spark, tables):
    assert found(files.check_files(spark, tables), "object_key", "problem") == {(C, "missing_etag"), (D, "empty_object"), (E, "no_rows")}
    assert found(files.require_columns(spark, tables), "object_key", "missing", "ok") == {
        (A, (), True), (B, ("currency",), False), (C, ("created_at", "email", "first_name", "last_name"), False), (E, (), True)
    }
    assert found(files.unloaded_files(spark, tables), "object_key", "changed") == {(A, True), (B, False), (C, False), (D, False), (E, False)}


def test_changes_reach_the_marts(spark, workdir):
    """A deposit of 2.58, its amount in base64, and a failed one."""
    use_utc(spark)
    amount = {"field": "amount", "type": "bytes", "name": "org.apache.kafka.connect.data.Decimal", "parameters": {"scale": "2"}}
    schema, time = {"fields": [{"field": "after", "fields": [amount]}]}, "2026-03-01T00:00:00Z"
    images = [
        ("customers", {"id": 1, "first_name": "A", "last_name": "B", "email": "c", "created_at": time}),
        ("accounts", {"id": 2, "customer_id": 1, "account_type": "SAVINGS", "balance": 5, "currency": "USD", "created_at": time}),
        *(("transactions", {"id": i, "account_id": 2, "txn_type": "DEPOSIT", "amount": base64.b64encode(cents.to_bytes(2, "big")).decode(),
                            "related_account_id": None, "status": status, "created_at": time}) for i, cents, status in ((3, 258, "COMPLETED"), (4, 100, "FAILED"))),
    ]
    rows = [(f"bankcdc.public.{t}", 0, i, dt.datetime(2026, 3, 1), b"{}", bytearray(json.dumps({"schema": schema, "payload": {"op": "c", "after": image}}).encode()))
            for i, (t, image) in enumerate(images)]
    record = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    spark.createDataFrame(rows, record).write.parquet(f"{workdir}/change_records.parquet")
    assert {(r.offset, r.field, str(r.value)) for r in changes.decode_decimals(spark, workdir).collect()} == {(2, "amount", "2.58"), (3, "amount", "1.00")}
    (mart,) = publish.changes_to_marts(spark, workdir).collect()
    assert [str(v) for v in mart] == ["deposit", "1", "1", "2.58", "1.00"]
