"""Hand-written inputs with their expected values, for jobs that plain SQL cannot state."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.functions import conform, envelopes
from vaultline.functions.times import iso_instant
from vaultline.operators import cdc, landed, ledger
from vaultline.plans import changes
from vaultline.session import use_utc
from vaultline.sources import fs, state

PREFIX = "bankcdc.public."
RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
NOW = dt.datetime(2026, 3, 4)


def records(spark, values: list[tuple[str, str | bytes]]):
    """Made-up change records, one for each (table, value), at offsets 0, 1, ..."""
    use_utc(spark)
    rows = [
        (PREFIX + table, 0, i, NOW, b"{}", bytearray(v if isinstance(v, bytes) else v.encode())) for i, (table, v) in enumerate(values)
    ]
    return spark.createDataFrame(rows, RECORD)


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('\n\t {"a":1} \r\n', True), ('{"a":1,"a":2}', True), ('{"a":1}garbage', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":', False), ("[1]", False), ("1", False), ("", False),
])
def test_only_one_complete_object_is_valid(spark, text, valid):
    assert cdc.parse_envelopes(records(spark, [("accounts", text)])).first().valid is valid


def test_base64_decimals_of_any_length(spark):
    use_utc(spark)

    def encoded(n: int, size: int) -> str:
        return base64.b64encode(n.to_bytes(size, "big", signed=True)).decode()

    cases = [
        (encoded(12345, 2), 2, "123.45"), (encoded(12345, 9), 2, "123.45"), (encoded(-12345, 20), 2, "-123.45"), (encoded(-1, 1), 2, "-0.01"),
        (encoded(10**19, 9), 4, "1000000000000000.00"), (encoded(0, 12), 2, "0.00"), (encoded(10**30, 16), 2, None), ("?", 2, None), ("", 2, None),
    ]
    frame = spark.createDataFrame([(i, t, s) for i, (t, s, _) in enumerate(cases)], "i int, t string, s int")
    got = frame.select("i", envelopes.decode_base64_decimal(F.col("t"), F.col("s")).alias("v")).orderBy("i").collect()
    assert [r.v for r in got] == [None if v is None else Decimal(v) for _, _, v in cases]


def test_numbers_are_read_to_their_last_digit(spark):
    money = {"0.0050000000000000000001": "0.01", "0.005": "0.00", "2.665": "2.66", "2.675": "2.68", "-0.0150000000000000000009": "-0.02", "7": "7.00"}
    ids = {"6.9999999999999999999": 6, "7.0": 7, "-0.0000000000000000000001": None, "9007199254740993": 9007199254740993, "abc": None}
    frame = spark.createDataFrame([(t,) for t in [*money, *ids]], "t string")
    got = {r.t: r for r in frame.select("t", conform.conform_money(F.col("t")).alias("m"), conform.conform_id(F.col("t")).alias("i")).collect()}
    assert {t: got[t].m.value for t in money} == {t: Decimal(v) for t, v in money.items()}
    assert {t: got[t].i.value for t in ids} == ids


def test_only_date_times_are_instants(spark):
    use_utc(spark)
    times = {
        "2026-03-04T10:15:30.5+02:00": "2026-03-04 08:15:30.5", "2026-03-04 10:15:30": "2026-03-04 10:15:30", "20260304T101530Z": "2026-03-04 10:15:30",
        "20260304T101530+0200": "2026-03-04 08:15:30", "10:15:30": None, "2026": None, "2026-03": None, "2026-03-04": None, "n/a": None, "2026-13-04T10:15:30": None,
    }
    frame = spark.createDataFrame([(t,) for t in times], "t string")
    got = {r.t: r.v for r in frame.select("t", F.date_format(iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss.S").alias("v")).collect()}
    assert got == {t: v and (v if "." in v else v + ".0") for t, v in times.items()}


def test_routing_copies_and_bad_values(spark):
    rows = records(spark, [("accounts", '{"op":"c","after":{"id":1}}'), ("accounts", "{"), ("other", "{}"), ("customers", b"\xff{}")])
    rows = rows.union(rows.where("offset = 0"))
    assert {tuple(r) for r in cdc.route_counts(rows).collect()} == {("accounts", 3, 2), ("customers", 1, 1)}
    assert {(r.offset, r.copies) for r in cdc.dedupe_change_records(rows).collect()} == {(0, 2), (1, 1), (2, 1), (3, 1)}
    assert {(r.offset, r.length) for r in cdc.bad_changes(rows).collect()} == {(1, 1), (3, 3)}


def test_deleted_accounts_remove_and_block_transactions(spark):
    def txn(i: int, account: int, other: int | None) -> tuple[str, str]:
        return "transactions", json.dumps({"op": "c", "after": {"id": i, "account_id": account, "related_account_id": other}})

    rows = records(spark, [("accounts", '{"op":"d","before":{"id":5},"after":null}'), txn(1, 5, None), txn(2, 6, 5), txn(3, 6, 7)])
    assert {tuple(r) for r in cdc.delete_impact(rows).collect()} == {(5, 1, "removed"), (5, 2, "blocks")}


def test_rows_that_differ_only_in_time_are_posted_each(spark):
    staged = spark.createDataFrame(
        [(1, 10, "deposit", Decimal("5.00"), None, "completed", NOW), (1, 10, "deposit", Decimal("5.00"), None, "completed", NOW + dt.timedelta(1))],
        "transaction_id long, account_id long, txn_type string, amount decimal(18,2), related_account_id long, status string, created_at timestamp",
    )
    assert [r.delta for r in ledger.ledger_postings(staged).collect()] == [Decimal("5.00")] * 2


def test_merge_goes_on_after_an_unfinished_one(spark, workdir):
    def change(lsn: int, name: str):
        after = {"id": 1, "first_name": name, "last_name": "b", "email": "c", "created_at": "2026-03-04T00:00:00Z"}
        return records(spark, [("customers", json.dumps({"op": "u", "source": {"lsn": lsn}, "after": after}))])

    changes.merge_table_changes(spark, change(1, "old"), "customers", workdir)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/v=2")  # stopped half-way
    assert [r.first_name for r in changes.merge_table_changes(spark, change(2, "new"), "customers", workdir).collect()] == ["new"]
    assert [r.first_name for r in changes.merge_table_changes(spark, change(1, "old"), "customers", workdir).collect()] == ["new"]


def test_rows_without_a_part_are_updated_too(spark, workdir):
    def deliver(*rows: tuple) -> list[tuple]:
        changes = spark.createDataFrame(rows, "part string, n long")
        touched = state.update_state(workdir, changes, lambda old, new: old.unionByName(new).groupBy("part").agg(F.sum("n").alias("n")))
        return sorted((r.part or "", r.n) for r in state.read_state(spark, workdir, changes.schema, touched).collect())

    assert deliver((None, 1), ("a", 2), ("b", 3)) == [("", 1), ("a", 2), ("b", 3)]
    assert deliver((None, 10), ("a", 20)) == [("", 11), ("a", 22)]


LISTING = "object_key string, etag string, size_bytes long, last_modified timestamp, num_rows long, columns array<string>"


def listed(spark, names: list[str], etag: str | None = "e", size: int = 9, columns: list[str] | None = None):
    cols = landed.REQUIRED_COLUMNS["customers"] if columns is None else columns
    return spark.createDataFrame([(f"customers/{n}.parquet", etag, size, NOW, 1, cols) for n in names], LISTING)


def contents(spark, names: list[str]):
    """Made-up landed rows, one a file; files named bad* have two unreadable values."""
    rows = [(f"customers/{n}.parquet", 0, "x" if n.startswith("bad") else "1", "a", "b", "c", "n/a" if n.startswith("bad") else "2026-03-04T00:00:00Z") for n in names]
    out = {"customers": spark.createDataFrame(rows, "object_key string, row_index int, id string, first_name string, last_name string, email string, created_at string")}
    for table in ("accounts", "transactions"):
        fields = ", ".join(f"{c} string" for c in landed.REQUIRED_COLUMNS[table])
        out[table] = spark.createDataFrame([], f"object_key string, row_index int, {fields}")
    return out
