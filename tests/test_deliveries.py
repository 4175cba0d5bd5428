"""Delays of changes and late transactions, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from vaultline.operators import deliveries

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def record(offset: int, delay_ms: int | None, hour: int = 10, topic: str = "bank.public.accounts", wrap: bool = False):
    time = at(f"2026-03-01T{hour:02}:30:00.000900")
    source = {} if delay_ms is None else {"ts_ms": int(time.timestamp() * 1000) - delay_ms}
    envelope = {"op": "d", "before": {"id": 1}, "source": source}
    return topic, 0, offset, time, json.dumps({"payload": envelope} if wrap else envelope).encode()


def test_delivery_delays(spark):
    rows = [record(i, i * 10, wrap=i % 2 == 0) for i in range(1, 21)]
    rows += [rows[0], rows[19]]  # redelivered copies count once
    rows += [record(30, None), (*record(31, 5)[:4], b'{"source": {"ts_ms": 1}} cut')]  # no source time; no valid JSON
    rows += [record(1, -7, hour=11), record(1, 3, topic="bank.public.customers"), record(1, 3, topic="bank.public.other")]
    # The same place of a topic cannot hold two records, so the later hour gets its own offset.
    rows[-3] = (rows[-3][0], 0, 40, *rows[-3][3:])
    found = deliveries.delivery_delays(spark.createDataFrame(rows, RECORDS))
    assert found.columns == ["table_name", "hour", "records", "median_ms", "p95_ms", "max_ms"]
    got = {(r.table_name, r.hour.hour): tuple(r)[2:] for r in found.collect()}
    first = spark.createDataFrame([(at("2026-03-01T10:00:00"),)], "t timestamp").first().t.hour
    assert got == {
        ("accounts", first): (20, 100, 190, 200),
        ("accounts", first + 1): (1, -7, -7, -7),
        ("customers", first): (1, 3, 3, 3),
    }


def test_late_arrivals(spark):
    listing = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "1"), ("new", "1"), ("changed", "2")], "object_key string, etag string")
    manifest = spark.createDataFrame([
        ("a", "1", at("2026-03-01T10:00:00")), ("a", "1", at("2026-03-09T10:00:00")), ("b", "1", at("2026-03-02T10:00:00")),
        ("c", "1", at("2026-03-02T10:00:00")), ("changed", "1", at("2026-03-01T09:00:00")),
    ], "object_key string, etag string, loaded_at timestamp")

    def row(key: str, i: int, account: str, day: int, amount: str = "5.00"):
        return key, i, str(100 + i), account, "DEPOSIT", amount, None, "COMPLETED", f"2026-02-{day:02}T00:00:00Z"

    landed = spark.createDataFrame([
        row("a", 0, "7", 10), row("a", 1, "7", 5),  # a first load has no late rows
        row("a", 2, "8", 20, amount="none"),  # invalid, so it makes nothing late
        row("b", 0, "7", 9), row("b", 1, "7", 10), row("b", 2, "8", 3), row("b", 3, "7", 25),
        row("c", 0, "7", 8),  # loaded with b, so only a counts as earlier
        row("new", 0, "7", 1), row("changed", 0, "7", 28),  # not loaded
    ], "object_key string, row_index int, id string, account_id string, txn_type string, amount string, "
       "related_account_id string, status string, created_at string")
    loaded = deliveries.loads(listing, manifest)
    late = deliveries.late_arrivals(loaded, landed)
    expected = spark.createDataFrame([(at("2026-02-10T00:00:00"),)], "t timestamp").first().t
    assert {(r.object_key, r.row_index, r.transaction_id, r.newest_created_at) for r in late.collect()} == {
        ("b", 0, 100, expected), ("c", 0, 100, expected)
    }
    counts = {r.object_key: r.late_transactions for r in deliveries.late_per_load(loaded, late).collect()}
    assert counts == {"a": 0, "b": 1, "c": 1}
