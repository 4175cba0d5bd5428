"""Purges, the account of changes, daily balances and flows, against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_same, duck, spark_rows
from vaultline.operators import balances, cdc
from vaultline.plans import changes, reporting

RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
ACCOUNT = {"customer_id": 1, "account_type": "SAVINGS", "balance": 5, "currency": "USD", "created_at": "2026-03-04T00:00:00Z"}
CUSTOMER = {"first_name": "A", "last_name": "B", "email": "c", "created_at": "2026-03-04T00:00:00Z"}
TRANSFER = {"txn_type": "TRANSFER", "amount": 5, "status": "COMPLETED", "created_at": "2026-03-04T00:00:00Z"}


def feed(spark, *rows):
    """Made-up change records: (table, id, operation, further columns or raw text[, hour]), in this order."""
    made = []
    for i, (table, id_, op, columns, *hour) in enumerate(rows):
        at = dt.datetime(2026, 3, 4) + dt.timedelta(hours=hour[0] if hour else i)
        body = {"op": op, "source": {"lsn": i, "ts_ms": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)},
                "before": {"id": id_}, "after": columns and {"id": id_, **columns}} if not isinstance(columns, str) else columns
        value = columns if isinstance(columns, str) else json.dumps(body)
        made.append((f"bankcdc.public.{table}", 0, i, at, b"{}", bytearray(value.encode())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.createDataFrame(made, RECORD)


def test_daily_balances_match_a_plain_replay(spark, tables_dir):
    keyed = cdc.keyed_changes(changes.records(spark, tables_dir), "accounts")
    by_account, days = defaultdict(list), set()
    for r in keyed.filter("changed_at is not null").collect():
        by_account[r.key].append(((r.lsn is not None, r.lsn or 0, r.partition, r.offset), r))
        days.add(r.changed_at.date())
    want = defaultdict(lambda: [0, Decimal(0)])
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(n)
        for history in by_account.values():
            known = [c for c in history if c[1].changed_at.date() <= day]
            last = max(known, key=lambda c: c[0])[1] if known else None
            if last and not last.deleted:
                total = want[day, last.account_type.strip(" ").lower(), last.currency.strip(" ")]
                total[0] += 1
                total[1] += last.balance or 0
    got = {(r.day, r.account_type, r.currency): [r.accounts, r.total_balance] for r in balances.daily_balance_totals(keyed).collect()}
    assert got == dict(want) and got


def test_quiet_days_repeat_and_deletes_end_balances(spark):
    fed = feed(spark, ("accounts", 1, "c", ACCOUNT, 0), ("accounts", 2, "c", ACCOUNT | {"account_type": None, "balance": None}, 1),
               ("accounts", 1, "d", None, 49), ("accounts", 9, "d", None, 97))
    got = balances.daily_balance_totals(cdc.keyed_changes(fed, "accounts")).collect()
    assert sorted((r.day.day, r.account_type or "", r.accounts, r.total_balance) for r in got) == [
        (4, "", 1, 0), (4, "savings", 1, 5), (5, "", 1, 0), (5, "savings", 1, 5), (6, "", 1, 0), (7, "", 1, 0), (8, "", 1, 0)
    ]


def test_transfer_flows(spark, tables_dir):
    assert_same(reporting.transfer_flows(spark, tables_dir), duck(tables_dir), reporting.TRANSFER_FLOWS_SQL)


def test_repaired_amounts_are_rounded(spark):
    cases = {"2.665": "2.66", "2.675": "2.68", "1e3": "1000.00", "AQI=": "2.58", "?": None, None: None, "1" + "0" * 16: None}
    fed = feed(spark, *(("transactions", i, "c", {"amount": a}) for i, a in enumerate(cases)), ("transactions", 90, "c", {"amount": 2.665}))
    got = {r.id: r.amount for r in cdc.repair_amounts(fed).collect()}
    assert got == {i: v and Decimal(v) for i, v in enumerate(cases.values())} | {90: Decimal("2.66")}
    assert spark_rows(cdc.repair_amounts(fed).select("offset"))


def test_a_topic_stored_in_one_piece_is_parsed_on_all_cores(spark):
    records = spark.range(0, 400, 1, 1).selectExpr(
        "if(id < 200, 'x.accounts', 'x.customers') AS topic", "0 AS partition", "id AS offset", "encode('{}', 'UTF-8') AS value"
    )
    dealt = cdc.dealt(records, "accounts")
    assert dealt.columns == records.columns and dealt.count() == 200
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 100
