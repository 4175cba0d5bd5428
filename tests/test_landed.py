"""Conversion rules of landed values, file checks and incremental loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.functions import conform as V
from vaultline.operators import landed
from vaultline.plans import files


def _convert(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [(r.c.value, r.c.valid) for r in df.select(fn(F.col("s")).alias("c")).collect()]


def test_ids(spark):
    got = _convert(spark, V.conform_id, ["0", "7.0", "7.9", None, "NaN", "-1", "abc", "9223372036854775807"])
    assert got == [(0, True), (7, True), (7, True), (None, False), (None, False), (None, False),
                   (None, False), (9223372036854775807, True)]
    nullable = _convert(spark, lambda c: V.conform_id(c, nullable=True), [None, "NaN", "123.0", "-5"])
    assert nullable == [(None, True), (None, True), (123, True), (None, False)]


def test_money_rounds_half_even(spark):
    got = _convert(spark, V.conform_money, ["2.665", "2.675", "0.125", "1.005", None, "abc", "inf", "1e16", "-5.00"])
    assert got == [(Decimal("2.66"), True), (Decimal("2.68"), True), (Decimal("0.12"), True),
                   (Decimal("1.00"), True), (None, False), (None, False), (None, False),
                   (None, False), (Decimal("-5.00"), True)]
    positive = _convert(spark, lambda c: V.conform_money(c, positive=True), ["0.01", "0.005", "0"])
    assert [v for _, v in positive] == [True, False, False]


def test_timestamps(spark):
    got = _convert(spark, V.conform_timestamp, ["2026-01-31T10:00:00.999999+02:00", "2026-03-04 10:15:30", "n/a", None])
    assert got[0] == (dt.datetime(2026, 1, 31, 8, 0, 0, 999999), True)
    assert got[1] == (dt.datetime(2026, 3, 4, 10, 15, 30), True)
    assert got[2:] == [(None, False), (None, False)]


def test_strings_and_currency(spark):
    assert _convert(spark, V.conform_string, ["", None, " a "]) == [("", True), (None, False), (" a ", True)]
    got = _convert(spark, V.check_currency, ["usd", "US ", "US", " USD"])
    assert [v for _, v in got] == [True, True, False, False]


def test_discover_rules(spark):
    listing = spark.createDataFrame(
        [("Accounts/x.PARQUET",), ("other/x.parquet",), ("accounts/x.csv",), ("transactions/a/b.parquet",)],
        "object_key string",
    )
    got = {r.object_key: r.table_name for r in landed.discover_files(listing).collect()}
    assert got == {"Accounts/x.PARQUET": "accounts", "transactions/a/b.parquet": "transactions"}


def test_reason_names_first_failing_column(spark):
    rows = spark.createDataFrame(
        [("k", 0, "NaN", "x", "y", None, "n/a")],
        "object_key string, row_index int, id string, first_name string, last_name string, "
        "email string, created_at string",
    )
    r = landed.conform_rows(rows, "customers").first()
    assert not r.valid and r.reason.startswith("id:")
