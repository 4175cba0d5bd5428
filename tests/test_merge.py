"""Upserts of changes are idempotent and independent of batch boundaries."""

from __future__ import annotations

from tests.compare import spark_rows
from vaultline.operators import cdc, merge
from vaultline.plans import changes


def test_merge_any_split_same_state(spark, tables_dir):
    recs = changes.records(spark, tables_dir)
    for table in ("customers", "accounts"):
        latest = cdc.keyed_changes(recs, table)
        whole = merge.merge_changes(None, latest, table)
        first = latest.filter("offset % 2 = 0")
        second = latest.filter("offset % 2 = 1")
        split = merge.merge_changes(merge.merge_changes(None, second, table), first, table)
        again = merge.merge_changes(whole, latest, table)
        want = spark_rows(merge.present_rows(whole, table))
        assert spark_rows(merge.present_rows(split, table)) == want
        assert spark_rows(merge.present_rows(again, table)) == want


def test_merge_job_persists_and_reapplies(spark, tables_dir, workdir):
    state = f"{workdir}/accounts-state"
    once = spark_rows(changes.merge_account_changes(spark, tables_dir, state))
    twice = spark_rows(changes.merge_account_changes(spark, tables_dir, state))
    assert once == twice and once
