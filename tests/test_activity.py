"""The daily activity table and the part-wise state below it."""

from __future__ import annotations

import os

from tests.compare import assert_same, duck
from vaultline.plans import activity
from vaultline.sources.state import current_parts, read_state, update_state
from vaultline.sources.tables import read_table


def test_deliveries_in_any_split_equal_a_rebuild(spark, tables_dir, workdir):
    raw = read_table(spark, tables_dir, "raw_transactions")
    activity.add_delivery(raw.where("id % 3 != 0"), workdir)
    found = activity.add_delivery(raw.where("id % 3 != 1"), workdir)  # a third comes for the second time
    assert_same(found, duck(tables_dir), activity.DAILY_ACTIVITY_SQL)


def test_days_without_new_rows_stay_untouched(spark, tables_dir, workdir):
    raw = read_table(spark, tables_dir, "raw_transactions")
    activity.add_delivery(raw, workdir)
    activity.add_delivery(raw.where("to_date(created_at) = '2026-03-10'"), workdir)
    versions = current_parts(spark, f"{workdir}/activity")
    assert versions.pop("2026-03-10") == 2 and set(versions.values()) == {1}


def test_an_unfinished_update_counts_for_nothing(spark, workdir):
    rows = spark.createDataFrame([(1, 0), (2, 1)], "id int, part int")
    assert update_state(workdir, rows, lambda old, new: old.union(new)) == {"0", "1"}
    os.makedirs(f"{workdir}/v=2/part=0")  # what an update leaves that stopped half-way
    update_state(workdir, rows.where("part = 1"), lambda old, new: old.union(new))
    assert current_parts(spark, workdir) == {"0": 1, "1": 3}
    assert sorted(r.id for r in read_state(spark, workdir, rows.schema).collect()) == [1, 2, 2]


def test_no_changes_make_no_version(spark, workdir):
    none = spark.createDataFrame([], "id int, part int")
    assert update_state(workdir, none, lambda old, new: new) == set()
    assert read_state(spark, workdir, none.schema).count() == 0
