"""Streams equal their batch counterparts, including after a stop and restart."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from vaultline.functions.text import clean_word
from vaultline.operators import cdc
from vaultline.plans import changes
from vaultline.sources.changes import RECORD_SCHEMA, write_ordered_log
from vaultline.streaming import jobs, offsets


def test_land_stream_equals_batch(spark, tables_dir):
    streamed = spark_rows(jobs.land_change_stream(spark, tables_dir))
    batch = spark_rows(changes.after_images(spark, tables_dir).select(
        "table_name", "partition", "offset", "op", "id"))
    assert streamed == batch


def test_resume_lands_each_image_once(spark, tables_dir):
    resumed = spark_rows(jobs.resume_landing_after_stop(spark, tables_dir))
    batch = spark_rows(changes.after_images(spark, tables_dir).select(
        "table_name", "partition", "offset", "op", "id"))
    assert resumed == batch


def test_read_changes_equals_batch(spark, tables_dir):
    streamed = spark_rows(jobs.read_changes(spark, tables_dir))
    batch = spark_rows(cdc.change_text(changes.records(spark, tables_dir)))
    assert streamed == batch


def test_stream_txn_status_counts_first_images(spark, tables_dir):
    got = {r.txn_type: (r.completed_txn, r.failed_txn)
           for r in jobs.stream_txn_status(spark, tables_dir).collect()}
    img = changes.decode_transaction_changes(spark, tables_dir)
    first = img.groupBy("id").agg(F.min(F.struct("partition", "offset", "txn_type", "status")).alias("f"))
    rows = first.select(clean_word("f.txn_type").alias("t"), clean_word("f.status").alias("s")).collect()
    expected = {}
    for r in rows:
        c, f = expected.get(r.t, (0, 0))
        expected[r.t] = (c + (r.s == "completed"), f + (r.s == "failed"))
    assert got == expected


def test_landing_goes_on_from_stored_offsets(spark, tables_dir):
    """Every image lands once, although the first run's checkpoint is lost."""
    images = cdc.images(changes.records(spark, tables_dir))
    want = {(r.topic, r.partition, r.offset) for r in images.select("topic", "partition", "offset").collect()}
    got = jobs.resume_landing_without_checkpoint(spark, tables_dir).collect()
    assert len(got) == len(want) and {(r.topic, r.partition, r.offset) for r in got} == want


def test_longer_logs_take_larger_batches_in_offset_order(spark, workdir):
    at = F.lit("2026-03-04").cast("timestamp")
    records = spark.range(400).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.expr("id div 2").alias("offset"),
        at.alias("timestamp"), F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"),
    )
    log = write_ordered_log(records, f"{workdir}/log", 12)
    assert jobs.batch_files(spark, log) == 3
    times = spark.read.parquet(log).groupBy("_metadata.file_modification_time").agg(F.min("offset"), F.max("offset"), F.count("*"))
    files = sorted(tuple(r) for r in times.collect())
    assert len(files) == 12 and sum(n for *_, n in files) == 400
    assert all(last < first for (_, _, last, _), (_, first, _, _) in zip(files, files[1:]))


def test_images_without_offsets_do_not_count(spark, tables_dir, workdir, monkeypatch):
    records = changes.records(spark, tables_dir).filter("offset < 200")
    offsets.land_batch(records.filter("offset < 90"), workdir)
    first = offsets.landed_images(spark, workdir).count()
    with monkeypatch.context() as m:
        m.setattr(offsets.cdc, "TABLES", ("customers",))
        m.setattr(offsets, "cut_lineage", lambda df: df if df.isEmpty() else _Unwritable(df))
        with pytest.raises(OSError):
            offsets.land_batch(records, workdir)
    assert offsets.landed_images(spark, workdir).count() == first > 0
    offsets.land_batch(records, workdir)
    offsets.land_batch(records, workdir)
    want = cdc.images(records).select("topic", "partition", "offset").distinct().count()
    assert offsets.landed_images(spark, workdir).count() == want > first
    assert json.loads(offsets.kafka_offsets(spark, workdir))["bankcdc.public.accounts"]["0"] == 200


class _Unwritable:
    """Offsets whose writing fails, as in a stop after the images are written."""

    def __init__(self, df):
        self.isEmpty = df.isEmpty

    @property
    def write(self):
        raise OSError


def test_first_image_decides_in_any_order_of_arrival(spark, workdir):
    """Made-up transactions whose images arrive in two runs."""
    def change(offset, id_, kind, status):
        body = {"op": "c", "after": {"id": id_, "txn_type": kind, "status": status}}
        return "bankcdc.public.transactions", 0, offset, dt.datetime(2026, 3, 4), b"{}", bytearray(json.dumps(body).encode())

    def run(*rows):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/log")
        return {tuple(r) for r in jobs.stream_txn_status(spark, "", f"{workdir}/work", f"{workdir}/log").collect()}

    assert run(change(5, 1, "DEPOSIT", "FAILED"), change(6, 1, "DEPOSIT", "COMPLETED"), change(7, 2, "DEPOSIT", "PENDING")) == {("deposit", 0, 1)}
    assert run(change(3, 1, "TRANSFER", "COMPLETED"), change(9, 2, "TRANSFER", "COMPLETED")) == {("deposit", 0, 0), ("transfer", 1, 0)}


def test_copies_and_repeated_batches_change_no_count(spark, workdir):
    """Made-up first images: a batch that runs twice, a late earlier image and a copy of it."""
    counted = jobs.count_first_images(workdir)

    def batch(epoch, *rows):
        counted(spark.createDataFrame(rows, f"{jobs.FIRST_IMAGE}, changed boolean"), epoch)
        return {tuple(r) for r in spark.read.parquet(f"{workdir}/counts/v={epoch}").collect() if r.transactions}

    first = (1, 0, 5, "deposit", "failed", True, True), (2, 0, 6, "deposit", None, True, True)
    assert batch(0, *first) == batch(0, *first) == {("deposit", 2, 0, 1)}
    late = 1, 0, 3, "transfer", "completed", False, True
    assert batch(1, late) == batch(1, late) == {("deposit", 1, 0, 0), ("transfer", 1, 1, 0)}
    assert batch(2, (*late[:-1], False)) == {("deposit", 1, 0, 0), ("transfer", 1, 1, 0)}


def test_first_images_are_found_without_python(spark, tables_dir):
    plan = jobs.first_images(changes.records(spark, tables_dir))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
