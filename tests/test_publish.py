"""Publishing writes the nine marts, and a rerun on unchanged input is identical."""

from __future__ import annotations

from tests.compare import spark_rows
from vaultline.operators import marts
from vaultline.plans import publish, reporting


def test_publish_twice_identical(spark, small_dir, workdir):
    target = f"{workdir}/marts"
    first = {r.mart: r.row_count for r in publish.publish_marts(spark, small_dir, target).collect()}
    assert set(first) == set(marts.MART_NAMES)
    tables = {m: spark_rows(spark.read.parquet(f"{target}/{m}")) for m in marts.MART_NAMES}
    second = {r.mart: r.row_count for r in publish.publish_marts(spark, small_dir, target).collect()}
    assert first == second
    for m in marts.MART_NAMES:
        assert spark_rows(spark.read.parquet(f"{target}/{m}")) == tables[m]
        assert spark_rows(getattr(reporting, m)(spark, small_dir)) == tables[m]
    assert spark.table("stg_customers").count() > 0
    assert spark.table("int_layer").count() > 0
