"""Published layers that other sessions find."""

from __future__ import annotations

from tests.compare import assert_same, duck, spark_rows
from vaultline.plans import publish, reporting
from vaultline.sources.tables import RAW_TABLES, read_table


def test_views_follow_the_raw_tables_and_marts_stay(spark, small_dir, workdir):
    raw = f"{workdir}/raw"
    for name in RAW_TABLES:
        read_table(spark, small_dir, name).write.parquet(f"{raw}/{name}.parquet")
    before = {r.model: (r.kind, r.row_count) for r in publish.publish_lasting_layers(spark, raw, f"{workdir}/marts").collect()}
    assert [kind for kind, _ in before.values()].count("view") == 4 and len(before) == 13

    later, con = spark.newSession(), duck(small_dir)
    for name, sql in {"stg_customers": reporting.STG_CUSTOMERS_SQL, "stg_accounts": reporting.STG_ACCOUNTS_SQL,
                      "stg_transactions": reporting.STG_TRANSACTIONS_SQL, "int_layer": reporting.INT_LAYER_SQL}.items():
        assert_same(later.table(f"{publish.LASTING_DATABASE}.{name}"), con, sql)
    marts = spark_rows(later.table(f"{publish.LASTING_DATABASE}.total_customers"))

    read_table(spark, small_dir, "raw_customers").selectExpr(
        "id + 1000000000 AS id", "first_name", "last_name", "email", "created_at", "src_partition", "src_offset"
    ).write.mode("append").parquet(f"{raw}/raw_customers.parquet")
    assert later.table(f"{publish.LASTING_DATABASE}.stg_customers").count() == 2 * before["stg_customers"][1]
    assert spark_rows(later.table(f"{publish.LASTING_DATABASE}.total_customers")) == marts
    again = {r.model: r.row_count for r in publish.publish_lasting_layers(spark, raw, f"{workdir}/marts").collect()}
    assert again["stg_customers"] == 2 * before["stg_customers"][1]
    assert spark_rows(spark.newSession().table(f"{publish.LASTING_DATABASE}.total_customers")) != marts
