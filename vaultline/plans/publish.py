"""Publishing the reporting layers, and the end-to-end run from change records.

``publish`` exposes the staging models and the wide view as temporary views and
rebuilds the nine marts as tables, each overwritten in full. The folded wide view
is computed once and written to the shared checkpoint folder, so the nine marts
share one scan and join of the raw tables and survive the loss of executors.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import cdc, marts, staging
from vaultline.plans import load
from vaultline.session import scratch_dir, use_utc
from vaultline.sources import by_account, fs, landing
from vaultline.sources import warehouse as W
from vaultline.sources.tables import RAW_TABLES, raw_tables, table_path

DATABASE = "vaultline_marts"
CHANGES_DATABASE = "vaultline_changes_marts"


def publish(
    spark: SparkSession, raw_customers: DataFrame, raw_accounts: DataFrame,
    raw_transactions: DataFrame, marts_dir: str, database: str = DATABASE, view_prefix: str = "",
) -> DataFrame:
    """Views for staging and the wide view, nine mart tables; returns row counts.

    Runs over different raw tables need a ``database`` and ``view_prefix`` of their own.
    """
    use_utc(spark)
    staging.stg_customers(raw_customers).createOrReplaceTempView(view_prefix + "stg_customers")
    staging.stg_accounts(raw_accounts).createOrReplaceTempView(view_prefix + "stg_accounts")
    staging.stg_transactions(raw_transactions).createOrReplaceTempView(view_prefix + "stg_transactions")
    staging.int_layer(raw_customers, raw_accounts, raw_transactions).createOrReplaceTempView(
        view_prefix + "int_layer"
    )
    paths = write_marts(spark, raw_customers, raw_accounts, raw_transactions, marts_dir, database)
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, path in paths.items()
    ))


def write_marts(
    spark: SparkSession, raw_customers: DataFrame, raw_accounts: DataFrame,
    raw_transactions: DataFrame, marts_dir: str, database: str,
) -> dict[str, str]:
    """Write the nine marts as tables of ``database``, in place of earlier ones; returns their folders.

    The marts are written side by side: most are small, and one job rarely fills a cluster.
    """
    folded = f"{scratch_dir(spark, 'activity')}/rows"
    staging.account_activity(raw_customers, raw_accounts, raw_transactions).write.parquet(folded)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{marts_dir}'")
    tables = marts.all_marts(spark.read.parquet(folded))
    paths = {name: f"{marts_dir.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").option("path", paths[name]).saveAsTable(f"{database}.{name}")

    with ThreadPoolExecutor(len(tables)) as writers:
        list(writers.map(inheritable_thread_target(spark)(write), tables))
    return paths


def publish_marts(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Rebuild the staging views, the wide view and the nine marts from the raw tables."""
    target = marts_dir or scratch_dir(spark, "marts")
    return publish(spark, *raw_tables(spark, tables_dir), target)


def changes_to_marts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decode, land, conform and load the change records, then publish the marts.

    Returns the transaction value mart built from the loaded rows.
    """
    use_utc(spark)
    work = work_dir or scratch_dir(spark, "changes-to-marts")
    root, wh = f"{work}/landing", f"{work}/warehouse"
    records = spark.read.parquet(f"{tables_dir.rstrip('/')}/change_records.parquet")
    for table in cdc.TABLES:
        landing.land_table(cdc.decode_table(cdc.dealt(records, table), table), root, table)
    load.load_folder(spark, root, wh)
    raw = [W.raw_rows(spark, wh, t) for t in cdc.TABLES]
    publish(spark, *raw, f"{work}/marts", database=CHANGES_DATABASE, view_prefix="changes_")
    return spark.read.parquet(f"{work}/marts/total_txn_value")


LASTING_DATABASE = "vaultline_reporting"

#: The staging models and the wide view as stored queries. A stored view can hold SQL text only;
#: it states what :mod:`vaultline.operators.staging` does. ``{raw_...}`` are the raw tables.
LASTING_VIEWS = {
    "stg_customers": """
        SELECT DISTINCT CAST(id AS BIGINT) AS customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
               lower(translate(trim(email), 'İΣ', 'iσ')) AS email, date_trunc('second', created_at) AS created_at
        FROM {raw_customers}""",
    "stg_accounts": """
        SELECT DISTINCT CAST(id AS BIGINT) AS account_id, CAST(customer_id AS BIGINT) AS customer_id,
               lower(translate(trim(account_type), 'İΣ', 'iσ')) AS account_type, CAST(balance AS DECIMAL(18,2)) AS balance,
               trim(currency) AS currency, date_trunc('second', created_at) AS created_at
        FROM {raw_accounts}""",
    "stg_transactions": """
        SELECT DISTINCT CAST(id AS BIGINT) AS transaction_id, CAST(account_id AS BIGINT) AS account_id,
               lower(translate(trim(txn_type), 'İΣ', 'iσ')) AS txn_type, CAST(amount AS DECIMAL(18,2)) AS amount,
               CAST(related_account_id AS BIGINT) AS related_account_id,
               lower(translate(trim(status), 'İΣ', 'iσ')) AS status, date_trunc('second', created_at) AS created_at
        FROM {raw_transactions}""",
    "int_layer": """
        WITH c AS (SELECT DISTINCT customer_id, first_name, last_name, email FROM {database}.stg_customers),
             a AS (SELECT DISTINCT account_id, customer_id AS account_customer_id, account_type, balance AS account_balance,
                          currency AS account_currency FROM {database}.stg_accounts),
             t AS (SELECT DISTINCT transaction_id, account_id AS transaction_account_id, txn_type, amount,
                          related_account_id, status FROM {database}.stg_transactions),
             -- Customers without accounts come by themselves, so that a busy account can be split in the join.
             pairs AS (SELECT * FROM c JOIN a ON customer_id = account_customer_id
                       UNION ALL
                       SELECT *, NULL, NULL, NULL, NULL, NULL FROM c LEFT ANTI JOIN a ON customer_id = account_customer_id)
        SELECT customer_id, first_name, last_name, email, coalesce(account_id, 0) AS account_id,
               coalesce(account_customer_id, 0) AS account_customer_id, coalesce(account_type, '') AS account_type,
               CAST(coalesce(account_balance, 0) AS DECIMAL(18,2)) AS account_balance,
               coalesce(account_currency, '') AS account_currency, coalesce(transaction_id, 0) AS transaction_id,
               coalesce(transaction_account_id, 0) AS transaction_account_id, coalesce(txn_type, '') AS txn_type,
               CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS amount, related_account_id, coalesce(status, '') AS status
        FROM pairs LEFT JOIN t ON account_id = transaction_account_id""",
}


def publish_lasting(spark: SparkSession, tables_dir: str, marts_dir: str, database: str = LASTING_DATABASE) -> None:
    """Publish staging and the wide view as stored views and the marts as tables of ``database``.

    They last as long as the session's catalog: with a metastore, beyond the application. Views
    read the raw tables where they are stored, so appended rows appear at once. Each publishing
    writes the marts to a folder of its own below ``marts_dir``, so it breaks no running query.
    """
    write_marts(spark, *raw_tables(spark, tables_dir), f"{marts_dir.rstrip('/')}/{uuid.uuid4().hex}", database)
    raw = {name: f"parquet.`{fs.url(spark, table_path(tables_dir, name))}`" for name in RAW_TABLES}
    for name, query in LASTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(database=database, **raw)}")


def publish_lasting_layers(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Publish all thirteen models to last; returns the kind and size of each as another session finds them."""
    publish_lasting(spark, tables_dir, marts_dir or scratch_dir(spark, "reporting"))
    later = spark.newSession()
    use_utc(later)
    found = later.sql(f"SHOW VIEWS IN {LASTING_DATABASE}").filter("NOT isTemporary").collect()
    views = {r.viewName for r in found}
    models = [r.tableName for r in later.sql(f"SHOW TABLES IN {LASTING_DATABASE}").filter("NOT isTemporary").collect()]
    return reduce(DataFrame.unionByName, (
        later.table(f"{LASTING_DATABASE}.{model}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("model"), F.lit("view" if model in views else "table").alias("kind"), "row_count"
        )
        for model in models
    ))


def int_layer_by_account(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The wide view over transactions that are first stored by account, in a new ``folder``.

    Storing them pays off when the view, or another join on the account, is read more than once.
    """
    customers, accounts, transactions = raw_tables(spark, tables_dir)
    stored = by_account.store(accounts, transactions, folder or scratch_dir(spark, "by-account"))
    return staging.int_layer_by_account(customers, accounts, *stored)
