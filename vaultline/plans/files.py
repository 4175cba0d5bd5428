"""Jobs over the landing bucket: discovery, file checks and value conversions.

They read the bucket listing (``landed_files``), the manifest (``loaded_objects``)
and the landed contents (``landed_customers``, ``landed_accounts``,
``landed_transactions``) from a tables folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import conform as V
from vaultline.operators import landed
from vaultline.sources.tables import landed_tables, read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _candidates(spark: SparkSession, tables_dir: str, warn: bool = False) -> DataFrame:
    return landed.discover_files(_listing(spark, tables_dir), warn=warn)


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable Parquet files of the three tables; unknown folders are warned about."""
    return _candidates(spark, tables_dir, warn=True).select(
        "object_key", "table_name", "etag", "size_bytes"
    )


def check_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.check_files(_candidates(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.require_columns(_candidates(spark, tables_dir))


def unloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.unloaded_files(
        _candidates(spark, tables_dir), read_table(spark, tables_dir, "loaded_objects")
    )


def scan_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.scan_landing(_candidates(spark, tables_dir), landed_tables(spark, tables_dir))


def _checks(spark: SparkSession, tables_dir: str, columns: dict[str, list[str]]) -> DataFrame:
    contents = landed_tables(spark, tables_dir)
    parts = [landed.column_checks(contents[t], t, cols) for t, cols in columns.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def conform_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed id value as a non-negative 64-bit integer, or the reason it is not."""
    return _checks(spark, tables_dir, {
        "customers": ["id"],
        "accounts": ["id", "customer_id"],
        "transactions": ["id", "account_id", "related_account_id"],
    })


def conform_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed balance and amount as exact DECIMAL(18,2), negatives allowed."""
    contents = landed_tables(spark, tables_dir)
    parts = []
    for table, col in (("accounts", "balance"), ("transactions", "amount")):
        c = V.conform_money(F.col(col).cast("string"))
        parts.append(
            contents[table].select(
                F.lit(table).alias("table_name"), "object_key", "row_index",
                F.lit(col).alias("column_name"),
                c["value"].alias("value"), c["valid"].alias("valid"), c["reason"].alias("reason"),
            )
        )
    return parts[0].unionByName(parts[1])


def conform_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks(spark, tables_dir, {t: ["created_at"] for t in landed.TABLES})


def conform_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    contents = landed_tables(spark, tables_dir)
    columns = {
        "customers": ["first_name", "last_name", "email"],
        "accounts": ["account_type", "currency"],
        "transactions": ["txn_type", "status"],
    }
    parts = []
    for table, cols in columns.items():
        items = []
        for col in cols:
            c = V.conform_string(F.col(col).cast("string"))
            items.append(F.struct(
                F.lit(col).alias("column_name"), c["value"].alias("value"),
                c["valid"].alias("valid"), c["reason"].alias("reason"),
            ))
        parts.append(contents[table].select(
            F.lit(table).alias("table_name"), "object_key", "row_index", F.inline(F.array(*items))
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = landed_tables(spark, tables_dir)["accounts"]
    c = V.check_currency(F.col("currency"))
    return rows.select("object_key", "row_index", "currency", c["valid"].alias("valid"))


def check_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = landed_tables(spark, tables_dir)["transactions"]
    money = V.conform_money(F.col("amount").cast("string"))
    return rows.select(
        "object_key",
        "row_index",
        money["value"].alias("amount"),
        F.coalesce(money["value"] > 0, F.lit(False)).alias("valid"),
    )


def _conform(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return landed.conform_rows(landed_tables(spark, tables_dir)[table], table)


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(spark, tables_dir, "customers")


def conform_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(spark, tables_dir, "accounts")


def conform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(spark, tables_dir, "transactions")


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.apply_defaults(_listing(spark, tables_dir), landed_tables(spark, tables_dir))
