"""Readers for the bank's tables stored as Parquet under one folder.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.session import use_utc

RAW_TABLES = ("raw_customers", "raw_accounts", "raw_transactions")
LANDED_TABLES = ("landed_customers", "landed_accounts", "landed_transactions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def raw_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw tables: every loaded version of customers, accounts, transactions."""
    c, a, t = (read_table(spark, folder, n) for n in RAW_TABLES)
    return c, a, t


def landed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Contents of the landed files per table, keyed by table name (customers, ...)."""
    return {n.split("_", 1)[1]: read_table(spark, folder, n) for n in LANDED_TABLES}
