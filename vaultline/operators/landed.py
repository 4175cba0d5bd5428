"""Landed files: discovery, file checks and row conversion.

The landing bucket is described by a listing (``object_key, etag, size_bytes,
last_modified, num_rows, columns``) and by the contents of its files, one table
per source table with ``object_key, row_index`` and the file's values as text.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import conform as V

log = logging.getLogger(__name__)

TABLES = ("customers", "accounts", "transactions")
REQUIRED_COLUMNS = {
    "customers": ["id", "first_name", "last_name", "email", "created_at"],
    "accounts": ["id", "customer_id", "account_type", "balance", "currency", "created_at"],
    "transactions": [
        "id", "account_id", "txn_type", "amount", "related_account_id", "status", "created_at",
    ],
}
# Conversion of each column, in the table's column order.
CONVERSIONS = {
    "customers": {
        "id": lambda c: V.conform_id(c),
        "first_name": V.conform_string,
        "last_name": V.conform_string,
        "email": V.conform_string,
        "created_at": V.conform_timestamp,
    },
    "accounts": {
        "id": lambda c: V.conform_id(c),
        "customer_id": lambda c: V.conform_id(c),
        "account_type": V.conform_string,
        "balance": lambda c: V.conform_money(c),
        "currency": V.check_currency,
        "created_at": V.conform_timestamp,
    },
    "transactions": {
        "id": lambda c: V.conform_id(c),
        "account_id": lambda c: V.conform_id(c),
        "txn_type": V.conform_string,
        "amount": lambda c: V.conform_money(c, positive=True),
        "related_account_id": lambda c: V.conform_id(c, nullable=True),
        "status": V.conform_string,
        "created_at": V.conform_timestamp,
    },
}
TYPES = {
    "id": "bigint", "customer_id": "bigint", "account_id": "bigint",
    "related_account_id": "bigint", "balance": "decimal(18,2)", "amount": "decimal(18,2)",
    "created_at": "timestamp",
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def first_segment_table(key: Column) -> Column:
    return F.lower(F.substring_index(key, "/", 1))


def is_parquet(key: Column) -> Column:
    return F.lower(key).endswith(".parquet")


def discover_files(listing: DataFrame, warn: bool = True) -> DataFrame:
    """Loadable Parquet objects of the three tables, with their table name.

    Objects in unknown top-level folders are skipped with a warning that names
    the folders (an aggregate over the listing; only folder names reach the driver).
    """
    table = first_segment_table(F.col("object_key"))
    if warn:
        unknown = (
            listing.filter(~table.isin(*TABLES))
            .groupBy(F.substring_index("object_key", "/", 1).alias("folder"))
            .count()
            .orderBy("folder")
            .toLocalIterator()
        )
        for row in unknown:
            log.warning("skipping %d object(s) in unknown folder %r", row["count"], row["folder"])
    return listing.filter(is_parquet(F.col("object_key")) & table.isin(*TABLES)).withColumn(
        "table_name", table
    )


def check_files(candidates: DataFrame) -> DataFrame:
    """Candidates that cannot be loaded, with the first problem that applies."""
    problem = (
        F.when(F.col("etag").isNull() | (F.col("etag") == ""), "missing_etag")
        .when(F.col("size_bytes") == 0, "empty_object")
        .when(F.col("columns").isNull(), "unreadable")
        .when(F.col("num_rows") == 0, "no_rows")
    )
    return candidates.select("object_key", "table_name", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def required_array(table: Column) -> Column:
    return (
        F.when(table == "customers", F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["customers"]]))
        .when(table == "accounts", F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["accounts"]]))
        .when(
            table == "transactions",
            F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["transactions"]]),
        )
    )


def missing_columns(table: Column, columns: Column) -> Column:
    """Required columns of the table absent from the file's columns, sorted."""
    return F.array_sort(F.array_except(required_array(table), F.coalesce(columns, F.array())))


def require_columns(candidates: DataFrame) -> DataFrame:
    c = candidates.filter(F.col("columns").isNotNull())
    missing = missing_columns(F.col("table_name"), F.col("columns"))
    return c.select(
        "object_key", "table_name", missing.alias("missing"), (F.size(missing) == 0).alias("ok")
    )


def unloaded_files(candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Candidates whose exact (key, etag) is not recorded, flagging changed objects."""
    recorded = manifest.select("object_key", "etag").distinct()
    known_keys = manifest.select("object_key").distinct().withColumn("known", F.lit(True))
    new = candidates.join(recorded, ["object_key", "etag"], "left_anti")
    return new.join(known_keys, "object_key", "left").select(
        "object_key", "table_name", "etag", F.coalesce("known", F.lit(False)).alias("changed")
    )


def conversions(rows: DataFrame, table: str) -> DataFrame:
    """Adds one struct column ``c_<column>`` per source column with its conversion."""
    converted = (fn(F.col(col).cast("string")).alias(f"c_{col}") for col, fn in CONVERSIONS[table].items())
    # A generator keeps later steps from repeating a conversion for each use of its result.
    return rows.select("*", F.inline(F.array(F.struct(*converted))))


def first_failure(table: str, missing: Column | None = None) -> tuple[Column, Column]:
    """(column, reason) of the first failing column in column order; NULLs when valid.

    ``missing`` is an optional array of columns absent from the row's file; such a
    column fails before any value is looked at.
    """
    column: Column = F.lit(None).cast("string")
    reason: Column = F.lit(None).cast("string")
    for col in reversed(list(CONVERSIONS[table])):
        bad = ~F.col(f"c_{col}.valid")
        column = F.when(bad, F.lit(col)).otherwise(column)
        reason = F.when(bad, F.concat(F.lit(f"{col}: "), F.col(f"c_{col}.reason"))).otherwise(reason)
    if missing is not None:
        for col in reversed(list(CONVERSIONS[table])):
            absent = F.array_contains(missing, F.lit(col))
            column = F.when(absent, F.lit(col)).otherwise(column)
            reason = F.when(absent, F.lit(f"{col}: column {col} missing from file")).otherwise(reason)
    return column, reason


def failures(table: str) -> Column:
    """Every failing column of a row with its reason, in column order."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"c_{c}.valid"), F.struct(F.lit(c).alias("column_name"), F.col(f"c_{c}.reason").alias("reason")))
        for c in CONVERSIONS[table]
    ]))


def conform_rows(rows: DataFrame, table: str) -> DataFrame:
    """Every landed row of a table: typed columns, ``valid``, the first ``reason`` and all ``failures``.

    The position of its change, ``src_partition`` and ``src_offset``, is kept if known.
    """
    conv = conversions(rows, table)
    _, reason = first_failure(table)
    return conv.select(
        "object_key",
        "row_index",
        *[F.col(f"c_{col}.value").alias(col) for col in CONVERSIONS[table]],
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        failures(table).alias("failures"),
        *(c for c in ("src_partition", "src_offset") if c in rows.columns),
    )


def column_checks(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per landed row and column: value, valid and reason."""
    conv = conversions(rows, table)
    items = [
        F.struct(
            F.lit(col).alias("column_name"),
            F.col(f"c_{col}.value").alias("value"),
            F.col(f"c_{col}.valid").alias("valid"),
            F.col(f"c_{col}.reason").alias("reason"),
        )
        for col in columns
    ]
    return conv.select(
        F.lit(table).alias("table_name"), "object_key", "row_index", F.inline(F.array(*items))
    )


def scan_landing(candidates: DataFrame, contents: dict[str, DataFrame]) -> DataFrame:
    """Per candidate: rows found in its file and NULL values across source columns."""
    per_file = []
    for table in TABLES:
        nulls = reduce(
            lambda a, b: a + b,
            [F.col(c).isNull().cast("bigint") for c in REQUIRED_COLUMNS[table]],
        )
        per_file.append(
            contents[table].groupBy("object_key").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.sum(nulls).cast("bigint").alias("nulls"),
            ).withColumn("table_name", F.lit(table))
        )
    stats = _union(per_file)
    return candidates.select("object_key", "table_name").join(
        stats, ["object_key", "table_name"], "left"
    ).select(
        "object_key",
        "table_name",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("nulls", F.lit(0).cast("bigint")).alias("nulls"),
    )


DEFAULTS = {
    "accounts": {"balance": "0.00", "currency": "USD", "created_at": None},
    "transactions": {"status": "COMPLETED", "created_at": None},
}


def apply_defaults(listing: DataFrame, contents: dict[str, DataFrame]) -> DataFrame:
    """Source defaults for columns a landed file omits, one row per row and column.

    ``created_at`` defaults to the load time (the current timestamp, as ISO text).
    """
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    files = listing.filter(F.col("columns").isNotNull()).select("object_key", "columns")
    parts = []
    for table, defaults in DEFAULTS.items():
        items = [
            F.when(
                ~F.array_contains("columns", F.lit(col)),
                F.struct(
                    F.lit(col).alias("column_name"),
                    (F.lit(v) if v is not None else now).alias("value"),
                ),
            )
            for col, v in defaults.items()
        ]
        rows = contents[table].select("object_key", "row_index").join(files, "object_key", "inner")
        parts.append(
            rows.select(
                F.lit(table).alias("table_name"),
                "object_key",
                "row_index",
                F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())),
            )
        )
    return _union(parts)


def quarantine_rows(listing: DataFrame, contents: dict[str, DataFrame]) -> DataFrame:
    """Invalid rows of candidate files with the first failing column and a reason.

    A column the file lacks fails first, as missing, in column order.
    """
    cands = discover_files(listing, warn=False).select("object_key", "table_name", "columns")
    parts = []
    for table in TABLES:
        files = cands.filter(F.col("table_name") == table).select(
            "object_key", missing_columns(F.lit(table), F.col("columns")).alias("missing")
        )
        conv = conversions(contents[table].join(files, "object_key", "inner"), table)
        column, reason = first_failure(table, F.col("missing"))
        parts.append(
            conv.select(
                F.lit(table).alias("table_name"), "object_key", "row_index",
                column.alias("column_name"), reason.alias("reason"),
            ).filter(F.col("column_name").isNotNull())
        )
    return _union(parts)
