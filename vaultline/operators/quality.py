"""Data-quality audits: declared column tests, source constraints and foreign keys.

Each audit reports what fails instead of stopping a run, so it can sit beside a
load or a mart rebuild. All counts come from one aggregate pass per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_not_null(models: dict[str, DataFrame], tests: list[tuple[str, str]]) -> DataFrame:
    """One row per (model, column) test with the number of NULL rows (0 passes)."""
    parts = []
    by_model: dict[str, list[str]] = {}
    for model, column in tests:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        counts = models[model].agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(
            counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)")
            .select(F.lit(model).alias("model"), "column_name", "null_rows")
        )
    return _union(parts)


def check_unique(models: dict[str, DataFrame], tests: list[tuple[str, str]]) -> DataFrame:
    """Non-NULL values that occur in more than one row of a model, with counts."""
    parts = []
    for model, column in tests:
        parts.append(
            models[model]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                "value",
                "occurrences",
            )
        )
    return _union(parts)


# Source schema checks: text limits in characters, money rules, and columns that
# may not be NULL (the counterparty and the change coordinates are exempt).
MAX_LENGTHS = {
    "raw_customers": {"first_name": 100, "last_name": 100, "email": 255},
    "raw_accounts": {"account_type": 50},
    "raw_transactions": {"txn_type": 50, "status": 20},
}
VALUE_RULES = {
    "raw_accounts": {"balance_non_negative": "balance >= 0"},
    "raw_transactions": {"amount_positive": "amount > 0"},
}
NOT_NULL = {
    "raw_customers": ["id", "first_name", "last_name", "email", "created_at"],
    "raw_accounts": ["id", "customer_id", "account_type", "balance", "currency", "created_at"],
    "raw_transactions": ["id", "account_id", "txn_type", "amount", "status", "created_at"],
}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule over every row, replays included."""
    parts = []
    for name in ("raw_customers", "raw_accounts", "raw_transactions"):
        rules: list[tuple[str, F.Column]] = []
        for column, limit in MAX_LENGTHS[name].items():
            rules.append((f"{column}_max_length", F.length(column) > limit))
        for rule, ok in VALUE_RULES.get(name, {}).items():
            rules.append((rule, ~F.expr(ok)))
        for column in NOT_NULL[name]:
            rules.append((f"{column}_not_null", F.col(column).isNull()))
        counts = tables[name].agg(
            *[F.count_if(bad).cast("bigint").alias(f"r{i}") for i, (_, bad) in enumerate(rules)]
        )
        stack = ", ".join(f"'{rule}', r{i}" for i, (rule, _) in enumerate(rules))
        parts.append(
            counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
                F.lit(name).alias("table_name"), "rule", "violations"
            )
        )
    return _union(parts)


def orphan_references(
    child: DataFrame, child_id: str, fk: str, parent: DataFrame, pk: str, relationship: str
) -> DataFrame:
    """Distinct (child id, missing parent id) pairs whose non-NULL reference has no
    parent row. Versions and replays of a child collapse into one row."""
    refs = (
        child.filter(F.col(fk).isNotNull())
        .select(F.col(child_id).alias("child_id"), F.col(fk).alias("missing_id"))
        .distinct()
    )
    parents = parent.select(F.col(pk).alias("missing_id")).distinct()
    return refs.join(parents, "missing_id", "left_anti").select(
        F.lit(relationship).alias("relationship"),
        F.col("child_id").cast("bigint").alias("child_id"),
        F.col("missing_id").cast("bigint").alias("missing_id"),
    )


def orphan_rows(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Orphans of the three foreign keys of the source schema."""
    return _union(
        [
            orphan_references(raw_accounts, "id", "customer_id", raw_customers, "id",
                              "accounts.customer_id"),
            orphan_references(raw_transactions, "id", "account_id", raw_accounts, "id",
                              "transactions.account_id"),
            orphan_references(raw_transactions, "id", "related_account_id", raw_accounts, "id",
                              "transactions.related_account_id"),
        ]
    )
