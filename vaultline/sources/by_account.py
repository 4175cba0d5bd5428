"""Transactions stored by account, so that joins on the account leave them where they are.

One task reads a whole bucket of a bucketed table, and no join can split it. Accounts with more
rows than an average bucket are therefore kept in a plain table beside it, which joins shuffle and
split as usual. Each input has fewer such accounts than there are buckets, so their list is short.

Layout below a folder::

    busy_accounts/        ids of the accounts that are kept apart
    busy_transactions/    their transactions, and those that name no account
    buckets=<n>/          all other transactions, bucketed and sorted by account_id
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.sources import fs

#: Rows of an average bucket: about 100 MB.
BUCKET_ROWS = 4_000_000


class StoredTransactions(NamedTuple):
    """The two parts of the transactions, and the list ``account_id`` of busy accounts."""

    bucketed: DataFrame
    busy: DataFrame
    busy_accounts: DataFrame


def _busy(rows: DataFrame, account: str, buckets: int) -> DataFrame:
    """Accounts that hold more than one part in ``buckets`` of ``rows``."""
    counts = rows.where(F.col(account).isNotNull()).groupBy(F.col(account).alias("account_id")).count()
    return counts.where(F.col("count") * buckets > rows.count()).select("account_id")


def store(raw_accounts: DataFrame, raw_transactions: DataFrame, folder: str, buckets: int | None = None) -> StoredTransactions:
    """Store ``raw_transactions`` by account in the new ``folder``, for joins with ``raw_accounts``.

    The buckets are written last: a folder without them is the rest of a run that stopped.
    """
    spark = raw_transactions.sparkSession
    # With fewer buckets than shuffle partitions, Spark would rather shuffle the table again.
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or max(least, -(-raw_transactions.count() // BUCKET_ROWS))
    busy = _busy(raw_accounts, "id", buckets).union(_busy(raw_transactions, "account_id", buckets)).distinct()
    busy.write.parquet(f"{folder}/busy_accounts")
    apart = F.broadcast(spark.read.parquet(f"{folder}/busy_accounts"))
    nameless = raw_transactions.where("account_id is null")
    raw_transactions.join(apart, "account_id", "left_semi").select(*raw_transactions.columns).unionByName(nameless).write.parquet(
        f"{folder}/busy_transactions"
    )
    rest = raw_transactions.where("account_id is not null").join(apart, "account_id", "left_anti")
    table = _table(spark, folder, buckets, raw_transactions)
    rest.select(*raw_transactions.columns).repartition(buckets, "account_id").write.insertInto(table)
    return read(spark, folder)


def read(spark: SparkSession, folder: str) -> StoredTransactions:
    """What an earlier run, of whatever session, stored in ``folder``."""
    busy, accounts = (spark.read.parquet(f"{folder}/busy_{part}") for part in ("transactions", "accounts"))
    laid_out = [d for d in fs.child_dirs(spark, folder) if d.startswith("buckets=") and fs.committed(spark, f"{folder}/{d}")]
    if not laid_out:
        raise FileNotFoundError(f"{folder} holds no finished transactions by account")
    return StoredTransactions(spark.table(_table(spark, folder, int(laid_out[0].split("=")[1]), busy)), busy, accounts)


def _table(spark: SparkSession, folder: str, buckets: int, rows: DataFrame) -> str:
    path = f"{fs.url(spark, folder)}/buckets={buckets}"
    name = "transactions_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (account_id) SORTED BY (account_id) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name
