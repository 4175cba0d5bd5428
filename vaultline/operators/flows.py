"""Money that customers move between each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import TOTAL, total
from vaultline.operators.latest import newest_rows
from vaultline.operators.staging import stg_transactions
from vaultline.session import cut_lineage


def transfer_flows(raw_accounts: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Completed transfers between each pair of customers, and what flowed back.

    Accounts that nobody is known to own count as those of one customer without an id. Transfers are summed per
    pair of accounts before any join. The owners are stored first, so that adaptive execution can split the joins at an
    account that takes part in very many transfers.
    """
    done = (F.col("txn_type") == "transfer") & (F.col("status") == "completed") & F.col("related_account_id").isNotNull()
    moved = stg_transactions(raw_transactions).filter(done).groupBy("account_id", "related_account_id").agg(
        F.count("*").alias("transfers"), total("amount").alias("amount")
    )
    owners = cut_lineage(newest_rows(raw_accounts, ["customer_id"]))
    senders = owners.select(F.col("id").alias("account_id"), F.col("customer_id").cast("bigint").alias("sender"))
    receivers = senders.toDF("related_account_id", "receiver")
    flows = moved.join(senders, "account_id", "left").groupBy("sender", "related_account_id").agg(
        F.sum("transfers").alias("transfers"), total("amount").alias("amount")
    ).join(receivers, "related_account_id", "left")
    # Each flow also counts for the opposite pair, as money that came back.
    zero = F.lit(0).cast(TOTAL)
    both = flows.select(F.inline(F.array(
        F.struct(F.col("sender").alias("from_customer_id"), F.col("receiver").alias("to_customer_id"), "transfers", "amount", zero.alias("back")),
        F.struct(F.col("receiver").alias("from_customer_id"), F.col("sender").alias("to_customer_id"), F.lit(0).cast("bigint").alias("transfers"),
                 zero.alias("amount"), F.col("amount").alias("back")),
    )))
    return both.groupBy("from_customer_id", "to_customer_id").agg(
        F.sum("transfers").alias("transfers"), total("amount").alias("amount"), total("back").alias("amount_back")
    ).filter("transfers > 0")
