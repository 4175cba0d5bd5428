"""Balances of all accounts at the close of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.money import TOTAL
from vaultline.functions.text import clean_word, trim_spaces
from vaultline.operators.merge import ORDER_COLUMNS
from vaultline.session import cut_lineage


def daily_balance_totals(changes: DataFrame) -> DataFrame:
    """Accounts and their total balance per day, account type and currency, from the accounts' keyed changes.

    Each account is reduced to its last change of a day, then to what that changes in the totals. Only the
    totals, one row per day and group, are carried on over days without changes.
    """
    position = F.struct(*ORDER_COLUMNS, "deleted", clean_word("account_type").alias("account_type"), trim_spaces("currency").alias("currency"),
                        F.coalesce("balance", F.lit(0)).cast(TOTAL).alias("balance"))
    dated = changes.filter("changed_at is not null").withColumn("day", F.to_date("changed_at"))
    last = cut_lineage(dated.groupBy("key", "day").agg(F.max(position).alias("last")))
    end = F.lit(last.agg(F.max("day")).first()[0]).cast("date")
    # A change that arrived late may come before one of an earlier day in the source's own order.
    days = Window.partitionBy("key").orderBy("day")
    closed = last.select("key", "day", F.max("last").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    steps = closed.select("day", "now", F.lag("now").over(days).alias("before")).select("day", F.inline(F.array(
        F.struct(F.lit(1).alias("accounts"), F.col("now.balance").alias("balance"), F.col("now").alias("of")),
        F.struct(F.lit(-1).alias("accounts"), (-F.col("before.balance")).alias("balance"), F.col("before").alias("of")),
    ))).filter("not of.deleted")

    group = ["account_type", "currency"]
    moved = steps.groupBy("day", "of.account_type", "of.currency").agg(F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance"))
    over = Window.partitionBy(*group).orderBy("day")
    until_now = over.rowsBetween(Window.unboundedPreceding, 0)
    held = moved.select(
        "day", *group, F.sum("accounts").over(until_now).alias("accounts"), F.sum("balance").over(until_now).cast(TOTAL).alias("total_balance"),
        F.date_sub(F.lead("day").over(over), 1).alias("until"),
    ).filter("accounts > 0")
    return held.select(F.explode(F.sequence("day", F.coalesce("until", end))).alias("day"), *group, "accounts", "total_balance")
