"""Newest-version reports, quality audits and ledger operators against SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from vaultline.plans import audits, reporting

CASES = [
    (reporting.latest_account_versions, reporting.LATEST_ACCOUNT_VERSIONS_SQL),
    (reporting.balance_by_type_latest, reporting.BALANCE_BY_TYPE_LATEST_SQL),
    (reporting.txn_value_once, reporting.TXN_VALUE_ONCE_SQL),
    (reporting.customer_summary_latest, reporting.CUSTOMER_SUMMARY_LATEST_SQL),
    (audits.check_not_null, audits.CHECK_NOT_NULL_SQL),
    (audits.check_unique, audits.CHECK_UNIQUE_SQL),
    (audits.check_constraints, audits.CHECK_CONSTRAINTS_SQL),
    (audits.orphan_rows, audits.ORPHAN_ROWS_SQL),
    (audits.ledger_postings, audits.LEDGER_POSTINGS_SQL),
    (audits.running_balances, audits.RUNNING_BALANCES_SQL),
    (audits.reconcile_balances, audits.RECONCILE_BALANCES_SQL),
    (audits.audit_funds_rule, audits.AUDIT_FUNDS_RULE_SQL),
    (audits.account_statements, audits.ACCOUNT_STATEMENTS_SQL),
    (audits.reconcile_versions, audits.RECONCILE_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_running_balances_independent_of_bucket_width(spark, tables_dir):
    from tests.compare import spark_rows
    from vaultline.operators import ledger
    from vaultline.sources.tables import raw_tables

    _, ra, rt = raw_tables(spark, tables_dir)
    wide = spark_rows(ledger.running_balances_from_raw(ra, rt, bucket_width=1 << 40))
    narrow = spark_rows(ledger.running_balances_from_raw(ra, rt, bucket_width=7))
    assert wide == narrow


def test_completed_transfers_sum_to_zero(spark, tables_dir):
    from pyspark.sql import functions as F

    postings = audits.ledger_postings(spark, tables_dir)
    both = postings.groupBy("transaction_id").agg(
        F.sum("delta").alias("s"), F.count("*").alias("n")
    ).filter("n = 2")
    assert both.filter("s <> 0").count() == 0
    assert both.count() > 0
