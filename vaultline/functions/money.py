"""Exact money arithmetic.

Money is DECIMAL(18,2). Sums are widened to DECIMAL(38,2) so that totals over
very large tables never overflow, and conditional sums over no matching rows are
0.00 rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def sum_if(value: Column | str, predicate: Column) -> Column:
    """Sum of ``value`` over rows where ``predicate`` holds; 0.00 when none do."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(predicate, v).otherwise(F.lit(0))), F.lit(0)).cast(TOTAL)


def total(value: Column | str) -> Column:
    """Sum widened to DECIMAL(38,2); 0.00 over no rows or only NULLs."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(v), F.lit(0)).cast(TOTAL)
