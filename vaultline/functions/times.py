"""Reading ISO-8601 date-times as UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET = r"\s*([Zz]|[+-]\d{2}(?::?\d{2})?)?$"
#: 2026-03-04T10:15:30.5+02:00, with a space instead of T, or without seconds.
EXTENDED = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?" + OFFSET
#: 20260304T101530.5+0200
BASIC = r"^(\d{4})(\d{2})(\d{2})[Tt](\d{2})(\d{2})(\d{2})([.,]\d+)?" + OFFSET


def iso_instant(text: Column) -> Column:
    """UTC instant of an ISO-8601 date-time, NULL for any other text.

    An offset is honoured, none means UTC. A date or a time alone is not a date-time.
    """
    t = F.trim(text)
    extended = F.when(t.rlike(EXTENDED), t).when(
        t.rlike(BASIC), F.regexp_replace(t, BASIC, "$1-$2-$3T$4:$5:$6$7$8")
    )
    plain = F.upper(F.replace(extended, F.lit(","), F.lit(".")))
    return F.regexp_replace(plain, r"([+-]\d{2})(\d{2})$", "$1:$2").try_cast("timestamp")
