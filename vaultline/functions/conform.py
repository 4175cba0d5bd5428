"""Conversions of landed text values to typed warehouse values.

Landed files hold the source values as text. Each conversion returns a struct of
``value`` (NULL when invalid), ``valid`` and ``reason`` (NULL when valid), built
only from native expressions so that whole files convert in parallel.

* Ids are finite numbers of at least 0, truncated toward zero, read exactly as
  decimals (never through a binary float).
* Money is read exactly as a decimal, rounded half to even to cents, and must
  stay below 10^16 in magnitude.
* Times are ISO-8601; an offset converts to UTC, no offset means UTC.
* Text must not be NULL; the empty string is valid and values are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.functions.money import MONEY
from vaultline.functions.times import iso_instant

WIDE_DECIMAL = "decimal(38,18)"


def _result(value: Column, reason: Column) -> Column:
    return F.struct(
        F.when(reason.isNull(), value).alias("value"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def exact_number(text: Column) -> Column:
    """The number as a wide decimal. Of longer fractions the last kept digit only tells
    whether anything but zeros follows, which is all that rounding and truncating need."""
    kept = F.regexp_extract(text, r"^\s*[+-]?\d*\.\d{17}(?=\d+\s*$)", 0)
    rest = F.regexp_extract(text, r"^\s*[+-]?\d*\.\d{17}(\d+)\s*$", 1)
    exact = F.when(kept == "", text).otherwise(F.concat(kept, F.when(rest.rlike("[1-9]"), "1").otherwise("0")))
    return exact.try_cast(WIDE_DECIMAL)


def number_text(value: Column) -> Column:
    """A binary floating-point number as the shortest decimal text that stands for it."""
    short = F.format_string("%.14e", value.cast("double"))
    text = F.when(short.try_cast("double") == value.cast("double"), short).otherwise(value.cast("string"))
    plain = F.regexp_replace(text.try_cast(WIDE_DECIMAL).cast("string"), r"\.?0+$", "")
    return F.coalesce(plain, value.cast("string"))


def _is_nan(text: Column) -> Column:
    return F.lower(F.trim(text)) == "nan"


def conform_id(text: Column, nullable: bool = False) -> Column:
    """Non-negative 64-bit id; with ``nullable``, NULL and NaN give a valid NULL."""
    number = exact_number(text)
    value = number.try_cast("bigint")
    missing = text.isNull() | _is_nan(text)
    rest = (
        F.when(number.isNull(), F.concat(F.lit("not a number: "), text))
        .when(number < 0, F.concat(F.lit("negative id: "), text))
        .when(value.isNull(), F.concat(F.lit("id out of range: "), text))
    )
    empty = F.lit(None).cast("string") if nullable else F.lit("missing or NaN id")
    reason = F.when(missing, empty).otherwise(rest)
    return _result(value, reason)


def conform_money(text: Column, positive: bool = False) -> Column:
    """Exact DECIMAL(18,2) rounded half to even; ``positive`` also requires > 0."""
    number = exact_number(text)
    value = F.bround(number, 2).try_cast(MONEY)
    reason = (
        F.when(text.isNull(), F.lit("missing amount"))
        .when(number.isNull(), F.concat(F.lit("not a finite number: "), text))
        .when(value.isNull(), F.concat(F.lit("magnitude of 10^16 or more: "), text))
    )
    if positive:
        reason = reason.when(value <= 0, F.concat(F.lit("not positive after rounding: "), text))
    return _result(value, reason)


def conform_timestamp(text: Column) -> Column:
    """UTC instant of an ISO-8601 date-time, microseconds kept."""
    value = iso_instant(text)
    reason = F.when(text.isNull(), F.lit("missing time")).when(
        value.isNull(), F.concat(F.lit("unreadable time: "), text)
    )
    return _result(value, reason)


def conform_string(text: Column) -> Column:
    """Text kept exactly; only NULL is rejected."""
    return _result(text, F.when(text.isNull(), F.lit("missing text")))


def check_currency(text: Column) -> Column:
    """Currency of exactly three characters, counted before any trimming."""
    reason = F.when(text.isNull(), F.lit("missing currency")).when(
        F.char_length(text) != 3, F.concat(F.lit("currency is not three characters: '"), text, F.lit("'"))
    )
    return _result(text, reason)
