"""Text cleaning expressions used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose Java lower-casing differs from Unicode simple case mapping:
# dotted capital I lower-cases to two code points, and capital sigma turns into
# final sigma at the end of a word. Mapping them first gives the simple mapping.
_FULL_MAPPING_LETTERS = "İΣ"
_SIMPLE_LOWER_FORMS = "iσ"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def simple_lower(col: Column | str) -> Column:
    """Lower-case code point by code point with Unicode simple case mapping."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, _FULL_MAPPING_LETTERS, _SIMPLE_LOWER_FORMS))


def clean_word(col: Column | str) -> Column:
    """Trim spaces, then lower-case: the staged form of types and statuses."""
    return simple_lower(trim_spaces(col))
