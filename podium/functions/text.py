"""Text normalisation used by the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowercase(col: Column) -> Column:
    """Lower-cases by full Unicode rules: a final capital sigma becomes a final small sigma and
    a dotted capital I becomes ``i`` followed by a combining dot. NULL stays NULL."""
    return F.lower(col)


def trim_spaces(col: Column) -> Column:
    """Strips leading and trailing U+0020 only; tabs, newlines and no-break spaces stay, and
    all-space text becomes empty rather than NULL."""
    return F.trim(col)


def normalize_text(col: Column) -> Column:
    """Lower-case, then strip edge spaces: the silver rule for every text column."""
    return trim_spaces(lowercase(col))
