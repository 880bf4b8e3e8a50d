"""Lenient parsing of measures held as text (heights and weights).

A measure parses when its text, less surrounding white space, is a decimal number with an
optional sign, fraction, exponent and a trailing ``d`` or ``f`` type suffix, or is NaN or
Infinity (any case, so the lower-cased silver text still parses). Anything else, empty text
included, is missing. The rule is a regular expression evaluated in the JVM, so it stays in
generated code and does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Decimal number: sign, digits with optional fraction (or a bare fraction), exponent, type suffix.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?\s*$"
# Not-a-number and infinity, with an optional sign.
_SPECIAL = r"^\s*([+-]?)((?i)nan|infinity)\s*$"


def parse_measure(text: Column) -> Column:
    """Text to DOUBLE by the lenient rule; NULL where the text is missing or does not parse."""
    decimal = F.regexp_extract(text, _DECIMAL, 1)
    sign = F.regexp_extract(text, _SPECIAL, 1)
    word = F.lower(F.regexp_extract(text, _SPECIAL, 2))
    return (
        F.when(decimal != "", decimal.try_cast("double"))
        .when(word == "nan", F.lit(float("nan")))
        .when((word == "infinity") & (sign == "-"), F.lit(float("-inf")))
        .when(word == "infinity", F.lit(float("inf")))
    )


def to_measure(name: str, dtype: DataType) -> Column:
    """A column of any type as a DOUBLE measure: text by the lenient rule, numbers as they are."""
    col = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        return parse_measure(col)
    if isinstance(dtype, NumericType):
        return col.cast("double")
    return parse_measure(col.cast("string"))
