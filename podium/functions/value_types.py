"""The type that a column of text fits, found by an aggregate that can be merged.

Every value belongs to one class, the narrowest it fits, and every class is one bit. The classes of any
number of values are the union of their bits, so they are found in one partial aggregation, whatever the
order and the split of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.measures import parse_measure

INT, LONG, WHOLE, DOUBLE, DATE, TIMESTAMP, BOOLEAN, TEXT = (1 << bit for bit in range(8))
NUMBERS = INT | LONG | WHOLE | DOUBLE

_WHOLE = r"^[+-]?[0-9]+\z"
#: More digits than this are kept as a DOUBLE.
_DIGITS = 38
_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
_TIME = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def value_class(text: Column) -> Column:
    """The class of one value as its bit; 0 for a null. Whole numbers are told apart by size; a date is a
    real day written ``YYYY-MM-DD``, a timestamp the same with a space or ``T`` and ``HH:MM:SS``."""
    whole, real_day = text.rlike(_WHOLE), F.regexp_extract(text, _DAY, 1).try_cast("date").isNotNull()
    return (
        F.when(text.isNull(), 0)
        .when(whole & text.try_cast("int").isNotNull(), INT)
        .when(whole & text.try_cast("long").isNotNull(), LONG)
        .when(whole & (F.length(F.regexp_replace(text, "^[+-]?0*", "")) <= _DIGITS), WHOLE)
        .when(parse_measure(text).isNotNull(), DOUBLE)
        .when(text.rlike(_DAY + r"\z") & real_day, DATE)
        .when(text.rlike(_DAY + _TIME) & real_day, TIMESTAMP)
        .when(F.lower(text).isin("true", "false"), BOOLEAN)
        .otherwise(TEXT)
    )


def common_type(classes: int) -> str:
    """The narrowest Spark type that holds values of all these classes; text if there is none, and if
    there are no values."""
    for only, name in ((INT, "int"), (INT | LONG, "bigint"), (INT | LONG | WHOLE, f"decimal({_DIGITS},0)"), (NUMBERS, "double"), (DATE, "date"), (DATE | TIMESTAMP, "timestamp"), (BOOLEAN, "boolean")):
        if classes and classes | only == only:
            return name
    return "string"
