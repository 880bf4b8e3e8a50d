"""CSV records held as text, one record per value (a record may span lines inside quotes).

Fields split at commas outside double quotes; a quoted field is the text between its quotes
with each doubled quote read as one, and may hold commas, newlines and edge spaces. Unquoted
fields are taken as written. An empty field and ``""`` both give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's CSV parser with the doubled-quote escape that RFC 4180 uses.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A quoted field: a quote at the start of a field (start of the record or after a comma), then
# text in which quotes only come doubled, then the closing quote or, if it never comes, the end.
# Possessive, so that the match needs no stack however many quotes a field holds.
_QUOTED_FIELD = r'(?:^|(?<=,))"[^"]*+(?:""[^"]*+)*+(?:"|$)'


def field_names(width: int) -> list[str]:
    return [f"_c{i}" for i in range(width)]


def split_record(record: Column, width: int) -> Column:
    """The first ``width`` fields of a record as an array of text; missing fields are NULL and
    surplus fields are dropped."""
    schema = ", ".join(f"{name} STRING" for name in field_names(width))
    parsed = F.from_csv(record, schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(name) for name in field_names(width)])


def count_fields(record: Column) -> Column:
    """Number of fields in a record: one more than its commas outside quoted fields."""
    unquoted = F.regexp_replace(record, _QUOTED_FIELD, "")
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    return (commas + 1).cast("int")
