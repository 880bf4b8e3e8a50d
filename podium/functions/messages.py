"""Message codecs: JSON payloads of the results and statistics topics.

Messages are ``key, value`` pairs; a Kafka source yields both as BINARY. Payloads are JSON
objects, but producers sometimes encode one twice (a JSON string holding the escaped object).
Two unwrapping rules are offered:

* ``strip`` deletes every backslash, then one double quote at the very start and one at the
  very end. It repairs half-encoded text, but damages escapes inside strings.
* ``json`` reads a value that starts with a double quote as one JSON string and parses its
  content, so escapes keep their JSON meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType, TimestampType, VariantType

# Strict JSON: no single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# Timestamps in written JSON: ISO-8601 in UTC to the millisecond.
JSON_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}
JSON_READ_OPTIONS = {**JSON_OPTIONS, "timeZone": "UTC"}

# A date, a time to the second or finer, and a zone.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
_CLOSING = "__closing"

UNWRAP_RULES = ("strip", "json")


def payload_text(col: Column) -> Column:
    """A binary (or text) message field as UTF-8 text; NULL stays NULL."""
    return col.cast("string")


def strip_wrapping(text: Column) -> Column:
    """Deletes every backslash, then one leading and one trailing double quote. Literal string
    operations, not regular expressions: the same result at a fraction of the cost."""
    unescaped = F.replace(text, F.lit("\\"), F.lit(""))
    headless = F.when(unescaped.startswith('"'), F.substring(unescaped, 2, 2**31 - 1)).otherwise(unescaped)
    tailless = F.substring(headless, F.lit(1), F.length(headless) - 1)
    return F.when(headless.endswith('"'), tailless).otherwise(headless)


def unwrap_json_string(text: Column) -> Column:
    """If the text starts with a double quote, reads it as exactly one JSON string and returns
    its content (NULL when it is not one valid string); other text is returned unchanged."""
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(StringType()), JSON_OPTIONS)
    inner = F.when(F.size(as_array) == 1, F.get(as_array, 0))
    return F.when(text.startswith('"'), inner).otherwise(text)


def unwrap(text: Column, rule: str = "strip") -> Column:
    if rule == "strip":
        return strip_wrapping(text)
    if rule == "json":
        return unwrap_json_string(text)
    raise ValueError(f"unknown unwrap rule {rule!r}; expected one of {UNWRAP_RULES}")


def parse_json(text: Column, schema: StructType) -> Column:
    """Parses text that is exactly one JSON object into a struct. Names match exactly, unknown
    fields are ignored, and absent or mistyped fields are NULL: text takes JSON strings only, a
    timestamp only a string with a full ISO-8601 instant. Other text gives NULL in every field."""
    kinds = {field.name: field.dataType for field in schema.fields}
    as_read = [StructField(name, VariantType() if isinstance(kind, (StringType, TimestampType)) else kind) for name, kind in kinds.items()]
    # A closing element follows the text inside an array. It is the second of exactly two only if
    # the text is one whole value, whatever brackets or further values the text may hold.
    array = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_CLOSING}":1}}]')), ArrayType(StructType([*as_read, StructField(_CLOSING, IntegerType())])), JSON_READ_OPTIONS)
    whole = (F.size(array) == 2) & (F.get(array, 1).getField(_CLOSING) == 1)

    def field(name: str) -> Column:
        value = F.get(array, 0).getField(name)
        if isinstance(kinds[name], (StringType, TimestampType)):
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        if isinstance(kinds[name], TimestampType):
            value = F.when(value.rlike(_INSTANT), value.try_cast("timestamp"))
        return F.when(whole, value).alias(name)

    return F.struct(*[field(name) for name in kinds])


def decode_payload(value: Column, schema: StructType, rule: str = "strip") -> Column:
    """A message value (binary or text) to a struct of ``schema``."""
    return parse_json(unwrap(payload_text(value), rule), schema)


def decode_messages(
    messages: DataFrame, schema: StructType, rule: str = "strip", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Decodes the ``value`` of each message into the top-level fields of ``schema``.

    ``keep`` names message columns (such as ``partition`` and ``offset``) to carry in front.
    Works on batch and streaming frames alike; it is a projection, so it adds no shuffle.
    """
    decoded = decode_payload(F.col("value"), schema, rule).alias("data")
    flat = [F.col(f"data.`{f.name}`").alias(f.name) for f in schema.fields]
    return messages.select(*[F.col(c) for c in keep], decoded).select(*[F.col(c) for c in keep], *flat)


def encode_keyed(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Messages keyed by ``key`` as decimal text, with a compact JSON object of ``fields`` as the
    value. NULL fields are left out, so a row with every field NULL gives ``{}``."""
    return df.select(
        F.col(f"`{key}`").cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f"`{f}`") for f in fields]), JSON_WRITE_OPTIONS).alias("value"),
    )


def encode_rows(df: DataFrame) -> DataFrame:
    """Keyless messages with the whole row as a compact JSON object, NULL columns left out and
    timestamps written in UTC to the millisecond."""
    return df.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_WRITE_OPTIONS).alias("value"),
    )
