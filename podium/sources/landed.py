"""Landed CSV: turning CSV records into typed bronze tables.

Two forms of landing are read:

* a table of records ``(file, line_no, line)``: one CSV record per row, record 1 of each file
  its header. Parsing is a projection with Spark's CSV parser, so it is spread over all tasks
  whatever the size of a single file, and column types can be inferred by one aggregation;
* CSV files read with Spark's CSV reader, optionally inferring column types from the data.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.csv_records import CSV_OPTIONS, count_fields, split_record
from podium.functions.measures import parse_measure
from podium.functions.value_types import NUMBERS, common_type, value_class
from podium.operators.cleaning import quoted
from podium.operators.stats import join_small


def typed(text: Column, type_name: str) -> Column:
    """A field's text as the bronze type: whole numbers as BIGINT, booleans from True/False in
    any case; text stays exactly as written."""
    if type_name == "string":
        return text
    if type_name == "boolean":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if type_name == "double":
        return parse_measure(text)
    return text.try_cast(type_name)


def infer_types(fields: DataFrame) -> dict[str, str]:
    """The type that all values of each text column fit, from one aggregation over all rows. Only one
    number for each column comes back."""
    found = fields.agg(*[F.bit_or(value_class(quoted(name))).alias(name) for name in fields.columns]).first()
    return {name: common_type(found[name] or 0) for name in fields.columns}


def profile_columns(fields: DataFrame) -> DataFrame:
    """One row for each column of a frame of text: ``column_name``, ``classes`` (what its values are, see
    ``value_class``), ``filled``, ``missing``, ``distinct_values`` and ``numeric``.

    All columns are counted together: rows turn into one value each, and equal values collapse before
    they are shuffled. A long value is represented by a digest, so that prose isn't shuffled."""
    names = fields.columns
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), quoted(name).alias("value")) for name in names])
    values = fields.select(F.explode(entries).alias("entry")).select("entry.*")
    known = F.when(F.octet_length("value") < 64, F.col("value")).otherwise(F.sha2("value", 256))
    counts = values.groupBy("column_name", known.alias("value"), value_class(F.col("value")).alias("class")).agg(F.count("*").alias("n"))
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).cast("long")
    filled = F.col("value").isNotNull()
    found = counts.groupBy("column_name").agg(
        F.bit_or("class").alias("classes"), total(filled).alias("filled"), total(~filled).alias("missing"),
        F.count("value").alias("distinct_values"), total(F.col("class").bitwiseAND(NUMBERS) != 0).alias("numeric"))
    # A frame without rows has its columns all the same.
    every = fields.sparkSession.createDataFrame([(name,) for name in names], "column_name string")
    return every.join(F.broadcast(found), "column_name", "left").na.fill(0)


def table_records(records: DataFrame, table: str) -> DataFrame:
    """The records of the files landed for ``table`` (files under ``<table>/``)."""
    return records.where(F.col("file").startswith(f"{table}/"))


def common_header(records: DataFrame) -> list[str] | None:
    """The column names of the header that all files share, or None if they differ or there is no
    file. At most two short strings come back, whatever the number of files."""
    lines = records.where(F.col("line_no") == 1).select("line").distinct().limit(2).collect()
    if len(lines) != 1:
        return None
    return next(csv.reader([lines[0].line])) if lines[0].line else []


def parse_records(
    records: DataFrame, columns: list[str], types: Mapping[str, str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per non-header record, copies kept, with ``columns`` in that order, then the record's
    own columns named in ``keep``.

    Fields follow the header of their own file by name: a column the header lacks is NULL,
    missing trailing fields are NULL and surplus fields are dropped. ``types`` maps columns to
    Spark types; other columns keep the exact field text."""
    types = dict(types or {})
    body = records.where(F.col("line_no") > 1)
    header = common_header(records)
    if header is not None:
        parsed = body.select(split_record(F.col("line"), max(len(header), 1)).alias("_fields"), *keep)
        picked = {c: F.get("_fields", header.index(c)) if c in header else F.lit(None).cast("string") for c in columns}
    else:
        # Files disagree on the header: each record meets its own file's names, one row per file,
        # broadcast when their number allows.
        heads = records.where(F.col("line_no") == 1)
        width = heads.agg(F.max(count_fields(F.col("line")))).first()[0] or 1
        names = heads.select("file", split_record(F.col("line"), width).alias("_names")).distinct()
        parsed = join_small(body, names, "file", "left").select(split_record(F.col("line"), width).alias("_fields"), "_names", *keep)
        places = {c: F.array_position("_names", F.lit(c)).cast("int") for c in columns}
        picked = {c: F.when(place > 0, F.get("_fields", place - 1)) for c, place in places.items()}
    return parsed.select(*[typed(picked[c], types.get(c, "string")).alias(c) for c in columns], *keep)


def malformed_records(records: DataFrame) -> DataFrame:
    """Non-header records whose number of fields differs from their file's header:
    ``file, line_no, fields, expected``.

    Field counts come from a JVM-side expression. When every file has the same header, its
    count is a constant and no shuffle is needed; otherwise the header counts (one row per
    file) are broadcast to the records when their size allows, so a file holding a large share
    of the records is never gathered into one task."""
    header = common_header(records)
    body = records.where(F.col("line_no") > 1).select("file", "line_no", count_fields(F.col("line")).alias("fields"))
    if header is not None:
        counted = body.withColumn("expected", F.lit(max(len(header), 1)).cast("int"))
    else:
        heads = records.where(F.col("line_no") == 1).select("file", count_fields(F.col("line")).alias("expected"))
        counted = join_small(body, heads, "file", "inner")
    return counted.where(F.col("fields") != F.col("expected"))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema=None,
    infer_types: bool = True,
    **options: str,
) -> DataFrame:
    """Reads CSV files with a header row. Types are inferred from the data unless a schema is
    given; quoted fields may span lines and a doubled quote is read as one quote."""
    reader = spark.read.options(header="true", multiLine="true", **{k: CSV_OPTIONS[k] for k in ("quote", "escape")})
    reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer_types else "false")
    return reader.csv(path)
