"""Types inferred by a merged aggregate, against Spark's CSV reader and plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from podium.functions.csv_records import CSV_OPTIONS
from podium.functions.value_types import common_type, value_class
from podium.plans import lake, queries
from podium.sources.landed import infer_types, profile_columns, table_records
from podium.spec import BRONZE_COLUMNS
from tests.test_landing import _fields


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", lake.TABLES)
def test_types_equal_the_csv_readers(spark, data_dir, scratch, folder, table):
    records = queries.table(spark, os.path.join(data_dir, folder), "landed_csv")
    own = table_records(records, table)
    for number, name in enumerate(sorted(row.file for row in own.select("file").distinct().collect())):
        own.where(F.col("file") == name).coalesce(1).sortWithinPartitions("line_no").select("line").write.text(f"{scratch}/{number}")
    reader = spark.read.options(header="true", inferSchema="true", multiLine="true", recursiveFileLookup="true", quote=CSV_OPTIONS["quote"], escape=CSV_OPTIONS["escape"])
    assert lake.bronze_from_records(records, table, infer=True).dtypes == reader.csv(scratch).dtypes


def test_bronze_with_inferred_types_keeps_every_record(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    bronze = queries.bronze_inferred_types(spark, tables)
    assert bronze.count() == table_records(queries.table(spark, tables, "landed_csv"), queries.RESULTS).where("line_no > 1").count()
    assert dict(bronze.dtypes)["is_team_sport"] == "boolean"


VALUES = {
    "int": ["1", "-7", "+007", None], "bigint": ["1", "2147483648"], "decimal(38,0)": ["9223372036854775808", "5"], "double": ["1", "2.5", "NaN", " 182 "],
    "date": ["2024-02-29"], "timestamp": ["2024-02-29", "2024-02-28 23:59:59", "2024-02-28T00:00:00"], "boolean": ["True", "false"],
    "string": [None], "text": ["1", "true"], "no day": ["2023-02-29"], "no time": ["2024-02-28 24:00:00"], "broken": ["5\n", "x"], "empty": [""], "long": ["1" * 39]}


def test_each_type_has_its_values(spark):
    height = max(map(len, VALUES.values()))
    rows = [tuple((values * height)[place] for values in VALUES.values()) for place in range(height)]
    names = list(VALUES)
    frame = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in names))
    found = infer_types(frame)
    assert found == {name: "double" if name == "long" else name if name in names[:7] else "string" for name in names}


def test_classes_merge_in_any_split(spark):
    values = spark.createDataFrame([(value,) for own in VALUES.values() for value in own], "value string")
    classes = [row[0] for row in values.select(value_class(F.col("value"))).collect()]
    whole = 0
    for one in classes:
        whole |= one
    halves = [values.where(f"coalesce(length(value), 0) % 2 = {half}").agg(F.bit_or(value_class(F.col("value")))).first()[0] for half in (0, 1)]
    assert common_type(halves[0] | halves[1]) == common_type(whole) == "string" and halves[0] | halves[1] == whole


def _real(text):
    found = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?", text, re.ASCII)
    try:
        return bool(found) and bool(dt.datetime.fromisoformat(f"{found[1]} {found[2] or '00:00:00'}"))
    except ValueError:
        return False


def _kind(values):
    number = r"\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|nan|infinity)\s*"
    fits = {
        "bigint": lambda text: re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(number, text, re.ASCII | re.IGNORECASE),
        "timestamp": _real,
        "boolean": lambda text: text.lower() in ("true", "false")}
    kinds = [name for name, fit in fits.items() if values and all(map(fit, values))]
    return kinds[0] if kinds else "string", sum(1 for text in values if fits["double"](text))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_matches_plain_counts(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    records = queries.table(spark, tables, "landed_csv").collect()
    headers = {row.file: _fields(row.line) for row in records if row.line_no == 1}
    expected = set()
    for table in lake.TABLES:
        rows = [dict(zip(headers[row.file], _fields(row.line))) for row in records if row.line_no > 1 and row.file.startswith(f"{table}/")]
        for name in BRONZE_COLUMNS[table]:
            values = [row[name] for row in rows if row.get(name)]
            kind, numeric = _kind(values)
            expected.add((table, name, kind, len(values), len(rows) - len(values), len(set(values)), numeric))
    found = queries.profile_landed_columns(spark, tables)
    assert {tuple(row) for row in found.collect()} == expected and len(expected) == found.count() == 21


def test_profile_of_no_rows(spark):
    found = profile_columns(spark.createDataFrame([], "a string, b string")).collect()
    assert sorted(tuple(row) for row in found) == [("a", 0, 0, 0, 0, 0), ("b", 0, 0, 0, 0, 0)]
