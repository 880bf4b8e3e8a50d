"""Layers that are replaced whole, and silver tables that grow file by file."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.plans import increments, lake, queries
from podium.sources.lake import read_layer, table_parts, write_layer
from podium.sources.landed import table_records
from tests.compare import same_rows, spark_rows


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    write_layer(spark.range(5), scratch, "gold", "numbers")
    earlier = read_layer(spark, scratch, "gold", "numbers")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken by the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken by the test"):
        write_layer(broken, scratch, "gold", "numbers")
    assert read_layer(spark, scratch, "gold", "numbers").count() == 5
    write_layer(spark.range(3), scratch, "gold", "numbers")
    assert read_layer(spark, scratch, "gold", "numbers").count() == 3 and earlier.count() == 5


def _several_files(records, files):
    """The landed records dealt to several files of each table, headers repeated, with a file of headers alone."""
    name = F.concat(F.split("file", "/")[0], F.lit("/"))
    body = records.where("line_no > 1").withColumn("file", F.concat(name, (F.col("line_no") % files).cast("string")))
    heads = records.where("line_no = 1").withColumn("file", F.explode(F.transform(F.sequence(F.lit(0), F.lit(files)), lambda number: F.concat(name, number.cast("string")))))
    return heads.unionByName(body)


@pytest.mark.parametrize("most", [64, 2])
def test_loads_add_up_to_one_load_of_all(spark, data_dir, scratch, monkeypatch, most):
    monkeypatch.setattr(increments, "MOST_PARTS", most)
    records = _several_files(queries.table(spark, os.path.join(data_dir, "odd"), "landed_csv"), 3).persist()
    table = "athlete_event_results"
    early = increments.load_landed(spark, records.where(~F.col("file").endswith("2")), scratch, table)
    assert early.count() == 3
    loads = {row.file: row for row in increments.load_landed(spark, records, scratch, table).collect()}
    assert sorted(loads) == [f"{table}/{number}" for number in range(4)]
    seen = set()
    for file in (f"{table}/0", f"{table}/1", f"{table}/3", f"{table}/2"):  # the order in which they were loaded
        rows = Counter(map(tuple, lake.normalize_strings(lake.bronze_from_records(records.where(F.col("file") == file), table)).collect()))
        known = sum(count for row, count in rows.items() if row in seen)
        added = len(rows.keys() - seen)
        assert tuple(loads[file])[2:] == (rows.total(), added, known, rows.total() - added - known)
        seen |= rows.keys()
    parts = table_parts(spark, scratch, "silver", table)
    assert increments.load_landed(spark, records, scratch, table).count() == 4 and table_parts(spark, scratch, "silver", table) == parts
    _, whole = spark_rows(lake.silver(lake.bronze_from_records(records, table)))
    assert same_rows(spark_rows(read_layer(spark, scratch, "silver", table))[1], whole) is None


def test_many_waiting_files_take_few_loads(spark, scratch):
    """Made-up landed files, each with a row of its own twice, one of the file before and one of all."""
    table = "athlete_bio"
    lines = lambda number: ["athlete_id,name", f"{number},New", f"{number},new ", f"{number - 1},new", "99,Every"]
    names = [f"{table}/{number}{'X' if number % 2 else 'x'}.csv" for number in range(1, 10)]
    records = [(name, place, line) for number, name in enumerate(names, 1) for place, line in enumerate(lines(number), 1)]
    loads = increments.load_landed(spark, spark.createDataFrame(records, "file string, line_no long, line string"), scratch, table)
    wanted = [(table, name, 4, *((3, 0, 1) if name == names[0] else (1, 2, 1))) for name in names]
    assert sorted(map(tuple, loads.collect())) == wanted
    assert len(table_parts(spark, scratch, "silver", table)) == 5
    assert read_layer(spark, scratch, "silver", table).count() == 11


def test_rows_with_equal_fingerprints_are_compared(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "b", 5)], f"a int, b string, {increments._PRINT} long")
    held = spark.createDataFrame([(1, None), (3, "c")], "a int, b string")
    own = held.withColumn(increments._PRINT, F.xxhash64("a", "b")).first()[increments._PRINT]
    rows = rows.withColumn(increments._PRINT, F.lit(own))
    found = increments._new_rows(rows, held, rows.select(increments._PRINT))
    assert [(row.a, row.b) for row in found.collect()] == [(2, "b")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_load_accounts_for_every_file(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    records = queries.table(spark, tables, "landed_csv")
    found = queries.incremental_lake_load(spark, tables)
    assert found.columns == ["table_name", "file", "landed", "added", "known", "repeated"]
    for row in found.collect():
        own = table_records(records, row.table_name)
        assert row.landed == own.where("line_no > 1").count() == row.added + row.known + row.repeated
        assert row.added == lake.silver(lake.bronze_from_records(own, row.table_name)).count() and row.known == 0
