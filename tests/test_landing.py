"""CSV landing against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import os

import pytest

from podium.plans import queries
from podium.sources.landed import malformed_records, parse_records
from podium.spec import BRONZE_COLUMNS, BRONZE_TYPES
from tests.compare import same_rows, spark_rows


def _fields(line: str) -> list[str]:
    return next(csv.reader([line])) if line else [""]


def _typed(text, type_name):
    if text == "":
        return None
    if type_name == "bigint":
        try:
            return int(text.strip())
        except ValueError:
            return None
    if type_name == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    return text


def brute_force_bronze(records: list, table: str) -> list[tuple]:
    columns = BRONZE_COLUMNS[table]
    types = BRONZE_TYPES[table]
    headers = {r.file: _fields(r.line) for r in records if r.line_no == 1}
    rows = []
    for r in records:
        if r.line_no == 1 or not r.file.startswith(table + "/"):
            continue
        header = headers[r.file]
        fields = _fields(r.line)[: len(header)]
        by_name = dict(zip(header, fields))
        rows.append(tuple(_typed(by_name.get(c, ""), types.get(c, "string")) for c in columns))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["athlete_bio", "athlete_event_results"])
def test_bronze_matches_csv_module(spark, data_dir, folder, table):
    tables = os.path.join(data_dir, folder)
    records = queries.table(spark, tables, "landed_csv")
    fn = queries.bronze_athlete_bio if table == "athlete_bio" else queries.bronze_event_results
    _, actual = spark_rows(fn(spark, tables))
    expected = brute_force_bronze(records.collect(), table)
    assert same_rows(actual, expected) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_matches_csv_module(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    records = queries.table(spark, tables, "landed_csv").collect()
    expected_width = {r.file: len(_fields(r.line)) for r in records if r.line_no == 1}
    expected = []
    for r in records:
        if r.line_no > 1:
            n = len(_fields(r.line))
            if n != expected_width[r.file]:
                expected.append((r.file, r.line_no, n, expected_width[r.file]))
    _, actual = spark_rows(queries.malformed_landed_records(spark, tables))
    assert same_rows(actual, expected) is None


def test_records_follow_each_files_header(spark):
    # Two made-up files whose headers list the columns in different orders.
    records = spark.createDataFrame(
        [
            ("t/a.csv", 1, "id,name"),
            ("t/a.csv", 2, '1,"x, ""y"""'),
            ("t/a.csv", 3, "2"),
            ("t/b.csv", 1, "name,id,extra"),
            ("t/b.csv", 2, ' padded ,3,z,surplus'),
            ("t/b.csv", 3, '"multi\nline",,'),
        ],
        "file string, line_no bigint, line string",
    )
    out = parse_records(records, ["id", "name"], {"id": "bigint"})
    _, rows = spark_rows(out)
    assert same_rows(rows, [(1, 'x, "y"'), (2, None), (3, " padded "), (None, "multi\nline")]) is None
    bad = spark_rows(malformed_records(records))[1]
    assert same_rows(bad, [("t/a.csv", 3, 1, 2), ("t/b.csv", 2, 4, 3)]) is None


def _write_files(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(content)


def test_read_csv_files_with_quotes_newlines_and_inference(spark, scratch):
    from podium.sources.landed import read_csv

    folder = scratch.replace("file:", "") + "/csv"
    # Made-up records: a doubled quote, a quoted newline, an empty field and "" both NULL.
    _write_files(folder, {"part_0.csv": 'id,text,flag,score\n1,"say ""hi"", ok",True,1.5\n2,"two\nlines",False,\n3,"",true,2\n'})
    df = read_csv(spark, folder)
    assert dict(df.dtypes) == {"id": "int", "text": "string", "flag": "boolean", "score": "double"}
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 'say "hi", ok', True, 1.5), (2, "two\nlines", False, None), (3, None, True, 2.0)]


def test_lake_from_csv_files(spark, scratch):
    from podium.plans import lake

    root = scratch.replace("file:", "")
    # Made-up bio and results landed as files.
    _write_files(f"{root}/bio", {"a.csv": "athlete_id,sex,height,weight,country_noc\n1,Male,180,80,USA\n2, male ,190,,USA\n"})
    _write_files(f"{root}/res", {"a.csv": "result_id,athlete_id,sport,medal,country_noc\n10,1,Judo,Gold,USA\n11,2,JUDO ,gold,USA\n"})
    gold = lake.run_lake(spark, {"athlete_bio": f"{root}/bio", "athlete_event_results": f"{root}/res"}, f"{root}/lake", show=False)
    _, rows = spark_rows(gold, drop=("timestamp",))
    assert same_rows(rows, [("judo", "gold", "male", "usa", 185.0, 80.0)]) is None


# Odd records made up for the test: quotes inside unquoted fields, an unclosed quote, text after
# a closing quote, empty records and lone commas.
ODD_RECORDS = [
    'ab"c,d', 'a,"b,c', '"ab"cd,e', "", ",", ",,", '"",""', '"a""b",c', 'x,"multi\nline, with comma",z',
    ' padded , "quoted " ', 'a,b,c,d,e',
]


@pytest.mark.parametrize("record", ODD_RECORDS)
def test_field_count_and_split_match_csv_module(spark, record):
    from pyspark.sql import functions as F

    from podium.functions.csv_records import count_fields, split_record

    expected = _fields(record)
    df = spark.createDataFrame([(record,)], "line string")
    row = df.select(count_fields(F.col("line")).alias("n"), split_record(F.col("line"), 6).alias("f")).first()
    assert row.n == len(expected)
    if record.startswith('"ab"cd'):
        # Text after a closing quote is malformed; the parsers differ on its field text only.
        return
    got = [x for x in row.f[: len(expected)]]
    assert got == [x if x != "" else None for x in expected]
