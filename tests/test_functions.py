"""Edge values of the column functions, each against its stated result."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from podium.functions.measures import parse_measure
from podium.functions.messages import decode_payload, encode_keyed, encode_rows
from podium.functions.text import normalize_text

MEASURES = [
    ("180", 180.0), (" 72.5 ", 72.5), ("1e2", 100.0), ("0", 0.0), ("-5", -5.0), ("180d", 180.0),
    ("65.5F", 65.5), (".5", 0.5), ("7.", 7.0), ("+3", 3.0), ("\t182\n", 182.0),
    ("", None), ("   ", None), ("70-75", None), ("72,5", None), ("1_80", None), ("6 ft 1", None),
    ("65kg", None), ("183cm", None), ("n/a", None), ("d", None), ("1e", None), (None, None),
    ("NaN", "nan"), ("nan", "nan"), ("Infinity", math.inf), ("-Infinity", -math.inf), ("infinity", math.inf),
]


@pytest.mark.parametrize("text,expected", MEASURES)
def test_parse_measure(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_measure(F.col("t")).alias("v")).first().v
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


TEXT = [
    (" A ", "a"), ("   ", ""), ("\tA\n", "\ta\n"), (" A ", " a "),
    ("İ", "i̇"), ("ΟΔΟΣ", "οδος"), ("ΣΟΦΙΑ", "σοφια"), ("  Male ", "male"), (None, None),
]


@pytest.mark.parametrize("text,expected", TEXT)
def test_normalize_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(normalize_text(F.col("t")).alias("v")).first().v
    assert got == expected


SCHEMA = StructType([StructField("id", IntegerType()), StructField("s", StringType())])
# Payloads made up for the test: valid, double-encoded, escaped, mistyped, half-encoded, junk.
PAYLOADS = [
    ('{"id": 1, "s": "a"}', (1, "a"), (1, "a")),
    ('"{\\"id\\": 1, \\"s\\": \\"a\\"}"', (1, "a"), (1, "a")),
    ('{"id": 2, "s": "a\\"b"}', (None, None), (2, 'a"b')),
    ('{"id": 3, "s": "\\u00e9"}', (3, "u00e9"), (3, "é")),
    ('{"id": 4, "s": "a\\nb"}', (4, "anb"), (4, "a\nb")),
    ('{"id":"5","s":"a"}', (None, "a"), (None, "a")),
    ('{"id":3000000000,"s":"a"}', (None, "a"), (None, "a")),
    ('"{"id":9,"s":"a"}"', (9, "a"), (None, None)),
    ('{\\"id\\":9,\\"s\\":\\"a\\"}', (9, "a"), (None, None)),
    ('{"id":6}', (6, None), (6, None)),
    ('{"ID":7,"s":"x"}', (None, "x"), (None, "x")),
    ("junk", (None, None), (None, None)),
    ('[{"id":8}]', (None, None), (None, None)),
    ('{"id":8,"s":', (None, None), (None, None)),
    ("", (None, None), (None, None)),
    (None, (None, None), (None, None)),
]


@pytest.mark.parametrize("payload,stripped,json_rule", PAYLOADS)
def test_decode_rules(spark, payload, stripped, json_rule):
    df = spark.createDataFrame([(payload,)], "v string")
    for rule, expected in (("strip", stripped), ("json", json_rule)):
        row = df.select(decode_payload(F.col("v"), SCHEMA, rule).alias("d")).first().d
        got = (None, None) if row is None else (row.id, row.s)
        assert got == expected, rule


def test_encode_keyed_leaves_out_nulls(spark):
    df = spark.createDataFrame(
        [(10, 1, "Judo", "Gold"), (11, None, 'say "hi"\\', None), (12, None, None, None), (13, 2, "é\n", "x")],
        "result_id bigint, athlete_id bigint, sport string, medal string",
    )
    rows = encode_keyed(df, "result_id", ["athlete_id", "sport", "medal"]).collect()
    assert [tuple(r) for r in rows] == [
        ("10", '{"athlete_id":1,"sport":"Judo","medal":"Gold"}'),
        ("11", '{"sport":"say \\"hi\\"\\\\"}'),
        ("12", "{}"),
        ("13", '{"athlete_id":2,"sport":"é\\n","medal":"x"}'),
    ]


def test_encode_rows_round_trips(spark):
    from podium.spec import STATS_SCHEMA

    when = dt.datetime(2024, 1, 1, 1, 2, 3, 123456)
    df = spark.createDataFrame(
        [("judo", None, "male", "usa", 180.5, 1.23456789e7, when), ("x", "gold", None, None, None, float("nan"), when)],
        STATS_SCHEMA,
    )
    messages = encode_rows(df)
    assert messages.where(F.col("key").isNotNull()).count() == 0
    first = messages.first().value
    assert first == (
        '{"sport":"judo","sex":"male","country_noc":"usa","avg_height":180.5,'
        '"avg_weight":1.23456789E7,"timestamp":"2024-01-01T01:02:03.123Z"}'
    )
    back = messages.select(decode_payload(F.col("value"), STATS_SCHEMA, "json").alias("d")).select("d.*").collect()
    cut = when.replace(microsecond=123000)
    assert back[0] == ("judo", None, "male", "usa", 180.5, 1.23456789e7, cut)
    assert back[1][:5] == ("x", "gold", None, None, None) and math.isnan(back[1][5]) and back[1][6] == cut
