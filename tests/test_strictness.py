"""Inputs at the edge of what a landing, a topic or a message may hold, with hand-written results.
All records are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.functions.csv_records import count_fields
from podium.functions.messages import decode_payload
from podium.operators.quality import all_null, out_of_order, unmatched
from podium.sources.landed import malformed_records, parse_records
from podium.sources.notes import read_note, write_note
from podium.sources.topics import Topic, next_offset, read_messages_batch, write_messages


def test_a_hundred_header_layouts(spark):
    rows = []
    for number in range(100):
        rows += [(f"t/{number}.csv", 1, f"extra_{number},a,b"), (f"t/{number}.csv", 2, f"x,{number},b{number}"), (f"t/{number}.csv", 3, "x,y")]
    records = spark.createDataFrame(rows, "file string, line_no long, line string")
    parsed = parse_records(records, ["b", "a", "gone"], {"a": "bigint"})
    assert sorted(parsed.where("b is not null").collect()) == sorted((f"b{number}", number, None) for number in range(100))
    assert malformed_records(records).select("line_no", "fields", "expected").distinct().collect() == [(3, 2, 3)]


def test_a_field_with_many_doubled_quotes(spark):
    record = '"' + '""' * 50_000 + ',",b'
    assert spark.createDataFrame([(record,)], "line string").select(count_fields(F.col("line"))).first()[0] == 2


@pytest.mark.parametrize("rule", ["strip", "json"])
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"athlete_id":1,"sport":"Judo"}', (1, "Judo", None)),
        ('{"athlete_id":1,"sport":5}', (1, None, None)),
        ('{"athlete_id":1,"sport":{"a":1}}', (1, None, None)),
        ('{"athlete_id":1} junk', (None, None, None)),
        ('{"athlete_id":1},{"athlete_id":2}', (None, None, None)),
        ('{"athlete_id":1}] {"athlete_id":2}', (None, None, None)),
        ("[1]", (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
        ('{"timestamp":5}', (None, None, None)),
        ('{"timestamp":"2024"}', (None, None, None)),
        ('{"timestamp":"12:30"}', (None, None, None)),
        ('{"timestamp":"2024-08-01T10:00:00.500Z"}', (None, None, dt.datetime(2024, 8, 1, 10, 0, 0, 500000))),
    ],
)
def test_messages_are_typed_strictly(spark, rule, text, expected):
    schema = StructType.fromDDL("athlete_id int, sport string, timestamp timestamp")
    frame = spark.createDataFrame([(text,)], "value string")
    assert tuple(frame.select(decode_payload(F.col("value"), schema, rule).alias("data")).first()["data"]) == expected


def test_means_that_json_has_no_number_for(spark):
    frame = spark.createDataFrame([('{"mean":"NaN"}',), ('{"mean":"Infinity"}',), ('{"mean":1.5}',)], "value string")
    values = [row["data"]["mean"] for row in frame.select(decode_payload(F.col("value"), StructType.fromDDL("mean double")).alias("data")).collect()]
    assert values[0] != values[0] and values[1:] == [float("inf"), 1.5]


def test_positions_stay_unique_when_published_twice(spark, scratch):
    topic = Topic.files("t", f"{scratch}/topic")
    messages = spark.range(50).select(F.col("id").cast("string").alias("key"), F.lit("x").alias("value"))
    write_messages(messages, topic)
    write_messages(messages, topic)
    assert read_messages_batch(spark, topic).select("partition", "offset").distinct().count() == 100


def test_unmatched_splits_a_heavy_key(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    fact = spark.range(0, 40_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    dim = spark.range(0, 200).union(spark.range(0, 50)).withColumnRenamed("id", "key")
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = unmatched(fact, dim, "key")
        assert len(found.collect()) == 19_900
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_late_and_blank_rows(spark):
    rows = [(0, 1, 10), (0, 2, 30), (0, 3, 20), (0, 4, 30), (1, 1, 5), (1, 2, 4)]
    late = out_of_order(spark.createDataFrame(rows, "part int, place long, time long"), ["part"], "place", "time", block=2)
    assert sorted((row["part"], row["place"], row["latest_before"]) for row in late.collect()) == [(0, 3, 30), (1, 2, 5)]
    blank = spark.createDataFrame([(None, None), (1, None), (None, "")], "a int, b string")
    assert [row[0] for row in blank.select(all_null(blank)).collect()] == [True, False, False]


def test_offsets_go_on_after_the_noted_one_or_after_a_write_cut_short(spark, scratch):
    topic = Topic.files("t", f"{scratch}/topic")
    rows = spark.createDataFrame([(str(number), "v") for number in range(5)], "key string, value string").coalesce(1)
    offsets = lambda: sorted(row["offset"] for row in read_messages_batch(spark, topic).collect())
    write_messages(rows, topic)
    write_messages(rows.where("false"), topic)
    assert (offsets(), read_note(spark, f"{topic.path}/_next_offset")) == ([*range(5)], "5")
    write_note(spark, f"{topic.path}/_next_offset", "")  # as a writer leaves it that fails after its messages
    write_messages(rows, topic)
    assert (offsets(), next_offset(spark, topic)) == ([*range(10)], 10)
    write_note(spark, f"{topic.path}/_next_offset", "70")
    write_messages(rows, topic)
    assert offsets()[10:] == [*range(70, 75)]
