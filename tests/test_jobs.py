"""Both jobs end to end on a small hand-worked example, where they disagree on purpose: the
lake normalises and deduplicates and groups by the result's country; the stream keeps text as
is, drops athletes with a missing measure, and groups by the bio's country."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from podium.plans import lake, stream
from podium.plans.queries import final_snapshot, run_stats_stream
from podium.sources.lake import layer_path, read_layer
from podium.sources.topics import Topic
from tests.compare import same_rows, spark_rows

# Made-up athletes and results.
BIO_CSV = [
    "athlete_id,name,sex,born,height,weight,country,country_noc,description,special_notes",
    "1,A,Male,,180,80,,USA,,",
    "2,B,Male,,190,70-75,,USA,,",
    "3,C,Female,,160,50,,UKR,,",
    "4,D,Female,,,,,UKR,,",
    "5,E,Male,,170,60,,USA,,",
]
RESULTS_CSV = [
    "result_id,athlete_id,edition,edition_id,country_noc,sport,event,athlete,pos,medal,is_team_sport",
    "10,1,,,USA,Judo,,,,Gold,False",
    "10,1,,,USA,Judo,,,,Gold,False",
    '10,1,,,USA," JUDO ",,,,gold,False',
    "12,2,,,USA,Judo,,,,Gold,False",
    "13,5,,,USA,Judo,,,,Gold,False",
    "14,3,,,URS,Rowing,,,,,False",
    "15,4,,,UKR,Fencing,,,,,False",
    "16,99,,,USA,Judo,,,,Gold,True",
]
EXPECTED_BATCH = [
    ("judo", "gold", "male", "usa", 180.0, 70.0),
    ("rowing", None, "female", "urs", 160.0, 50.0),
    ("fencing", None, "female", "ukr", None, None),
]
EXPECTED_STREAM = [
    ("Judo", "Gold", "Male", "USA", 530 / 3, 220 / 3),
    (" JUDO ", "gold", "Male", "USA", 180.0, 80.0),
    ("Rowing", None, "Female", "UKR", 160.0, 50.0),
]


@pytest.fixture
def landed(spark):
    rows = [("athlete_bio/athlete_bio_00000.csv", i + 1, line) for i, line in enumerate(BIO_CSV)]
    rows += [("athlete_event_results/part_00000.csv", i + 1, line) for i, line in enumerate(RESULTS_CSV)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_lake_on_worked_example(spark, landed, scratch):
    gold = lake.run_lake(spark, landed, scratch, show=False)
    _, rows = spark_rows(gold, drop=("timestamp",))
    assert same_rows(rows, EXPECTED_BATCH) is None
    assert gold.select("timestamp").distinct().count() == 1


def test_lake_rerun_replaces_every_layer(spark, landed, scratch):
    lake.run_lake(spark, landed, scratch, show=False)
    first = {(layer, t): read_layer(spark, scratch, layer, t).count() for layer in ("bronze", "silver") for t in lake.TABLES}
    lake.run_lake(spark, landed, scratch, show=False)
    second = {(layer, t): read_layer(spark, scratch, layer, t).count() for layer in ("bronze", "silver") for t in lake.TABLES}
    assert first == second == {
        ("bronze", "athlete_bio"): 5,
        ("bronze", "athlete_event_results"): 8,
        ("silver", "athlete_bio"): 5,
        ("silver", "athlete_event_results"): 6,
    }
    assert read_layer(spark, scratch, "gold", lake.GOLD_TABLE).count() == 3


def test_lake_stops_at_first_failed_hop(spark, scratch):
    # A landing mapping that lacks the results table fails in the bronze hop.
    missing = {"athlete_bio": f"{scratch}/nowhere/athlete_bio"}
    with pytest.raises(Exception):
        lake.run_lake(spark, missing, scratch, show=False)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(layer_path(scratch, "silver", "athlete_bio"))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    assert not fs.exists(jvm_path)


def test_stream_on_worked_example(spark, landed, scratch):
    bio = lake.bronze_from_records(landed, "athlete_bio")
    results = lake.bronze_from_records(landed, "athlete_event_results")
    topic = Topic.files("athlete_event_results", f"{scratch}/topic")
    stream.publish_table(results, topic)
    _, table = run_stats_stream(spark, topic, bio, scratch)
    _, rows = spark_rows(final_snapshot(spark, table), drop=("timestamp",))
    assert same_rows(rows, EXPECTED_STREAM) is None


def test_republishing_counts_twice_but_keeps_means(spark, landed, scratch):
    bio = lake.bronze_from_records(landed, "athlete_bio")
    results = lake.bronze_from_records(landed, "athlete_event_results")
    topic = Topic.files("athlete_event_results", f"{scratch}/topic")
    stream.publish_table(results, topic)
    run_stats_stream(spark, topic, bio, scratch)
    stream.publish_table(results, topic)
    _, table = run_stats_stream(spark, topic, bio, scratch)
    _, rows = spark_rows(final_snapshot(spark, table), drop=("timestamp",))
    assert same_rows(rows, EXPECTED_STREAM) is None


def test_enrichment_multiplies_repeated_dimension_keys(spark, scratch):
    bio = spark.createDataFrame(
        [(1, "Male", "180", "80", "USA"), (1, "Male", "190", "90", "USA"), (2, "Male", "NaN", "1", "USA")],
        "athlete_id bigint, sex string, height string, weight string, country_noc string",
    )
    events = spark.createDataFrame([(1, "Judo", None), (2, "Judo", None)], "athlete_id int, sport string, medal string")
    out = stream.enriched_events(events, bio)
    assert out.count() == 3
    means = out.groupBy("sport").agg(F.avg("height").alias("h")).first().h
    assert math.isnan(means)


def test_salted_join_meets_every_pair_once(spark):
    from podium.operators.stats import heavy_keys, salted_join

    # Made-up facts where key 1 holds most rows, with exact copies, and a repeated dimension key.
    facts = spark.createDataFrame(
        [(1, i % 3, i) for i in range(200)] + [(2, 0, 1000), (2, 0, 1000), (None, 0, 1001), (3, 1, 1002)],
        "k int, g int, pos int",
    )
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k int, v string")
    hot = heavy_keys(facts, "k", 0.1)
    assert hot == [1]
    salted = salted_join(facts, dim, "k", hot, buckets=8, spread_by=["pos"])
    plain = facts.join(dim, "k")
    assert salted.columns == plain.columns
    assert same_rows(spark_rows(salted)[1], spark_rows(plain)[1]) is None
    spread = salted.where("k = 1").select(F.pmod(F.xxhash64("pos"), F.lit(8)).alias("b")).distinct().count()
    assert spread > 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lake_gold_equals_the_naive_plan(spark, data_dir, folder, scratch):
    import os

    from podium.operators.cleaning import rename_conflicts
    from podium.operators.stats import group_means, join_dimension
    from podium.plans import queries

    tables = os.path.join(data_dir, folder)
    records = queries.table(spark, tables, "landed_csv")
    gold = lake.run_lake(spark, records, scratch, show=False)
    results = lake.silver(lake.bronze_from_records(records, "athlete_event_results"))
    bio = lake.silver(lake.bronze_from_records(records, "athlete_bio"))
    naive = group_means(
        join_dimension(results, rename_conflicts(bio, results, ["athlete_id"], "bio_"), "athlete_id"),
        ["sport", "medal", "sex", "country_noc"],
        ["height", "weight"],
    )
    assert same_rows(spark_rows(gold, drop=("timestamp",))[1], spark_rows(naive)[1]) is None


def test_pinned_stamp_is_reproducible(spark, landed):
    import datetime as dt

    when = dt.datetime(2024, 7, 26, 8, 0, 0)
    results = lake.silver(lake.bronze_from_records(landed, "athlete_event_results"))
    bio = lake.silver(lake.bronze_from_records(landed, "athlete_bio"))
    gold = lake.gold_stats(results, bio, as_of=when)
    assert {r.timestamp for r in gold.collect()} == {when}


def test_final_snapshot_does_not_depend_on_batch_boundaries(spark, landed, scratch):
    from podium.sources.tables import read_table

    bio = lake.bronze_from_records(landed, "athlete_bio")
    results = lake.bronze_from_records(landed, "athlete_event_results")
    topic = Topic.files("athlete_event_results", f"{scratch}/topic")
    # Three files, published one after another; each trigger takes one file. The last file's
    # events match no validated athlete, yet its snapshot still repeats every group.
    for ids in ([10], [13, 14], [12, 15, 16]):
        stream.publish_table(results.where(F.col("result_id").isin(ids)).coalesce(1), topic)
    _, capped = run_stats_stream(spark, topic, bio, f"{scratch}/capped", max_per_trigger=1)
    _, whole = run_stats_stream(spark, topic, bio, f"{scratch}/whole")
    assert read_table(spark, capped).select("timestamp").distinct().count() == 3
    assert read_table(spark, whole).select("timestamp").distinct().count() == 1
    _, a = spark_rows(final_snapshot(spark, capped), drop=("timestamp",))
    _, b = spark_rows(final_snapshot(spark, whole), drop=("timestamp",))
    assert same_rows(a, b) is None
    assert same_rows(a, EXPECTED_STREAM) is None


def test_restart_after_a_failed_sink_redelivers_the_batch(spark, landed, scratch):
    from podium.plans.stream import stream_stats
    from podium.sources.tables import Table, read_table
    from podium.sources.topics import read_messages_batch
    from podium.streaming.sinks import fan_out, table_sink, topic_sink

    bio = lake.bronze_from_records(landed, "athlete_bio")
    results = lake.bronze_from_records(landed, "athlete_event_results")
    source = Topic.files("athlete_event_results", f"{scratch}/topic")
    stream.publish_table(results, source)
    stats_topic = Topic.files("aggregated_athlete_stats", f"{scratch}/stats_topic")
    stats_table = Table.catalog("restart_after_failure_" + scratch.rsplit("-", 1)[-1], f"{scratch}/stats_table")
    healthy = table_sink(stats_table)

    def broken(batch, batch_id):
        raise RuntimeError("database unavailable")

    checkpoint = f"{scratch}/checkpoint"
    failing = stream_stats(spark, source, bio, fan_out(topic_sink(stats_topic), broken), checkpoint, available_now=True)
    with pytest.raises(Exception):
        failing.awaitTermination()
    assert not spark.catalog.tableExists(stats_table.name)

    retry = stream_stats(spark, source, bio, fan_out(topic_sink(stats_topic), healthy), checkpoint, available_now=True)
    retry.awaitTermination()
    _, rows = spark_rows(final_snapshot(spark, stats_table), drop=("timestamp",))
    assert same_rows(rows, EXPECTED_STREAM) is None
    # At least once: the topic received the failed batch and its retry. The retry reuses the
    # batch's recorded time, so the copies are identical and a distinct drops them.
    delivered = read_messages_batch(spark, stats_topic).select("value")
    assert delivered.count() == 2 * len(EXPECTED_STREAM)
    assert delivered.distinct().count() == len(EXPECTED_STREAM)
    assert read_table(spark, stats_table).count() == len(EXPECTED_STREAM)


def test_gold_means_with_a_hot_dimension_key_equal_the_naive_plan(spark):
    from podium.operators.stats import group_means, join_dimension, means_over_join
    from podium.spec import StatsSpec

    # Made-up rows: athlete 1 has many bio copies with odd measures, athlete 2 none that parse.
    bio = spark.createDataFrame(
        [(1, "m", str(150 + i % 7), "NaN" if i == 3 else None if i % 5 == 0 else "70.5") for i in range(60)]
        + [(2, "f", "x", ""), (3, "f", "Infinity", "1"), (3, "f", "-Infinity", "2")],
        "athlete_id bigint, sex string, height string, weight string",
    )
    facts = spark.createDataFrame(
        [(1, "judo", None), (1, "judo", None), (1, "judo", "gold"), (2, "judo", None), (3, "row", None), (None, "x", None)],
        "athlete_id bigint, sport string, medal string",
    )
    spec = StatsSpec(on="athlete_id", keys=("sport", "medal", "sex"), dim_keys=("sex",), measures=("height", "weight"))
    fast = means_over_join(facts, bio, spec)
    naive = group_means(join_dimension(facts, bio, "athlete_id"), spec.keys, spec.measures)
    assert same_rows(spark_rows(fast)[1], spark_rows(naive)[1]) is None


def test_cached_dimension_gives_the_same_snapshot(spark, landed, scratch):
    from podium.plans.stream import stream_stats
    from podium.sources.tables import Table

    bio = lake.bronze_from_records(landed, "athlete_bio")
    results = lake.bronze_from_records(landed, "athlete_event_results")
    source = Topic.files("athlete_event_results", f"{scratch}/topic")
    stream.publish_table(results, source)
    table = Table.catalog("cached_dimension_" + scratch.rsplit("-", 1)[-1], f"{scratch}/table")
    sink = stream.stats_sinks(Topic.files("s", f"{scratch}/stats"), table)
    query = stream_stats(spark, source, bio, sink, f"{scratch}/ck", available_now=True, cache_dimension=True)
    query.awaitTermination()
    _, rows = spark_rows(final_snapshot(spark, table), drop=("timestamp",))
    assert same_rows(rows, EXPECTED_STREAM) is None


def test_resume_emits_nothing_without_new_records_and_continues_with_them(spark, landed, scratch):
    from podium.plans.stream import decode_events, stats_query
    from podium.sources.tables import Table, read_table
    from podium.sources.topics import read_messages
    from podium.streaming.sinks import emit_snapshots, resume

    bio = lake.bronze_from_records(landed, "athlete_bio")
    results = lake.bronze_from_records(landed, "athlete_event_results")
    source = Topic.files("athlete_event_results", f"{scratch}/topic")
    table = Table.catalog("resume_" + scratch.rsplit("-", 1)[-1], f"{scratch}/table")
    sink = stream.stats_sinks(Topic.files("s", f"{scratch}/stats"), table)
    checkpoint = f"{scratch}/ck"

    def query():
        return stats_query(decode_events(read_messages(spark, source), keep=stream.POSITION), bio)

    stream.publish_table(results.where("result_id = 10"), source)
    emit_snapshots(query(), sink, checkpoint, available_now=True).awaitTermination()
    assert read_table(spark, table).select("timestamp").distinct().count() == 1
    resume(query(), sink, checkpoint, available_now=True).awaitTermination()
    assert read_table(spark, table).select("timestamp").distinct().count() == 1
    stream.publish_table(results.where("result_id <> 10"), source)
    resume(query(), sink, checkpoint, available_now=True).awaitTermination()
    assert read_table(spark, table).select("timestamp").distinct().count() == 2
    _, rows = spark_rows(final_snapshot(spark, table), drop=("timestamp",))
    assert same_rows(rows, EXPECTED_STREAM) is None
