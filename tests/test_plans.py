"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from podium.plans import queries
from podium.sources.tables import Table, read_by_ranges
from podium.sources.topics import Topic, read_messages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_gold_counts_results_before_the_join(spark, tables):
    plan = optimized_text(queries._gold(spark, tables))
    join_at = plan.index("Join Inner")
    # The count per (athlete, sport, medal, country) and the bio sums per (athlete, sex) sit
    # below the join.
    assert "count(1) AS __results" in plan[join_at:]
    assert "AS __sum_height" in plan[join_at:]


@pytest.mark.parametrize(
    "name",
    ["_gold", "join_results_to_bio", "unmatched_stream_events", "decode_result_messages_json", "malformed_landed_records",
     "current_stats_from_history", "coerce_bio_measures"],
)
def test_no_python_in_the_plan(spark, tables, name):
    df = getattr(queries, name)(spark, tables)
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def read_schema(df) -> str:
    text = plan_text(df)
    return text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]


def test_orphans_need_only_the_athletes_ids(spark, tables):
    text = plan_text(queries.orphan_event_results(spark, tables))
    assert "ReadSchema: struct<athlete_id:bigint>" in text


def test_message_decoding_reads_only_needed_columns(spark, tables):
    schema = read_schema(queries.decode_result_messages_json(spark, tables))
    assert schema == "struct<value:binary,partition:int,offset:bigint>"


def test_grouped_means_read_only_needed_bio_columns(spark, tables):
    from podium.operators.stats import group_means

    bio = queries.validated_athlete_bio(spark, tables)
    schema = read_schema(group_means(bio, ["sex"], ["height"]))
    assert schema == "struct<sex:string,height:string,weight:string>"


def test_kafka_topic_is_wired_but_needs_its_connector(spark):
    # Made-up endpoint; nothing is contacted because the connector is not on the classpath.
    topic = Topic.kafka("athlete_event_results", "broker.invalid:9092", **{"kafka.sasl.jaas.config": "secret"})
    assert "secret" not in repr(topic)
    with pytest.raises(Exception, match="(?i)kafka"):
        read_messages(spark, topic, max_per_trigger=5)


def test_jdbc_table_hides_its_properties():
    table = Table.jdbc("jdbc:mysql://db.invalid:3306/x", "athlete_bio", user="u", password="made-up")
    assert "made-up" not in repr(table)


def test_catalog_ranges_push_each_range_to_the_scan(spark, tables, scratch):
    from podium.sources.tables import overwrite_table

    stored = Table.catalog("ranges_plan_check", f"{scratch}/t")
    overwrite_table(queries.table(spark, tables, "athlete_bio"), stored)
    df = read_by_ranges(spark, stored, "athlete_id", 1, 1_000_000, 10)
    text = plan_text(df)
    assert text.count("PushedFilters") >= 10


def test_stream_join_plans_follow_the_choice(spark, tables):
    from podium.plans import stream
    from podium.sources.topics import read_messages_batch

    messages = read_messages_batch(spark, queries.topic_of(tables, "result_messages", "athlete_event_results"))
    events = stream.decode_events(messages, keep=stream.POSITION)
    bio = queries.table(spark, tables, "athlete_bio")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast = plan_text(stream.stats_query(events, bio, broadcast_dim=True))
        salted = plan_text(stream.stats_query(events, bio, hot_keys=[100001]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in broadcast and "SortMergeJoin" not in broadcast
    assert "SortMergeJoin" in salted and "__bucket" in salted
