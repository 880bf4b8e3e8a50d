"""Queries without a result statement, each against an exact property of its output."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.functions.messages import decode_payload
from podium.plans import queries
from podium.spec import STATS_COLUMNS, STATS_SCHEMA
from tests.compare import same_rows, spark_rows


def row_key(row) -> tuple:
    """A hashable row where NaN equals NaN."""
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_preview_rows_come_from_the_table(spark, tables):
    preview = [row_key(r) for r in queries.preview_layer(spark, tables).collect()]
    table = Counter(row_key(r) for r in queries.table(spark, tables, "athlete_bio").collect())
    assert len(preview) == min(20, sum(table.values()))
    for row, n in Counter(preview).items():
        assert table[row] >= n


def test_gold_messages_parse_back_to_gold(spark, tables):
    messages = queries.encode_gold_messages(spark, tables)
    assert messages.columns == ["key", "value"]
    assert messages.where(F.col("key").isNotNull()).count() == 0
    back = messages.select(decode_payload(F.col("value"), STATS_SCHEMA, "json").alias("d")).select("d.*")
    gold = queries._gold(spark, tables)
    # The stamp differs between the two evaluations; everything else must come back exactly.
    _, got = spark_rows(back, drop=("timestamp",))
    _, want = spark_rows(gold, drop=("timestamp",))
    assert same_rows(got, want, rel=0.0) is None


def test_database_holds_every_gold_row_twice(spark, tables):
    appended = queries.append_stats_to_database(spark, tables)
    assert appended.columns == STATS_COLUMNS
    counts = Counter(row_key(r) for r in appended.collect())
    assert set(counts.values()) == {2}
    assert appended.select("timestamp").distinct().count() == 1
    _, once = spark_rows(appended.dropDuplicates(), drop=("timestamp",))
    _, gold = spark_rows(queries._gold(spark, tables), drop=("timestamp",))
    assert same_rows(once, gold) is None


def test_streams_over_an_empty_topic_return_no_rows(spark, data_dir, scratch):
    from podium.plans.queries import final_snapshot, run_stats_stream
    from podium.sources.topics import Topic

    topic = Topic.files("athlete_event_results", f"{scratch}/empty_topic")
    spark.createDataFrame([], "key binary, value binary").write.parquet(topic.path)
    bio = queries.table(spark, os.path.join(data_dir, "sf0.001"), "athlete_bio")
    _, stats_table = run_stats_stream(spark, topic, bio, scratch)
    assert final_snapshot(spark, stats_table).count() == 0
