"""The medal counts and the comparison of both paths, and how jobs read and join their source tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from podium import __main__ as cli
from podium.operators.cleaning import normalize_strings
from podium.operators.stats import group_means
from podium.plans import queries, reports, stream
from podium.plans.sql import statement
from podium.spec import STREAM_STATS
from tests.compare import duckdb_rows, same_rows, spark_rows


def test_medals_count_each_result_once(spark):
    early, late = dt.datetime(2024, 8, 1, 23, 59), dt.datetime(2024, 8, 2, 0, 1)
    ledger = spark.createDataFrame([
        (0, 1, b"a", b"x", late, 1, "gold"), (0, 2, b"a", b"x", early, 1, "gold"),  # delivered twice
        (0, 3, None, b"y", late, 1, "silver"), (0, 4, None, b"y", late, 1, "silver"),  # two results
        (0, 4, None, b"y", late, 1, "silver"),  # written again by a retried micro-batch
        (0, 5, b"b", b"z", late, 9, "bronze"), (0, 6, b"c", b"w", late, None, "bronze"),
    ], "partition int, offset long, key binary, value binary, timestamp timestamp, athlete_id int, medal string")
    bio = spark.createDataFrame([(1, "UKR "), (1, "ukr"), (1, "POL")], "athlete_id long, country_noc string")
    _, got = spark_rows(reports.medals_by_day(ledger, bio))
    first, second = dt.date(2024, 8, 1), dt.date(2024, 8, 2)
    assert same_rows(got, [(first, "ukr", 1, 0, 0), (first, "pol", 1, 0, 0), (second, "ukr", 0, 2, 0), (second, "pol", 0, 2, 0), (second, None, 0, 0, 2)]) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compared_paths_match_each_path(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    bio, facts = (queries.table(spark, tables, name) for name in (queries.BIO, queries.RESULTS))
    both = reports.compare_paths(bio, facts).cache()
    keys = ["sport", "medal", "sex", "country_noc"]
    assert both.count() == both.select(keys).distinct().count()
    _, lake = spark_rows(both.where("lake_rows > 0").select(*keys, "lake_avg_height", "lake_avg_weight"))
    assert same_rows(lake, duckdb_rows(tables, statement("gold_avg_stats"))[1]) is None
    events = stream.decode_events(reports.encode_keyed(facts, "result_id", ["athlete_id", "sport", "medal"]))
    joined = normalize_strings(stream.enriched_events(events, bio))
    expected = group_means(joined, STREAM_STATS.keys, STREAM_STATS.measures)
    _, streamed = spark_rows(both.where("stream_rows > 0").select(*keys, "stream_avg_height", "stream_avg_weight"))
    assert same_rows(streamed, spark_rows(expected)[1]) is None
    assert both.agg(F.sum("stream_rows")).first()[0] == joined.count()
    assert both.agg(F.sum("lake_rows")).first()[0] == queries.join_results_to_bio(spark, tables).count()


def test_database_tables_are_read_in_ranges(spark, data_dir, scratch, monkeypatch):
    facts, calls = spark.read.parquet(f"{data_dir}/sf0.001/athlete_event_results.parquet"), []

    def jdbc(reader, url, table, **options):
        calls.append((url, table, options))
        return facts

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    cli.main(["--jdbc-url", "jdbc:test", "--jdbc-option", "user=reader", "publish", "--facts", "results",
              "--range-lower", "1", "--range-upper", "100000", "--topic-dir", f"{scratch}/topic"])
    assert calls == [("jdbc:test", "results", {
        "column": "result_id", "lowerBound": 1, "upperBound": 100000, "numPartitions": 10, "properties": {"user": "reader"}})]


def test_only_a_fixed_small_dimension_is_broadcast(spark, data_dir, scratch, monkeypatch):
    tables = f"{data_dir}/sf0.001"
    topic, bio = queries.topic_of(tables, "result_messages", "results"), queries.table(spark, tables, queries.BIO)
    assert stream.safe_join(spark, topic, bio, fixed=True, checkpoint=scratch) == {"broadcast_dim": True}
    assert stream.safe_join(spark, topic, bio, fixed=False, checkpoint=scratch)["hot_keys"]
    monkeypatch.setattr(stream, "dimension_fits_broadcast", lambda *_: False)
    assert stream.safe_join(spark, topic, bio, fixed=True, checkpoint=scratch)["hot_keys"]
