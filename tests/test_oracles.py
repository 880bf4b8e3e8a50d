"""Each query with a result statement beside it returns the same rows as that statement run
in DuckDB over the same tables, at sf0.01 and on the odd tables (nulls, copies, repeated keys).
The computation time is the one column the statements leave out."""

from __future__ import annotations

import os

import pytest

from podium.plans import queries
from podium.plans.sql import STAMPED, statement, statement_names
from tests.compare import duckdb_rows, same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statement_names())
def test_query_matches_statement(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, tables)
    drop = ("timestamp",) if name in STAMPED else ()
    cols, actual = spark_rows(df, drop)
    ecols, expected = duckdb_rows(tables, statement(name))
    assert cols == ecols
    assert same_rows(actual, expected) is None, same_rows(actual, expected)
    if name in STAMPED:
        assert df.select("timestamp").distinct().count() == 1


def test_stream_job_spreads_heavy_athletes_found_in_the_facts(spark, data_dir, scratch):
    """With the dimension over the broadcast limit, the job finds heavy athletes in the facts it
    publishes and spreads them; the final snapshot is unchanged."""
    from podium.plans import stream
    from podium.sources.topics import Topic

    tables = os.path.join(data_dir, "sf0.01")
    facts = queries.table(spark, tables, "athlete_event_results")
    topic = Topic.files("athlete_event_results", f"{scratch}/results")
    stream.publish_table(facts, topic)
    bio = queries.table(spark, tables, "athlete_bio")
    _, stats_table = queries.run_stats_stream(spark, topic, bio, scratch, hot_from=facts, broadcast_limit=0)
    _, actual = spark_rows(queries.final_snapshot(spark, stats_table), drop=("timestamp",))
    _, expected = duckdb_rows(tables, statement("athlete_stats_stream_job"))
    assert same_rows(actual, expected) is None
