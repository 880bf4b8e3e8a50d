"""Stored topics streamed in steps, and snapshots that reach every sink once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from podium.plans import delivery, queries
from podium.sources.notes import read_note, write_note
from podium.sources.replay import replay_messages
from podium.spec import MESSAGE_SCHEMA
from tests.compare import same_rows, spark_rows


def _run(spark, path, checkpoint, seen, stop_after=None, **steps):
    """Streams the stored messages, noting every micro-batch's records; stops after some of them if told to."""

    def note(batch, batch_id):
        if stop_after is not None and len(seen) >= stop_after:
            raise RuntimeError("stopped by the test")
        seen.append([(row.partition, row.offset) for row in batch.select("partition", "offset").collect()])

    query = replay_messages(spark, path, **steps).writeStream.foreachBatch(note).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    except Exception:
        assert stop_after is not None
    finally:
        query.stop()


def test_one_file_makes_many_micro_batches(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001", "result_messages.parquet")
    every = sorted((row.partition, row.offset) for row in spark.read.parquet(path).select("partition", "offset").collect())
    seen = []
    _run(spark, path, scratch, seen, stop_after=2, step=100)
    assert len(seen) == 2
    _run(spark, path, scratch, seen, step=100)  # goes on within the file
    assert len(seen) > 4 and all(len(batch) <= 200 for batch in seen)
    assert sorted(record for batch in seen for record in batch) == every
    _run(spark, path, scratch, seen, step=100)  # a clean stop leaves nothing to repeat
    assert sum(map(len, seen)) == len(every)


def test_files_may_be_added_between_starts(spark, scratch):
    # Made-up messages, in two files.
    rows = lambda low, high: [(None, b"{}", "t", number % 2, number // 2, dt.datetime(2024, 1, 1), 0) for number in range(low, high)]
    path, seen = f"{scratch}/topic", []
    for low, high in ((0, 40), (40, 90)):
        spark.createDataFrame(rows(low, high), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        _run(spark, path, f"{scratch}/checkpoint", seen, step=10)
    assert sorted(record for batch in seen for record in batch) == sorted((number % 2, number // 2) for number in range(90))


def test_notes_are_replaced_whole(spark, scratch):
    assert read_note(spark, f"{scratch}/note") is None
    for text in ("one", "zwei é\n", ""):
        write_note(spark, f"{scratch}/note", text)
        assert read_note(spark, f"{scratch}/note") == text


def test_failures_between_and_within_writes_repeat_nothing(spark, data_dir, scratch):
    """The job fails between the writes, after a part of the table's rows, and before a note is completed."""
    tables = os.path.join(data_dir, "sf0.001")
    path, bio = f"{tables}/result_messages.parquet", queries.table(spark, tables, queries.BIO)
    to = delivery.delivery_in(scratch)
    between = delivery.failing_at(0, 2)
    starts = delivery.until_done(lambda: delivery.deliver_stats(spark, path, bio, to, between), 3)
    assert starts == 3
    days = queries.table(spark, tables, "result_messages").select(F.to_date("timestamp")).distinct().count()
    held = [spark_rows(rows(spark, place), drop=("timestamp",))[1] for rows, place in ((delivery.topic_rows, to.topic), (delivery.table_rows, to.table))]
    assert same_rows(*held, rel=0.0) is None and len(held[0]) == len({(*row[:4], row[-1]) for row in held[0]})
    assert {row[-1] for row in held[0]} == set(range(days))
    delivery.deliver_stats(spark, path, bio, to)
    assert delivery.table_rows(spark, to.table).count() == len(held[1])
    current = delivery.current_stats(spark, to)
    assert same_rows(spark_rows(current)[1], spark_rows(delivery.table_rows(spark, to.table).where(F.col("batch_id") == days - 1))[1], rel=0.0) is None
    assert len(current.inputFiles()) <= 8 < len(delivery.table_rows(spark, to.table).inputFiles())


def test_a_partly_written_micro_batch_is_completed(spark, scratch):
    from podium.streaming.sinks import delivered_once

    batch = spark.createDataFrame([(number % 7 or None, number) for number in range(20)], "a int, b int")
    there = []

    def send(rows, batch_id):
        new = [tuple(row) for row in rows.collect()]
        there.extend(new[:8] if not there else new)
        if len(there) == 8:
            raise RuntimeError("stopped by the test")

    held = lambda spark, batch_id, since: spark.createDataFrame(there, "a int, b int") if there else None
    sink = delivered_once(send, f"{scratch}/note", held, ["a", "b"])
    with pytest.raises(RuntimeError):
        sink(batch, 4)
    sink(batch, 4)
    sink(batch, 4)
    assert sorted(there, key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_history_of_a_topic_in_several_files_has_every_day(spark, data_dir, scratch, monkeypatch):
    """Also if the dimension is too large to be shipped to every task."""
    from podium.plans import stream

    tables = os.path.join(data_dir, "sf0.001")
    queries.table(spark, tables, "result_messages").repartition(2).write.parquet(f"{scratch}/result_messages.parquet")
    queries.table(spark, tables, queries.BIO).write.parquet(f"{scratch}/{queries.BIO}.parquet")
    whole = spark_rows(queries.stat_snapshot_history(spark, tables), drop=("timestamp",))[1]
    monkeypatch.setattr(stream, "dimension_fits_broadcast", lambda *_: False)
    found = spark_rows(queries.stat_snapshot_history(spark, scratch), drop=("timestamp",))[1]
    assert found and same_rows(found, whole) is None


def test_a_restarted_stream_reads_the_changed_table(spark, data_dir):
    """Events read before a restart keep their contribution from the old rows."""
    from podium.operators.cleaning import normalize_strings
    from podium.operators.stats import group_means
    from podium.plans import stream
    from podium.sources.topics import Topic, read_messages_batch
    from podium.spec import STREAM_STATS
    from podium.workspace import new_workspace

    tables = os.path.join(data_dir, "sf0.001")
    work = new_workspace(spark, "refresh")
    messages = read_messages_batch(spark, queries.topic_of(tables, "result_messages", "athlete_event_results"))
    topic = Topic.files("athlete_event_results", f"{work}/topic")
    bio = queries.table(spark, tables, queries.BIO)
    expected = None
    half = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    slices = [messages.where(F.col("timestamp") <= half), messages.where(F.col("timestamp") > half)]
    for part, dim in zip(slices, (bio, normalize_strings(bio)), strict=True):
        part.write.mode("append").parquet(topic.path)
        _, stats_table = queries.run_stats_stream(spark, topic, dim, work)
        events = stream.enriched_events(stream.decode_events(part), dim)
        expected = events if expected is None else expected.unionByName(events)
    _, actual = spark_rows(queries.final_snapshot(spark, stats_table), drop=("timestamp",))
    _, want = spark_rows(group_means(expected, STREAM_STATS.keys, STREAM_STATS.measures))
    assert same_rows(actual, want) is None


def test_both_sinks_hold_the_same_snapshots(spark, data_dir):
    from podium.functions.messages import decode_payload
    from podium.sources.tables import read_table
    from podium.sources.topics import read_messages_batch
    from podium.spec import STATS_SCHEMA
    from podium.workspace import new_workspace

    tables = os.path.join(data_dir, "sf0.001")
    work = new_workspace(spark, "sinks")
    source = queries.topic_of(tables, "result_messages", "athlete_event_results")
    stats_topic, stats_table = queries.run_stats_stream(spark, source, queries.table(spark, tables, queries.BIO), work)
    messages = read_messages_batch(spark, stats_topic)
    assert messages.where(F.col("key").isNotNull()).count() == 0
    decoded = messages.select(decode_payload(F.col("value"), STATS_SCHEMA, "json").alias("d")).select("d.*")
    table_rows = read_table(spark, stats_table)
    # The topic carries the stamp to the millisecond; compare everything else exactly.
    _, from_topic = spark_rows(decoded, drop=("timestamp",))
    _, from_table = spark_rows(table_rows, drop=("timestamp",))
    assert same_rows(from_topic, from_table, rel=0.0) is None
