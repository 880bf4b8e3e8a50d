"""The streaming statistics over a stored topic, one snapshot for each UTC day of its records, delivered
exactly once to the statistics topic and the statistics table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from podium.functions.messages import decode_messages
from podium.functions.stamp import utc_day
from podium.plans import stream
from podium.sources.lake import read_layer, table_parts
from podium.sources.replay import DAY, replay_messages
from podium.sources.tables import Table, read_table
from podium.sources.topics import Topic, read_messages_batch
from podium.spec import RESULTS_TOPIC, STATS_SCHEMA, STATS_TOPIC, STREAM_STATS
from podium.streaming.sinks import Sink, current_sink, delivered_once, emit_snapshots, fan_out, run_dry, table_sink, topic_sink
from podium.workspace import table_name

BATCH = "batch_id"
SNAPSHOT_SCHEMA = StructType([*STATS_SCHEMA.fields, StructField(BATCH, LongType())])


class Delivery(NamedTuple):
    """Where one job's snapshots go, and the folder of its checkpoint and notes."""

    topic: Topic
    table: Table
    work: str


def delivery_in(work: str) -> Delivery:
    return Delivery(Topic.files(STATS_TOPIC, f"{work}/stats_topic"), Table.catalog(table_name("aggregated_athlete_stats", work), f"{work}/stats_table"), work)


def topic_rows(spark: SparkSession, topic: Topic, since: dt.datetime | None = None) -> DataFrame | None:
    """The statistics on the topic, with the id of their snapshot; None if it was never written to."""
    try:
        messages = read_messages_batch(spark, topic)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if since is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(since))
    return decode_messages(messages, SNAPSHOT_SCHEMA, "json")


def table_rows(spark: SparkSession, table: Table) -> DataFrame | None:
    """The statistics in the table, with the id of their snapshot; None if there is no table yet."""
    return read_table(spark, table) if table.url or spark.catalog.tableExists(table.name) else None


def both_once(to: Delivery, between: Sink | None = None) -> Sink:
    """Every snapshot to the topic, then to the table, each exactly once; the latest one is also kept apart.
    ``between`` is called after the first."""
    keys = list(STREAM_STATS.keys)
    of = lambda rows, batch_id: None if rows is None else rows.where(F.col(BATCH) == batch_id)
    on_topic = lambda spark, batch_id, since: of(topic_rows(spark, to.topic, since), batch_id)
    in_table = lambda spark, batch_id, since: of(table_rows(spark, to.table), batch_id)
    first = delivered_once(topic_sink(to.topic, BATCH), f"{to.work}/delivered/topic", on_topic, keys)
    second = delivered_once(table_sink(to.table, BATCH), f"{to.work}/delivered/table", in_table, keys)
    return fan_out(first, *([between] if between else []), second, current_sink(to.work, STATS_TOPIC, BATCH))


def current_stats(spark: SparkSession, to: Delivery) -> DataFrame:
    """The latest snapshot that both sinks have, read without their history."""
    held = table_parts(spark, to.work, "current", STATS_TOPIC)
    return read_layer(spark, to.work, "current", STATS_TOPIC) if held else spark.createDataFrame([], SNAPSHOT_SCHEMA)


def deliver_stats(spark: SparkSession, messages_path: str, bio: DataFrame, to: Delivery, between: Sink | None = None, by: str = "timestamp", step: int = DAY) -> None:
    """Runs the statistics over the stored results topic, one UTC day in each micro-batch unless told
    otherwise (see ``replay_messages``), until all its records are read. Run again with the same ``to``, it
    goes on after the last micro-batch that was delivered."""
    events = stream.decode_events(replay_messages(spark, messages_path, by, step), keep=(*stream.POSITION, "timestamp"))
    needed = [STREAM_STATS.on, *STREAM_STATS.dim_keys, *STREAM_STATS.measures]
    small, checkpoint = stream.dimension_fits_broadcast(bio, needed), f"{to.work}/checkpoint"
    hot = None if small else stream.hot_athletes(spark, Topic.files(RESULTS_TOPIC, messages_path), checkpoint)
    run_dry(emit_snapshots(stream.stats_query(events, bio, hot_keys=hot, broadcast_dim=small), both_once(to, between), checkpoint))


def failing_at(*batch_ids: int) -> Sink:
    """Fails once at each of these micro-batches."""
    waiting = set(batch_ids)

    def fail(batch: DataFrame, batch_id: int) -> None:
        if batch_id in waiting:
            waiting.remove(batch_id)
            raise RuntimeError(f"drill: stopped within micro-batch {batch_id}")

    return fail


def until_done(run: Callable[[], None], starts: int) -> int:
    """Starts a job again after each failure, up to a number of starts; returns how many it took."""
    for start in range(1, starts + 1):
        try:
            run()
            return start
        except StreamingQueryException:
            if start == starts:
                raise
    return starts


def by_day(spark: SparkSession, rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Adds to every snapshot row its ``day``. Days without a record have no snapshot."""
    days = messages.where("timestamp is not null").select(utc_day(F.col("timestamp")).alias("day")).distinct()
    first = F.lit(days.agg(F.min("day")).first()[0]).cast("date")
    dated = rows.withColumn("day", F.date_add(first, F.col(BATCH).cast("int")))
    return dated.join(F.broadcast(days), "day", "left_semi")
