"""The streaming statistics.

Facts are published as keyed JSON messages; a streaming query decodes them, joins each event
to the validated athlete dimension and keeps running means per sport, medal, sex and country.
After every micro-batch each group is sent as a keyless JSON message to the statistics topic
and appended to the statistics table. A reader drains the statistics topic back into rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from podium.functions.messages import decode_messages, encode_keyed
from podium.functions.stamp import utc_day
from podium.operators.cleaning import validated
from podium.operators.stats import (
    PERIOD, enrich_stream, frame_bytes, heavy_keys, measure_totals, running_means_of_totals, stands_on)
from podium.sources.tables import Table
from podium.sources.topics import Topic, read_messages, read_messages_batch, write_messages
from podium.spec import EVENT_SCHEMA, STATS_COLUMNS, STATS_SCHEMA, STREAM_STATS, StatsSpec
from podium.streaming.heavy import HeavyKeys, known_heavy
from podium.streaming.sinks import Sink, drain, emit_snapshots, fan_out, table_sink, topic_sink

MEASURES = ("height", "weight")


def publish_table(
    df: DataFrame,
    topic: Topic,
    key: str = "result_id",
    fields: Iterable[str] = ("athlete_id", "sport", "medal"),
) -> None:
    """Publishes every row as a message keyed by ``key`` with a JSON value of ``fields``.
    Publishing again appends every row again."""
    write_messages(encode_keyed(df, key, list(fields)), topic)


def decode_events(messages: DataFrame, rule: str = "strip", keep: tuple[str, ...] = ()) -> DataFrame:
    """Result messages to ``athlete_id, sport, medal`` (``athlete_id`` a 32-bit whole number or
    NULL), with the message columns named in ``keep`` in front."""
    return decode_messages(messages, EVENT_SCHEMA, rule, keep)


def stream_dimension(bio: DataFrame) -> DataFrame:
    """The validated athlete dimension: rows whose height and weight both parse, converted."""
    return validated(bio, MEASURES)


POSITION = ("partition", "offset")


# Largest dimension, in bytes of the columns a join needs, that is shipped to every task. It passes the
# driver again with every micro-batch, where its hash table takes several times this size.
BROADCAST_LIMIT = 4 * 1024 * 1024


def enriched_events(
    events: DataFrame,
    bio: DataFrame,
    on: str = "athlete_id",
    hot_keys: list | None = None,
    broadcast_dim: bool = False,
) -> DataFrame:
    """Decoded events joined to every validated bio row with their key; ``athlete_id`` first,
    then the event's fields, then the other bio columns. Events that carry their message
    position spread ``hot_keys`` over several join tasks by it; ``broadcast_dim`` ships the
    dimension to every task instead."""
    dim = stream_dimension(bio)
    keyed = events.withColumn(on, F.col(on).cast(dim.schema[on].dataType))
    spread = [c for c in POSITION if c in events.columns] or None
    return enrich_stream(keyed, dim, on, hot_keys=hot_keys, spread_by=spread, broadcast_dim=broadcast_dim)


def stats_query(
    events: DataFrame,
    bio: DataFrame,
    spec: StatsSpec = STREAM_STATS,
    hot_keys: list | None = None,
    broadcast_dim: bool = False,
    cache_dimension: bool = False,
) -> DataFrame:
    """Running means over the event stream joined to the validated bio, in the statistics
    column order. The bio is collapsed to measure sums and counts per (athlete, sex, country)
    before the join, so each event meets one row per distinct group of its athlete instead of
    one per bio copy; the means equal those over the joined bio rows. A bio with a history (see
    ``with_history``) meets each event as it stood on the UTC day of the event's ``timestamp``.

    By default the dimension is re-evaluated on every micro-batch, so its changes reach later
    events. ``cache_dimension`` computes the collapsed dimension once, kept in memory and on
    disk, and reuses it: cheaper per micro-batch, but later changes are not seen."""
    dated = set(PERIOD) <= set(bio.columns)
    totals = measure_totals(stream_dimension(bio), replace(spec, dim_keys=(*spec.dim_keys, *PERIOD)) if dated else spec)
    if cache_dimension:
        totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
        totals.count()
    keyed = events.withColumn(spec.on, F.col(spec.on).cast(totals.schema[spec.on].dataType))
    spread = [c for c in POSITION if c in events.columns] or None
    joined = enrich_stream(keyed, totals, spec.on, hot_keys=hot_keys, spread_by=spread, broadcast_dim=broadcast_dim)
    if dated:
        joined = joined.where(stands_on(utc_day(F.col("timestamp"))))
    return running_means_of_totals(joined, spec).select(*STATS_COLUMNS)


def dimension_fits_broadcast(bio: DataFrame, columns: list[str] | None = None, limit: int = BROADCAST_LIMIT) -> bool:
    """Whether the validated dimension, over ``columns`` (all when None), is at most ``limit``
    bytes, measured with one aggregation over it. Checked when a stream starts; a dimension
    that grows later is measured again at the next start."""
    dim = stream_dimension(bio)
    if columns is not None:
        dim = dim.select(*columns)
    return frame_bytes(dim) <= limit


#: Messages at the front of a topic that show which athletes are heavy, before a stream has run.
FIRST_MESSAGES = 100_000


def heavy_note(checkpoint: str) -> str:
    """Where a statistics stream notes its heavy athletes: beside its checkpoint."""
    return f"{checkpoint.rstrip('/')}-heavy-athletes"


def hot_athletes(spark: SparkSession, topic: Topic, checkpoint: str, share: float = 0.01, rule: str = "strip") -> list:
    """Athletes with at least ``share`` of the events: the keys worth spreading in the streaming join. A
    stream that has run before knows them from its own note; at the first start the first messages
    tell. The topic is never read as a whole for it."""
    known = known_heavy(spark, heavy_note(checkpoint), share)
    if known is not None:
        return known
    first = decode_events(read_messages_batch(spark, topic).limit(FIRST_MESSAGES), rule)
    return heavy_keys(first, "athlete_id", share)


def safe_join(spark: SparkSession, topic: Topic, bio: DataFrame, fixed: bool, checkpoint: str, rule: str = "strip") -> dict:
    """How a statistics stream should join its dimension, as arguments of ``stream_stats``.

    A dimension is shipped to every task only if it is small and ``fixed``: computed once, or read
    by a run that stops by itself. One that is read again for months may outgrow any size checked
    at the start, so it is joined by a shuffle that spreads heavy athletes (see ``hot_athletes``)."""
    if fixed and dimension_fits_broadcast(bio, [STREAM_STATS.on, *STREAM_STATS.dim_keys, *STREAM_STATS.measures]):
        return {"broadcast_dim": True}
    return {"hot_keys": hot_athletes(spark, topic, checkpoint, rule=rule)}


def stats_sinks(stats_topic: Topic, stats_table: Table, batch_id_column: str | None = None) -> Sink:
    """Each snapshot to the statistics topic as keyless JSON, then appended to the table."""
    return fan_out(topic_sink(stats_topic), table_sink(stats_table, batch_id_column))


def stream_stats(
    spark: SparkSession,
    topic: Topic,
    bio: DataFrame,
    sink: Sink,
    checkpoint: str,
    spec: StatsSpec = STREAM_STATS,
    rule: str = "strip",
    max_per_trigger: int | None = None,
    available_now: bool = False,
    hot_keys: list | None = None,
    broadcast_dim: bool = False,
    cache_dimension: bool = False,
) -> StreamingQuery:
    """Starts the statistics stream from the earliest offset, or from ``checkpoint`` when it
    holds one. ``bio`` is the dimension as read from its source; it is re-evaluated each
    micro-batch. ``broadcast_dim`` ships it to every task (see ``dimension_fits_broadcast``);
    otherwise ``hot_keys`` (see ``hot_athletes``) are spread over several join tasks, and the stream notes
    which athletes are heavy for its next start."""
    events = decode_events(read_messages(spark, topic, "earliest", max_per_trigger), rule, keep=(*POSITION, "timestamp"))
    if not broadcast_dim:
        events = HeavyKeys(spark, heavy_note(checkpoint)).watch(events, "athlete_id")
    query = stats_query(events, bio, spec, hot_keys, broadcast_dim, cache_dimension)
    return emit_snapshots(query, sink, checkpoint, available_now=available_now)


def read_stats(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    checkpoint: str,
    schema: StructType = STATS_SCHEMA,
    rule: str = "strip",
    max_per_trigger: int | None = None,
) -> None:
    """Drains the statistics topic from the start, decoding every record into a typed row, and
    stops once the records present at start are read."""
    messages = read_messages(spark, topic, "earliest", max_per_trigger)
    drain(decode_messages(messages, schema, rule), sink, checkpoint)


def latest_snapshot(history: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """The rows of the latest snapshot: those stamped with the greatest non-NULL time. The
    greatest time is a scalar subquery, so no row travels to the driver."""
    latest = history.select(F.max(time_column)).scalar()
    return history.where(F.col(time_column) == latest)
