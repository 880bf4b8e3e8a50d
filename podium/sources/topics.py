"""Message topics: Kafka in production, or a folder of Parquet message files.

A ``Topic`` names where messages live. With ``format="kafka"`` it carries the Kafka client
options (servers, security; secrets come from the caller and never appear in ``repr``). With
``format="files"`` it is a folder of Parquet files holding the columns a Kafka source yields
(``key, value, topic, partition, offset, timestamp, timestampType``); Spark's file source then
streams it with the same code, one file per trigger at most when capped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from podium.sources.notes import read_note, write_note
from podium.spec import MESSAGE_SCHEMA


@dataclass(frozen=True)
class Topic:
    name: str
    format: str = "kafka"
    path: str | None = None
    file_pattern: str | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def kafka(name: str, servers: str, **options: str) -> Topic:
        return Topic(name, "kafka", options={"kafka.bootstrap.servers": servers, **options})

    @staticmethod
    def files(name: str, path: str, file_pattern: str | None = None) -> Topic:
        return Topic(name, "files", path=path.rstrip("/"), file_pattern=file_pattern)


def _file_reader(reader, topic: Topic):
    if topic.file_pattern:
        reader = reader.option("pathGlobFilter", topic.file_pattern)
    return reader


def read_messages(
    spark: SparkSession,
    topic: Topic,
    start: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribes to a topic as a stream of messages with binary ``key`` and ``value``.

    ``start`` applies only when the query has no checkpoint yet. Lost offsets do not fail the
    query. ``max_per_trigger`` caps a micro-batch: offsets for Kafka, files for a folder."""
    if topic.format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", start)
            .option("failOnDataLoss", "false")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    if topic.format == "files":
        reader = _file_reader(spark.readStream.schema(MESSAGE_SCHEMA), topic)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(topic.path)
    raise ValueError(f"unknown topic format {topic.format!r}")


def read_messages_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message currently on a topic, as a bounded frame."""
    if topic.format == "kafka":
        return (
            spark.read.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", "false")
            .load()
        )
    if topic.format == "files":
        return _file_reader(spark.read.schema(MESSAGE_SCHEMA), topic).parquet(topic.path)
    raise ValueError(f"unknown topic format {topic.format!r}")


def _offset_note(topic: Topic) -> str:
    return f"{topic.path}/_next_offset"


def next_offset(spark: SparkSession, topic: Topic) -> int:
    """The first offset above all on a folder topic; 0 while nothing has been written to it. Each write
    notes it beside the messages; they are searched only if there is no note or a write was cut short."""
    noted = read_note(spark, _offset_note(topic))
    if noted:
        return int(noted)
    try:
        highest = read_messages_batch(spark, topic).agg(F.max("offset")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return 0 if highest is None else highest + 1


def write_messages(messages: DataFrame, topic: Topic) -> None:
    """Appends a bounded frame of ``key, value`` messages (text or binary) to a topic.

    Kafka assigns partitions and offsets. A folder topic records the writing task as the
    partition, the write time, and as the offset a number that rises within the task from above
    all offsets already on the topic, so that partition and offset identify a record. Only one
    writer at a time may append to a folder topic, and only through this function."""
    if topic.format == "kafka":
        (
            messages.select(F.col("key"), F.col("value"))
            .write.format("kafka")
            .options(**topic.options)
            .option("topic", topic.name)
            .save()
        )
        return
    if topic.format == "files":
        spark, written = messages.sparkSession, Observation()
        start = next_offset(spark, topic)
        write_note(spark, _offset_note(topic), "")
        within_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        (
            messages.select(
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
                F.lit(topic.name).alias("topic"),
                F.spark_partition_id().alias("partition"),
                (within_task + F.lit(start).cast("long")).alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(0).alias("timestampType"),
            )
            .observe(written, F.max("offset").alias("highest"))
            .write.mode("append")
            .parquet(topic.path)
        )
        highest = written.get.get("highest")
        write_note(spark, _offset_note(topic), str(start if highest is None else highest + 1))
        return
    raise ValueError(f"unknown topic format {topic.format!r}")


def as_text(messages: DataFrame) -> DataFrame:
    """``key`` and ``value`` of messages as UTF-8 text."""
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
