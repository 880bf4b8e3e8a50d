"""Running streaming queries and delivering their micro-batches.

A *sink* here is a callable ``(batch_df, batch_id) -> None`` used with ``foreachBatch``.
Delivery is at least once: when a micro-batch is retried after a failure between two sink
writes, the first sink sees it twice. The retry reuses the batch's recorded time, so the repeated
rows are identical to the first delivery and a reader drops them with a plain distinct (or by
``batch_id`` where a sink records it). ``delivered_once`` keeps a note of what a sink has been given,
so that a retry sends it only what is missing.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import sys
import threading
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import encode_rows
from podium.operators.cleaning import quoted
from podium.sources.lake import write_layer
from podium.sources.notes import read_note, write_note
from podium.sources.tables import Table, append_table
from podium.sources.topics import Topic, write_messages

Sink = Callable[[DataFrame, int], None]


def _numbered(batch: DataFrame, batch_id: int, column: str | None) -> DataFrame:
    return batch if column is None else batch.withColumn(column, F.lit(batch_id).cast("long"))


def topic_sink(topic: Topic, batch_id_column: str | None = None) -> Sink:
    """Sends every row of a micro-batch as a keyless JSON message, optionally with the micro-batch id."""

    def send(batch: DataFrame, batch_id: int) -> None:
        write_messages(encode_rows(_numbered(batch, batch_id, batch_id_column)), topic)

    return send


def table_sink(table: Table, batch_id_column: str | None = None) -> Sink:
    """Appends every row of a micro-batch to a table, optionally with the micro-batch id."""

    def append(batch: DataFrame, batch_id: int) -> None:
        append_table(_numbered(batch, batch_id, batch_id_column), table)

    return append


def current_sink(root: str, table: str, batch_id_column: str | None = None) -> Sink:
    """Keeps the latest snapshot alone in the layer ``current``, replaced in one step, so reading it doesn't scan the
    history that other sinks gather. A retried micro-batch replaces it by the same rows."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        write_layer(_numbered(batch, batch_id, batch_id_column), root, "current", table)

    return replace


def console_sink(rows: int | None = 20, truncate: bool = False) -> Sink:
    """Prints each micro-batch at full width: up to ``rows`` rows as a table, or with
    ``rows=None`` every row, one line each, fetched one partition at a time so the driver never
    holds a whole micro-batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        if rows is not None:
            batch.show(rows, truncate=truncate)
            return
        print(f"-------- batch {batch_id}: {' | '.join(batch.columns)}")
        for row in batch.toLocalIterator():
            print(" | ".join("NULL" if v is None else str(v) for v in row))

    return show


def _print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for line in batch.column(0).to_pylist():
            sys.stdout.write(f"{line}\n")  # in one write, so that tasks don't cut into each other's lines
            sys.stdout.flush()
        yield batch.slice(0, 0)


def log_sink() -> Sink:
    """Prints every row of a micro-batch at full width, one line each, from the task that holds it:
    to the executors' logs on a cluster, to standard error in a local session. No row passes the
    driver; for a look in the terminal that started the job, use ``console_sink``."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id}: {' | '.join(batch.columns)}")
        cells = [F.coalesce(quoted(name).cast("string"), F.lit("NULL")) for name in batch.columns]
        lines = batch.select(F.concat_ws(" | ", *cells).alias("line"))
        lines.mapInArrow(_print_lines, "line string").write.format("noop").mode("overwrite").save()

    return show


def delivered_once(sink: Sink, note: str, delivered: Callable[[SparkSession, int, dt.datetime], DataFrame | None], keys: list[str]) -> Sink:
    """Gives every row of every micro-batch to ``sink`` exactly once, also if the job fails at any point
    and is started again.

    The file ``note`` says which micro-batch was last begun and which was last completed; micro-batches come in order,
    so it never grows. A completed one is skipped. One that was begun but not completed may have arrived in
    part: ``delivered`` reads what the sink holds of it (from its id and a time before its delivery
    began; None if the sink doesn't exist yet), and only rows whose ``keys`` aren't there are sent. The
    sink is read in that case alone."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = json.loads(read_note(spark, note) or '{"begun": -1, "completed": -1}')
        if batch_id <= state["completed"]:
            return
        if batch_id == state["begun"]:
            there = delivered(spark, batch_id, dt.datetime.fromisoformat(state["since"]))
            if there is not None:
                there = there.select(*[quoted(key).alias(f"there_{place}") for place, key in enumerate(keys)])
                same = [quoted(key).eqNullSafe(F.col(f"there_{place}")) for place, key in enumerate(keys)]
                batch = batch.join(there, reduce(Column.__and__, same), "left_anti")
        else:
            # Clocks may differ, so what is looked at later begins an hour before.
            since = dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=1)
            state = {"begun": batch_id, "completed": state["completed"], "since": since.isoformat()}
            write_note(spark, note, json.dumps(state))
        sink(batch, batch_id)
        write_note(spark, note, json.dumps(state | {"completed": batch_id}))

    return deliver


def fan_out(*sinks: Sink) -> Sink:
    """Sends each micro-batch to every sink in turn. The batch is computed once and kept
    (memory and disk) for the later sinks; the writes are not atomic across sinks."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return deliver


def emit_snapshots(
    aggregate: DataFrame,
    sink: Sink,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Starts a streaming aggregate in complete mode: after every micro-batch, every group is
    handed to ``sink``, even when none changed. Offsets and aggregate state live in
    ``checkpoint``, so a restart with the same folder resumes: new records continue the old
    means and no new record emits nothing. By default the query runs until stopped;
    ``available_now`` processes what is present at start and then stops."""
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def resume(aggregate: DataFrame, sink: Sink, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Restarts a snapshot query from its checkpoint folder; the starting offset of the source
    is ignored once a checkpoint exists."""
    return emit_snapshots(aggregate, sink, checkpoint, available_now=available_now)


def drain(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Processes everything available when it starts, hands each micro-batch to ``sink``, then
    stops. A fresh checkpoint folder makes each run read everything again."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_dry(query: StreamingQuery) -> None:
    """Waits until a running query has processed all that is available, then stops it; raises the query's
    error if it fails. Spark's own wait notices a failure only some ten seconds later."""
    done = threading.Event()

    def wait() -> None:
        with contextlib.suppress(Exception):  # the query's own error is raised below
            query.processAllAvailable()
        done.set()

    threading.Thread(target=wait, daemon=True).start()
    while query.isActive and not done.wait(0.1):
        pass
    failure = query.exception()
    query.stop()
    if failure:
        raise failure


def file_sink(path: str) -> Sink:
    """Appends each micro-batch to a Parquet folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    return write
