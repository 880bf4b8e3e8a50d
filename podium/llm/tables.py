"""Intermediate tables in the shared folder, and Arrow batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.workspace import new_workspace


#: Whether Spark deletes a query's shuffle files as soon as the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back: later steps neither repeat the
    work nor depend on the executors that did it. What was shuffled for it is deleted at once."""
    path = f"{new_workspace(frame.sparkSession, 'llm')}/{name}"
    settings = frame.sparkSession.conf
    before = settings.get(_CLEANUP)
    settings.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        settings.set(_CLEANUP, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def light(keys: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A written table of keys, marked to be sent to every task if it has few enough rows; a larger
    one is joined by a shuffle."""
    return F.broadcast(keys) if keys.count() <= most else keys


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in order, in slices whose text column holds about ``limit`` bytes.
    A longer text is a slice of its own. Null texts are read as empty ones."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        column = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = batch.set_column(at, text, column)
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        row = 0
        while row < len(column):
            stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
            stop = min(max(stop, row + 1), len(column))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, end to end, and each row's first byte
    (one entry more than rows)."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def numbered(rows: DataFrame, *order: str, into: str = "rank") -> DataFrame:
    """Writes the rows and adds their place, from 0, in the order of some columns (nulls first, text by its
    bytes). They are sorted in ranges, whose sizes then say where each range begins; no task has them all."""
    place = F.monotonically_increasing_id()
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(into, place), "ordered")
    part, within = F.shiftright(into, 33), F.col(into).bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # one row for each task of the sort
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select(F.col("part").alias("range"), before.alias("before")))
    return rows.join(starts, part == F.col("range")).withColumn(into, within + F.col("before")).drop("range", "before")
