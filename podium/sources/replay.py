"""A stored message table streamed in steps.

Spark's file source takes whole files, so a topic kept in one large file is one micro-batch. This source
takes ranges of a position instead: message offsets, or record times. Its progress is one number, kept in
the stream's checkpoint, so a restart goes on in the middle of a file. Where the positions of a row group
lie is known from the files' footers; a step is read by one task for each row group it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from podium.spec import MESSAGE_SCHEMA

DAY = 86_400_000_000


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _position(value) -> int:
    """An offset as it is, a record time as microseconds since 1970."""
    return value if isinstance(value, int) else pa.scalar(value, pa.timestamp("us", "UTC")).cast(pa.int64()).as_py()


class _Range(InputPartition):
    def __init__(self, path: str, group: int, low: int, high: int):
        self.path, self.group, self.low, self.high = path, group, low, high


class _Steps(DataSourceStreamReader):
    def __init__(self, path: str, by: str, step: int):
        self.path, self.by, self.step = path, by, step
        self.at: int | None = None
        self.groups: dict[str, list[tuple[int, int, int]]] = {}

    def _extents(self) -> list[tuple[str, int, int, int]]:
        """Every row group with its least and greatest position. Only new files' footers are read."""
        files, path = _opened(self.path)
        found = files.get_file_info(path)
        found = [found] if found.is_file else files.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
        for file in found:
            if file.is_file and file.path.endswith(".parquet") and file.path not in self.groups:
                footer = pq.read_metadata(file.path, filesystem=files)
                column = footer.schema.names.index(self.by)
                bounds = [(group, footer.row_group(group).column(column).statistics) for group in range(footer.num_row_groups)]
                extents = [(group, (own.min, own.max)) if own and own.has_min_max else (group, self._searched(files, file.path, group)) for group, own in bounds]
                self.groups[file.path] = [(group, _position(low), _position(high)) for group, (low, high) in extents if low is not None]
        return [(path, *group) for path, groups in self.groups.items() for group in groups]

    def _searched(self, files: fs.FileSystem, path: str, group: int) -> tuple:
        """The bounds of a row group whose footer has none, as for times that Spark writes by default."""
        with files.open_input_file(path) as file:
            column = pq.ParquetFile(file).read_row_group(group, columns=[self.by]).column(0)
        whole = pc.min_max(column.cast(to_arrow_schema(MESSAGE_SCHEMA).field(self.by).type).cast(pa.int64())).as_py()
        return whole["min"], whole["max"]

    def initialOffset(self) -> dict:
        least = min((low for _, _, low, _ in self._extents()), default=0)
        return {"position": least - least % self.step}

    def latestOffset(self) -> dict:
        """The end of the next step, or of the last one if no record lies beyond it."""
        if self.at is None:
            self.at = self.initialOffset()["position"]
        if any(most >= self.at for *_, most in self._extents()):
            self.at += self.step
        return {"position": self.at}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # After a restart Spark plans the last step again first, which tells where to go on.
        if self.at is None:
            self.at = end["position"]
        low, high = start["position"], end["position"]
        return [_Range(path, group, low, high) for path, group, least, most in self._extents() if least < high and most >= low]

    def commit(self, end: dict) -> None:
        if self.at is None:
            self.at = end["position"]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        files, _ = _opened(self.path)
        schema = to_arrow_schema(MESSAGE_SCHEMA)
        with files.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.group], columns=schema.names):
                batch = pa.RecordBatch.from_arrays([batch.column(field.name).cast(field.type) for field in schema], schema=schema)
                place = batch.column(self.by).cast(pa.int64())
                batch = batch.filter(pc.and_(pc.greater_equal(place, partition.low), pc.less(place, partition.high)))
                if batch.num_rows:
                    yield batch


class MessageReplay(DataSource):
    """``path``, ``by`` (``offset`` or ``timestamp``) and ``step`` are its options."""

    @classmethod
    def name(cls) -> str:
        return "message_replay"

    def schema(self):
        return MESSAGE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Steps(self.options["path"], self.options["by"], int(self.options["step"]))


def replay_messages(spark: SparkSession, path: str, by: str = "offset", step: int = 1000) -> DataFrame:
    """A stream over the stored messages in a Parquet file or folder, ``step`` positions in a micro-batch:
    of every partition's offsets, or, by ``timestamp``, of microseconds since 1970 (``DAY`` takes one UTC day at
    a time). A micro-batch never holds more, however many records wait. Each record comes once, and a
    restart goes on where the checkpoint ends, if it uses the same ``by``. Records without a time come in no step by
    time; a step without records is an empty micro-batch. Every task must be able to open the path; several files may be added while the stream runs, but no
    record before the position that it has reached. The first step begins at a multiple of ``step``.

    Drain it with ``processAllAvailable``: a stream that is started to take what is available and stop ends
    after one step."""
    spark.dataSource.register(MessageReplay)
    return spark.readStream.format("message_replay").options(path=path, by=by, step=str(step)).load()
