"""Lake layers: one Parquet table per layer and table name under a root folder.

A table consists of parts, each written once to a folder of its own. A note in the table's folder names the
parts that count. It is replaced in one step when new ones are complete, so a failed write changes
nothing and a reader never sees half a table. Parts that no longer count stay until they are cleared
away from outside, so that readers that started earlier can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.sources.notes import read_note, write_note

LAYERS = ("bronze", "silver", "gold")


def layer_path(root: str, layer: str, table: str) -> str:
    """The folder of a table; ``read_layer`` knows which of its parts count."""
    return f"{root.rstrip('/')}/{layer}/{table}"


def table_parts(spark: SparkSession, root: str, layer: str, table: str) -> list[str]:
    """The folders, within the table's own, that hold its rows."""
    return (read_note(spark, f"{layer_path(root, layer, table)}/_parts") or "").split()


def set_parts(spark: SparkSession, root: str, layer: str, table: str, parts: list[str]) -> None:
    """Says which folders hold the table's rows from now on."""
    write_note(spark, f"{layer_path(root, layer, table)}/_parts", "\n".join(parts))


def new_part() -> str:
    return f"part-{uuid.uuid4().hex}"


def write_layer(df: DataFrame, root: str, layer: str, table: str) -> str:
    """Replaces a layer table, so a rerun leaves the same rows and never adds any. The old rows can be
    read until the new ones are complete. Returns the folder of the new rows."""
    part = new_part()
    path = f"{layer_path(root, layer, table)}/{part}"
    df.write.parquet(path)
    set_parts(df.sparkSession, root, layer, table, [part])
    return path


def read_layer(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    path = layer_path(root, layer, table)
    # A table that was written without parts is read as it is.
    return spark.read.parquet(*[f"{path}/{part}" for part in table_parts(spark, root, layer, table)] or [path])


def preview(df: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """Prints up to ``n`` rows at full width, in no set order, and returns those rows as a
    frame. Only ``n`` rows ever reach the driver."""
    head = df.limit(n)
    if show:
        head.show(n, truncate=False)
    return head
