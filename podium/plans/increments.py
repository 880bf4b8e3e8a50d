"""Silver tables that grow file by file.

Every landed file is loaded once. Its rows are normalised and collapsed, and those that silver doesn't hold
yet are added. Silver itself isn't read for it, only the fingerprints of its rows; where one is met
again, the full rows are compared. A load is one part of the silver table, with its rows, their
fingerprints and the accounts of its files side by side, so all three count from the same moment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cleaning import normalize_strings, quoted
from podium.plans.lake import bronze_from_records
from podium.sources.lake import layer_path, new_part, set_parts, table_parts
from podium.sources.landed import table_records

#: A table with more parts than this is rewritten as one.
MOST_PARTS = 64
_PRINT, _COPIES, _FILE = "__print", "__copies", "__file"
LOADS = "table_name string, file string, landed bigint, added bigint, known bigint, repeated bigint"


def _held(spark: SparkSession, root: str, table: str, what: str) -> DataFrame | None:
    """The ``rows``, ``prints`` or ``loads`` of all parts; None before the first load."""
    path = layer_path(root, "silver", table)
    parts = [f"{path}/{part.removesuffix('/rows')}/{what}" for part in table_parts(spark, root, "silver", table)]
    return spark.read.parquet(*parts) if parts else None


def _new_rows(rows: DataFrame, held: DataFrame | None, prints: DataFrame | None) -> DataFrame:
    """Those of some distinct fingerprinted rows that aren't held yet."""
    if held is None:
        return rows
    met = rows.select(_PRINT).join(prints, _PRINT, "left_semi").distinct()
    if met.isEmpty():
        return rows
    names = held.columns
    same_print = held.withColumn(_PRINT, F.xxhash64(*map(quoted, names))).join(met, _PRINT, "left_semi")
    names = [*names, _PRINT]
    same_print = same_print.select(*[quoted(name).alias(f"held_{place}") for place, name in enumerate(names)])
    equal = [quoted(name).eqNullSafe(F.col(f"held_{place}")) for place, name in enumerate(names)]
    return rows.join(same_print, reduce(Column.__and__, equal), "left_anti")


def load_files(spark: SparkSession, records: DataFrame, root: str, table: str, files: list[str]) -> None:
    """Adds the rows of landed files to silver as if the files came one after another, and accounts for the
    records of each. A row that several of them hold belongs to the first."""
    path = f"{layer_path(root, 'silver', table)}/{new_part()}"
    numbers = spark.createDataFrame(list(enumerate(files)), f"{_FILE} int, file string")
    own = records.where(F.col("file").between(files[0], files[-1])).join(F.broadcast(numbers), "file")
    rows = normalize_strings(bronze_from_records(own, table, keep=(_FILE,)))
    names = [name for name in rows.columns if name != _FILE]
    rows.groupBy(*map(quoted, names), _FILE).agg(F.count("*").alias(_COPIES)).write.parquet(f"{path}/landed")
    rows = spark.read.parquet(f"{path}/landed")
    first = rows.groupBy(*map(quoted, names)).agg(F.min_by(_COPIES, _FILE).alias(_COPIES), F.min(_FILE).alias(_FILE))
    first = first.withColumn(_PRINT, F.xxhash64(*map(quoted, names)))
    _new_rows(first, _held(spark, root, table, "rows"), _held(spark, root, table, "prints")).write.parquet(f"{path}/new")
    added = spark.read.parquet(f"{path}/new")
    added.select(names).write.parquet(f"{path}/rows")
    added.select(_PRINT).write.parquet(f"{path}/prints")
    landed = rows.groupBy(_FILE).agg(F.sum(_COPIES).alias("landed"))
    new = added.groupBy(_FILE).agg(F.count("*").alias("added"), (F.sum(_COPIES) - F.count("*")).alias("repeated"))
    account = numbers.join(landed, _FILE, "left").join(new, _FILE, "left").na.fill(0)
    known = (F.col("landed") - F.col("added") - F.col("repeated")).alias("known")
    account.select(F.lit(table).alias("table_name"), "file", "landed", "added", known, "repeated").coalesce(1).write.parquet(f"{path}/loads")
    part = path.rsplit("/", 1)[1]
    set_parts(spark, root, "silver", table, [*table_parts(spark, root, "silver", table), f"{part}/rows"])


def merge_parts(spark: SparkSession, root: str, table: str) -> None:
    """Rewrites all parts of a silver table as one."""
    part = new_part()
    for what in ("rows", "prints", "loads"):
        _held(spark, root, table, what).write.parquet(f"{layer_path(root, 'silver', table)}/{part}/{what}")
    set_parts(spark, root, "silver", table, [f"{part}/rows"])


def load_landed(spark: SparkSession, records: DataFrame, root: str, table: str) -> DataFrame:
    """Loads the files of a table that aren't loaded yet, in the order of their names, and returns the account
    of all: ``landed`` records, of which ``added`` are new rows, ``known`` equal a row of an earlier file, and
    ``repeated`` only repeat a row that this file added. A load takes as many files as silver has had so far, so
    however many wait, looking up what silver holds never costs more than the new files do."""
    own = table_records(records, table)
    files = own.select("file").distinct()
    loads = _held(spark, root, table, "loads")
    if loads is not None:
        files = files.join(loads, "file", "left_anti")
    waiting, loaded = sorted(row["file"] for row in files.collect()), 0 if loads is None else loads.count()
    while waiting:
        now, waiting = waiting[: max(1, loaded)], waiting[max(1, loaded) :]
        load_files(spark, own, root, table, now)
        loaded += len(now)
        if len(table_parts(spark, root, "silver", table)) > MOST_PARTS:
            merge_parts(spark, root, table)
    loads = _held(spark, root, table, "loads")
    return spark.createDataFrame([], LOADS) if loads is None else loads
