"""The batch lake: landed CSV -> bronze -> silver -> gold.

* bronze: landed CSV parsed into typed tables, field text unchanged;
* silver: every text column lower-cased and edge-trimmed, then exact duplicate rows dropped;
* gold: silver results joined to the silver bio on ``athlete_id``, mean height and weight per
  sport, medal, sex and the result's country, stamped with the computation time.

Each hop replaces its tables, so rerunning the lake leaves the same rows in every layer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from podium.operators.cleaning import deduplicate, normalize_strings, quoted, rename_conflicts
from podium.operators.stats import means_over_join, stamped
from podium.sources.lake import preview, read_layer, write_layer
from podium.sources.landed import infer_types, parse_records, read_csv, table_records, typed
from podium.spec import BRONZE_COLUMNS, BRONZE_TYPES, LAKE_STATS, STATS_COLUMNS, StatsSpec

TABLES = ("athlete_bio", "athlete_event_results")
GOLD_TABLE = "avg_stats"


def for_each_table(tables: Iterable[str], write: Callable[[str], None]) -> None:
    """Runs one write per table, submitted together so Spark schedules their tasks side by side;
    waits for all and re-raises the first failure, so the hop fails as a whole."""
    tables = list(tables)
    if len(tables) <= 1:
        for table in tables:
            write(table)
        return
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write, table) for table in tables]
    for future in futures:
        future.result()


def bronze_from_records(records: DataFrame, table: str, infer: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bronze form of one table from landed CSV records ``(file, line_no, line)``. Column types are
    the table's own, or with ``infer`` those that all its values fit. Without ``infer``, the records' columns
    named in ``keep`` follow."""
    if not infer:
        return parse_records(table_records(records, table), BRONZE_COLUMNS[table], BRONZE_TYPES[table], keep)
    fields = parse_records(table_records(records, table), BRONZE_COLUMNS[table])
    return fields.select(*[typed(quoted(name), kind).alias(name) for name, kind in infer_types(fields).items()])


def landing_to_bronze(
    spark: SparkSession,
    landing: DataFrame | Mapping[str, str],
    root: str,
    tables: Iterable[str] = TABLES,
    show: bool = True,
    csv_options: Mapping[str, str] | None = None,
    infer: bool = False,
) -> dict[str, DataFrame]:
    """Writes each landed table as bronze Parquet with no cleaning, re-reads and previews it.

    ``landing`` is either a frame of CSV records, typed as ``bronze_from_records`` says, or a mapping
    from table name to CSV paths; files are read with column types inferred from the data."""
    tables = list(tables)

    def land(table: str) -> None:
        if isinstance(landing, DataFrame):
            df = bronze_from_records(landing, table, infer)
        else:
            df = read_csv(spark, landing[table], infer_types=True, **dict(csv_options or {}))
        write_layer(df, root, "bronze", table)

    for_each_table(tables, land)
    out = {table: read_layer(spark, root, "bronze", table) for table in tables}
    for table in tables:
        preview(out[table], show=show)
    return out


def silver(df: DataFrame) -> DataFrame:
    """The silver rule: normalise every text column, then drop exact duplicate rows."""
    return deduplicate(normalize_strings(df))


def bronze_to_silver(
    spark: SparkSession, root: str, tables: Iterable[str] = TABLES, show: bool = True
) -> dict[str, DataFrame]:
    """Normalises and deduplicates each bronze table into silver, re-reads and previews it."""
    tables = list(tables)
    for_each_table(tables, lambda t: write_layer(silver(read_layer(spark, root, "bronze", t)), root, "silver", t))
    out = {table: read_layer(spark, root, "silver", table) for table in tables}
    for table in tables:
        preview(out[table], show=show)
    return out


def gold_stats(
    results: DataFrame,
    bio: DataFrame,
    spec: StatsSpec = LAKE_STATS,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Mean measures of the joined silver rows per group, stamped. The bio's clashing columns
    are renamed ``bio_*`` first, so a group's country is the result's."""
    dim = rename_conflicts(bio, results, [spec.on], "bio_")
    means = means_over_join(results, dim, spec)
    return stamped(means, as_of).select(*STATS_COLUMNS)


def silver_to_gold(
    spark: SparkSession,
    root: str,
    spec: StatsSpec = LAKE_STATS,
    as_of: dt.datetime | None = None,
    show: bool = True,
) -> DataFrame:
    """Writes the stamped means as gold ``avg_stats``, re-reads and previews it."""
    results = read_layer(spark, root, "silver", "athlete_event_results")
    bio = read_layer(spark, root, "silver", "athlete_bio")
    write_layer(gold_stats(results, bio, spec, as_of), root, "gold", GOLD_TABLE)
    gold = read_layer(spark, root, "gold", GOLD_TABLE)
    preview(gold, show=show)
    return gold


def run_lake(
    spark: SparkSession,
    landing: DataFrame | Mapping[str, str],
    root: str,
    spec: StatsSpec = LAKE_STATS,
    as_of: dt.datetime | None = None,
    show: bool = True,
) -> DataFrame:
    """Landed CSV to gold in one job. The hops run in order and the first failure stops the job
    with its exception, so later hops never read a half-written layer."""
    landing_to_bronze(spark, landing, root, show=show)
    bronze_to_silver(spark, root, show=show)
    return silver_to_gold(spark, root, spec, as_of, show=show)
