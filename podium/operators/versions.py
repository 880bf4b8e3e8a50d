"""What a changing dimension held when, and which events had to wait for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.stamp import utc_day
from podium.operators.cleaning import quoted
from podium.operators.stats import PERIOD, with_history


def row_history(dim: DataFrame, changes: DataFrame, on: str, changed_on: str) -> DataFrame:
    """Every distinct row of a dimension with the days on which it stood: ``valid_from`` (null: from the
    start) and ``valid_to`` (the first day on which it no longer did; null: none so far).

    The rows of ``changes`` of one key and day together replace what was held for the key. A row that several
    versions in a row hold is one entry; one that comes back later is another."""
    names, (start, end) = dim.columns, PERIOD
    rows = with_history(dim, changes, on, changed_on).distinct()
    # A key's versions are numbered over its distinct days, so a key with many rows gathers only these.
    numbered = rows.select(quoted(on).alias("__key"), F.col(start).alias("__start")).distinct()
    numbered = numbered.select("*", F.row_number().over(Window.partitionBy("__key").orderBy(F.asc_nulls_first("__start"))).alias("__version"))
    rows = rows.join(numbered, (quoted(on) == F.col("__key")) & F.col(start).eqNullSafe(F.col("__start")))
    columns = [quoted(name) for name in names]
    before = F.row_number().over(Window.partitionBy(*columns).orderBy("__version"))
    runs = rows.withColumn("__run", F.col("__version") - before).groupBy(*columns, "__run")
    return runs.agg(F.min_by(start, "__version").alias("valid_from"), F.max_by(end, "__version").alias("valid_to")).drop("__run")


def held_events(events: DataFrame, dim: DataFrame, changes: DataFrame, on: str, changed_on: str) -> DataFrame:
    """Events whose key has no row in the dimension on their day, with ``held_on``, that UTC day, and
    ``released_on``, the first later day on which a change supplies one (null: none does).

    The boolean column ``valid`` of ``dim`` and ``changes`` says which rows an event can join; the others still
    replace what was held for their key. An event without a key isn't held. Of each key only its distinct
    periods meet the events, so several rows never multiply one."""
    start = PERIOD[0]
    stood = with_history(dim, changes, on, changed_on).where("valid")
    periods = stood.groupBy(quoted(on).alias("__key")).agg(F.collect_set(F.struct(*PERIOD)).alias("__periods"))
    keyed = events.where(quoted(on).isNotNull()).withColumn("held_on", utc_day(F.col("timestamp")))
    joined = keyed.join(periods, quoted(on) == F.col("__key"), "left")
    day = F.col("held_on")
    stands = lambda period: (period.getField(start).isNull() | (period.getField(start) <= day)) & (period.getField(PERIOD[1]).isNull() | (day < period.getField(PERIOD[1])))
    waiting = joined.where(~F.coalesce(F.exists("__periods", stands), F.lit(False)))
    later = F.filter(F.transform("__periods", lambda period: period.getField(start)), lambda since: since > day)
    return waiting.withColumn("released_on", F.array_min(later)).drop("__key", "__periods", "timestamp")
