"""Enrichment joins and mean statistics, for batch and streaming frames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.measures import to_measure
from podium.functions.stamp import stamp
from podium.operators.cleaning import quoted
from podium.spec import StatsSpec

_WEIGHT = "__results"
_SALT = "__bucket"


def join_dimension(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Inner equi-join on one shared column, which appears once in the output. NULL and
    unmatched keys vanish, and a repeated dimension key multiplies the fact row.

    No strategy hint: the planner broadcasts the dimension only when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution splits a hot key's
    partition when the join falls back to a sort-merge join."""
    return fact.join(dim, on=on, how="inner")


def heavy_keys(facts: DataFrame, on: str, share: float, total: int | None = None) -> list:
    """The keys holding at least ``share`` of ``total`` rows (by default all rows of ``facts``):
    at most ``1 / share`` of them, so the list's size is bounded whatever the data. One partial
    aggregation, plus a count when ``total`` is not given."""
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    total = facts.count() if total is None else total
    if total == 0:
        return []
    floor = max(1, int(share * total))
    limit = int(1 / share) + 1
    counts = facts.where(quoted(on).isNotNull()).groupBy(quoted(on)).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") >= floor).select(quoted(on)).limit(limit).collect()]


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    hot_keys: list,
    buckets: int | None = None,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Inner join on ``on`` that spreads each hot key over ``buckets`` join tasks, by default as
    many as the shuffle has partitions.

    A fact row with a hot key gets a bucket from a hash of ``spread_by`` (columns that tell
    records apart, such as a message's partition and offset, so copies spread too); the
    dimension rows of hot keys are repeated once per bucket and all other rows keep bucket 0.
    Every (fact, dimension) pair still meets exactly once. The dimension grows by the hot keys'
    rows times the bucket count, a bound the caller sets through ``hot_keys``."""
    if buckets is None:
        buckets = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not hot_keys or buckets <= 1:
        return join_dimension(fact, dim, on)
    hot = quoted(on).isin(hot_keys)
    spread = [quoted(c) for c in (spread_by or fact.columns)]
    bucket = F.when(hot, F.pmod(F.xxhash64(*spread), F.lit(buckets))).otherwise(F.lit(0))
    facts = fact.withColumn(_SALT, bucket)
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    dims = dim.withColumn(_SALT, F.explode(F.when(hot, every).otherwise(F.array(F.lit(0)))))
    return facts.join(dims, [on, _SALT], "inner").drop(_SALT)


def frame_bytes(df: DataFrame) -> int:
    """The size of a frame's data: the bytes of its text and binary values plus eight per other
    value. One aggregation pass; used to decide whether a side may be broadcast."""
    parts = []
    for f in df.schema.fields:
        col = quoted(f.name)
        if f.dataType.typeName() in ("string", "binary"):
            parts.append(F.coalesce(F.sum(F.octet_length(col)), F.lit(0)))
        else:
            parts.append(F.count(F.lit(1)) * F.lit(8))
    if not parts:
        return 0
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return int(df.agg(total.alias("bytes")).first().bytes or 0)


def join_small(
    big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner", max_rows: int = 1_000_000
) -> DataFrame:
    """Joins a side expected to be small: it is counted first and broadcast only when it holds
    at most ``max_rows`` rows, so ``big`` is not shuffled and a key holding many of its rows
    stays spread over the scan tasks. A larger side is joined by a shuffle, whose skewed
    partitions adaptive execution splits."""
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, on, how)


def enrich_stream(
    stream: DataFrame,
    dim: DataFrame,
    on: str,
    hot_keys: list | None = None,
    buckets: int | None = None,
    spread_by: list[str] | None = None,
    broadcast_dim: bool = False,
) -> DataFrame:
    """Stream-static inner join. It keeps no state: an event whose key has no dimension row is
    dropped for good. The dimension is re-evaluated on every micro-batch, so a table that
    changes affects later events only.

    Adaptive execution does not run inside streaming queries, so a key holding a large share
    of the events would put them all in one join task; ``hot_keys`` spreads those keys over
    ``buckets`` tasks with ``salted_join``. ``broadcast_dim`` ships the dimension to every task
    instead, for a dimension whose size the caller has checked; events then never shuffle."""
    if broadcast_dim:
        return stream.join(F.broadcast(dim), on=on, how="inner")
    if hot_keys:
        return salted_join(stream, dim, on, hot_keys, buckets, spread_by)
    return join_dimension(stream, dim, on)


def group_means(
    df: DataFrame, keys: Iterable[str], measures: Iterable[str], names: dict[str, str] | None = None
) -> DataFrame:
    """``avg_<measure>`` per group. NULL keys form a group; each measure skips its own NULLs and
    is NULL when nothing parses; NaN propagates. Text measures are parsed by the lenient rule."""
    names = names or {}
    schema = df.schema
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        *[F.avg(to_measure(m, schema[m].dataType)).alias(names.get(m, f"avg_{m}")) for m in measures]
    )


def means_over_join(fact: DataFrame, dim: DataFrame, spec: StatsSpec, rows: str | None = None) -> DataFrame:
    """The means of ``group_means(join_dimension(fact, dim, spec.on), ...)``, planned for skew.

    Both sides are collapsed before the join. Facts become one row per (key, fact-side group)
    with the number of results; dimension rows become ``measure_totals``. Both are partial
    aggregations inside the map tasks, so a key holding a large share of either side reaches
    the join as a handful of rows. The mean over the joined rows is then
    ``sum(results * sum) / sum(results * count)`` (NaN and infinities propagate as in a plain
    mean; a group where nothing parses is NULL). ``rows`` names a further column with the
    number of joined rows."""
    weights = (
        fact.where(quoted(spec.on).isNotNull())
        .groupBy(quoted(spec.on), *[quoted(k) for k in spec.fact_keys])
        .agg(F.count(F.lit(1)).alias(_WEIGHT))
    )
    joined = join_dimension(weights, measure_totals(dim, spec), spec.on)
    n = F.col(_WEIGHT)
    means = []
    for m in spec.measures:
        total = F.sum(F.col(f"__sum_{m}") * n)
        count = F.sum(F.col(f"__count_{m}") * n)
        means.append(F.when(count > 0, total / count).alias(spec.mean_name(m)))
    if rows:
        means.append(F.sum(F.col("__rows") * n).alias(rows))
    return joined.groupBy(*[quoted(k) for k in spec.keys]).agg(*means)


def stamped(df: DataFrame, as_of: dt.datetime | None = None, name: str = "timestamp") -> DataFrame:
    """Adds the computation time as ``name``: one value for all rows of one query or batch."""
    return df.withColumn(name, stamp(as_of))


def measure_totals(dim: DataFrame, spec: StatsSpec) -> DataFrame:
    """The dimension collapsed to one row per (key, dimension-side group) with the sum and the
    count of each parsed measure (``__sum_<m>``, ``__count_<m>``) and the number of rows
    (``__rows``): a partial aggregation, so a key with many dimension rows becomes one row before
    any join."""
    schema = dim.schema
    parsed = dim.select(
        quoted(spec.on),
        *[quoted(k) for k in spec.dim_keys],
        *[to_measure(m, schema[m].dataType).alias(m) for m in spec.measures],
    )
    return parsed.groupBy(quoted(spec.on), *[quoted(k) for k in spec.dim_keys]).agg(
        *[F.sum(quoted(m)).alias(f"__sum_{m}") for m in spec.measures],
        *[F.count(quoted(m)).alias(f"__count_{m}") for m in spec.measures],
        F.count(F.lit(1)).alias("__rows"),
    )


#: The days on which a row of a dimension with a history stands: the first (NULL: from the start) and
#: the one on which something else replaces it (NULL: none so far).
PERIOD = ("valid_from", "valid_until")


def with_history(dim: DataFrame, changes: DataFrame, on: str, changed_on: str) -> DataFrame:
    """Every row that a dimension has held, with its ``PERIOD``. ``changes`` has the dimension's
    columns and the day from which a record stands; a key's records of one day together replace all
    that was held for the key before. A row without a key is left out. Only the distinct
    days of each key are put in order, so a key with many rows doesn't gather them in one task."""
    start, end = PERIOD
    rows = dim.withColumn(start, F.lit(None).cast("date")).unionByName(changes.withColumnRenamed(changed_on, start))
    following = F.lead(start).over(Window.partitionBy(quoted(on)).orderBy(F.asc_nulls_first(start)))
    days = rows.select(quoted(on), start).distinct().withColumn(end, following)
    same = (F.col(f"row.`{on}`") == F.col(f"days.`{on}`")) & F.col(f"row.{start}").eqNullSafe(F.col(f"days.{start}"))
    return rows.alias("row").join(days.alias("days"), same).select("row.*", f"days.{end}")


def stands_on(day: Column) -> Column:
    """Whether a row with a ``PERIOD`` stands on the day; without a day, only one never replaced."""
    start, end = (F.col(name) for name in PERIOD)
    return (start.isNull() | F.coalesce(start <= day, end.isNull())) & (end.isNull() | F.coalesce(day < end, F.lit(False)))


def running_means_of_totals(joined: DataFrame, spec: StatsSpec) -> DataFrame:
    """Running means over events joined to ``measure_totals``: the state holds, per group, the
    summed measure totals and counts; the means are a projection after the aggregate, and the
    micro-batch time is added as ``timestamp``."""
    sums = joined.groupBy(*[quoted(k) for k in spec.keys]).agg(
        *[F.sum(f"__sum_{m}").alias(f"__sum_{m}") for m in spec.measures],
        *[F.sum(f"__count_{m}").alias(f"__count_{m}") for m in spec.measures],
    )
    means = [
        F.when(F.col(f"__count_{m}") > 0, F.col(f"__sum_{m}") / F.col(f"__count_{m}")).alias(spec.mean_name(m))
        for m in spec.measures
    ]
    return stamped(sums.select(*[quoted(k) for k in spec.keys], *means))


def running_means(stream: DataFrame, spec: StatsSpec) -> DataFrame:
    """``group_means`` maintained incrementally over all events so far, with the micro-batch
    time as ``timestamp``. The state is a sum and a count per group and measure; it grows with
    the number of groups only and is never evicted, since events carry no event time."""
    return stamped(group_means(stream, spec.keys, spec.measures))
