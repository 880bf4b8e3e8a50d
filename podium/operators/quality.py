"""Quality reports: the rows each job drops or multiplies, kept for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.measures import parse_measure
from podium.operators.cleaning import quoted


def unmatched(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Fact rows whose key is NULL or equals no key of the dimension: the rows an inner join
    drops. The dimension's keys are joined with their repeats: an aggregate between the shuffle
    and the join would keep adaptive execution from splitting a key that holds many facts."""
    keys = dim.select(quoted(on).alias("__key"))
    return fact.join(keys, quoted(on) == F.col("__key"), "left_anti")


def repeated_keys(df: DataFrame, key: str, count_name: str = "variants") -> DataFrame:
    """Keys held by more than one row, with their number of rows. Counting is a partial
    aggregation, so a hot key is summed inside each map task before the shuffle."""
    return (
        df.groupBy(quoted(key))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def all_null(df: DataFrame) -> F.Column:
    """Whether every column of a row is NULL."""
    condition = F.lit(True)
    for name in df.columns:
        condition = condition & quoted(name).isNull()
    return condition


def out_of_order(
    records: DataFrame,
    within: list[str],
    position: str,
    time: str,
    block: int = 100_000,
) -> DataFrame:
    """Records whose ``time`` is earlier than that of a record before them (by ``position``)
    in the same ``within`` group, with ``latest_before``: the greatest earlier time.

    The running maximum is computed without holding a whole group in one task: positions are
    cut into blocks of ``block``; a window runs inside each block (at most ``block`` rows when
    positions are unique), and a second window runs over the per-block maxima, one row per
    block, to carry the maximum of all earlier blocks."""
    keys = [quoted(c) for c in within]
    cut = F.floor(quoted(position) / F.lit(block)).alias("__block")
    rows = records.select(*keys, quoted(position), quoted(time), cut)
    inside = Window.partitionBy(*keys, "__block").orderBy(quoted(position)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__inside", F.max(quoted(time)).over(inside))
    blocks = rows.groupBy(*keys, "__block").agg(F.max(quoted(time)).alias("__block_max"))
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__earlier", F.max("__block_max").over(earlier)).drop("__block_max")
    joined = rows.join(blocks, [*within, "__block"], "inner")
    latest = F.greatest(F.col("__inside"), F.col("__earlier"))
    return (
        joined.withColumn("latest_before", latest)
        .where(quoted(time) < F.col("latest_before"))
        .select(*[quoted(c) for c in within], quoted(position), quoted(time), "latest_before")
    )


def repeats(records: DataFrame, content: list[str], order: list[str]) -> DataFrame:
    """Records whose ``content`` columns equal, NULL equal to NULL, those of an earlier record by
    ``order``; each carries the position of the first such record as ``first_<column>``.

    The first record of each content is found by a partial aggregation (so a heavily repeated
    message collapses inside the map tasks), then joined back on the content with null-safe
    equality; adaptive execution splits the join partition of a content with many copies."""
    first = records.groupBy(*[quoted(c) for c in content]).agg(
        F.min(F.struct(*[quoted(c) for c in order])).alias("__first"),
        F.count(F.lit(1)).alias("__copies"),
    ).where(F.col("__copies") > 1)
    renamed = first.select(*[quoted(c).alias(f"__c_{c}") for c in content], "__first")
    cond = None
    for c in content:
        eq = quoted(c).eqNullSafe(F.col(f"__c_{c}"))
        cond = eq if cond is None else cond & eq
    joined = records.join(renamed, cond, "inner")
    is_first = None
    for c in order:
        eq = quoted(c).eqNullSafe(F.col(f"__first.{c}"))
        is_first = eq if is_first is None else is_first & eq
    return joined.where(~is_first).select(
        *[quoted(c) for c in records.columns],
        *[F.col(f"__first.{c}").alias(f"first_{c}") for c in order],
    )


def parse_outcomes(df: DataFrame, measures: list[str]) -> DataFrame:
    """How the text of each measure parses: ``measure, outcome, rows`` with outcome one of
    ``number``, ``nan``, ``infinite``, ``empty`` (blank text), ``missing`` (NULL) and
    ``unparseable``. The measures are unpivoted into one column and counted with a partial
    aggregation."""
    text = F.col("__text")
    value = parse_measure(text)
    outcome = (
        F.when(text.isNull(), F.lit("missing"))
        .when(F.trim(text) == "", F.lit("empty"))
        .when(value.isNull(), F.lit("unparseable"))
        .when(F.isnan(value), F.lit("nan"))
        .when(F.abs(value) == F.lit(float("inf")), F.lit("infinite"))
        .otherwise(F.lit("number"))
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), quoted(m).cast("string").alias("__text")) for m in measures]))
    return (
        df.select(pairs.alias("__m"))
        .select("__m.measure", F.col("__m.__text").alias("__text"))
        .groupBy("measure", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
