"""Cleaning: text normalisation, deduplication, measure coercion and validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.functions.measures import parse_measure, to_measure
from podium.functions.text import normalize_text


def quoted(name: str) -> Column:
    """A column by name, safe for names holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_strings(df: DataFrame) -> DataFrame:
    """Lower-cases and edge-trims every top-level STRING column; names, order, types and the
    other columns are unchanged. One projection, so it fuses with the scan."""
    return df.select(
        *[
            normalize_text(quoted(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else quoted(f.name)
            for f in df.schema.fields
        ]
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keeps one row of each set of rows equal in every column, NULL equal to NULL.

    Planned as a partial aggregation before the shuffle, so copies collapse inside each map
    task and a heavily repeated row never lands whole in one reducer."""
    return df.dropDuplicates()


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Converts the listed columns to DOUBLE in place: text by the lenient measure rule, numbers
    as they are; whatever does not parse becomes NULL."""
    wanted = set(columns)
    return df.select(
        *[
            to_measure(f.name, f.dataType).alias(f.name) if f.name in wanted else quoted(f.name)
            for f in df.schema.fields
        ]
    )


def parses(df: DataFrame, column: str) -> Column:
    """Whether a column's value parses as a measure."""
    return to_measure(column, df.schema[column].dataType).isNotNull()


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows where every listed column is non-NULL; zero, negatives and NaN pass."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & quoted(name).isNotNull()
    return df.filter(condition)


def validated(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows whose listed measures all parse, with those measures converted to DOUBLE: the
    measures are coerced, then rows with a NULL measure are dropped."""
    columns = list(columns)
    return require_values(coerce_numeric(df, columns), columns)


def rejected(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows with at least one listed measure that does not parse, text unchanged. With
    ``validated`` it covers every row exactly once."""
    ok = F.lit(True)
    for name in columns:
        ok = ok & parses(df, name)
    return df.filter(~ok)


def rename_conflicts(dim: DataFrame, fact: DataFrame, keys: Iterable[str], prefix: str) -> DataFrame:
    """Renames the dimension's columns that clash with the fact's (join keys excepted) to
    ``prefix + name``, so the fact's copy keeps its name after the join."""
    keys = set(keys)
    clashes = {c: prefix + c for c in dim.columns if c in set(fact.columns) and c not in keys}
    return dim.withColumnsRenamed(clashes) if clashes else dim


def flatten_struct(df: DataFrame, column: str, fields: Iterable[str] | None = None) -> DataFrame:
    """Lifts the named fields, or all fields, of a struct column to top-level columns and drops
    everything else."""
    if fields is None:
        return df.select(f"`{column}`.*")
    return df.select(*[F.col(f"`{column}`.`{f}`").alias(f) for f in fields])


def project(df: DataFrame, *expressions: str) -> DataFrame:
    """Selects and aliases SQL expressions."""
    return df.selectExpr(*expressions)


__all__ = [
    "coerce_numeric",
    "deduplicate",
    "flatten_struct",
    "normalize_strings",
    "parse_measure",
    "project",
    "quoted",
    "rejected",
    "rename_conflicts",
    "require_values",
    "validated",
]
