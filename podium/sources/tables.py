"""Database tables: JDBC in production, or a table in Spark's catalog.

``Table.jdbc`` reads and appends through Spark's JDBC source (connection properties come from
the caller and never appear in ``repr``). ``Table.catalog`` is a Parquet table registered in the
session catalog at a given location; appending creates it when it is missing.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    name: str
    url: str | None = None
    path: str | None = None
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def jdbc(url: str, name: str, **properties: str) -> Table:
        return Table(name, url=url, properties=properties)

    @staticmethod
    def catalog(name: str, path: str | None = None) -> Table:
        return Table(name, path=path)

    @property
    def identifier(self) -> str:
        return ".".join(f"`{part}`" for part in self.name.split("."))


def append_table(df: DataFrame, table: Table) -> None:
    """Appends rows, creating the table on the first write. Nothing is replaced or merged."""
    if table.url:
        df.write.jdbc(table.url, table.name, mode="append", properties=table.properties)
        return
    writer = df.write.mode("append").format("parquet")
    if table.path:
        writer = writer.option("path", table.path)
    writer.saveAsTable(table.identifier)


def overwrite_table(df: DataFrame, table: Table) -> None:
    """Replaces a table's content."""
    if table.url:
        df.write.jdbc(table.url, table.name, mode="overwrite", properties=table.properties)
        return
    writer = df.write.mode("overwrite").format("parquet")
    if table.path:
        writer = writer.option("path", table.path)
    writer.saveAsTable(table.identifier)


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """The table's current rows. A catalog table is refreshed first: streaming queries append
    through their own session, so this session's cached file listing may be stale."""
    if table.url:
        return spark.read.jdbc(table.url, table.name, properties=table.properties)
    spark.catalog.refreshTable(table.identifier)
    return spark.read.table(table.identifier)


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``partitions`` ranges of equal width between the
    bounds. The bounds only set the widths: the first range also takes NULL and everything
    below, the last everything above, so every row falls in exactly one range."""
    if partitions < 1:
        raise ValueError("partitions must be positive")
    partitions = min(partitions, max(upper - lower, 1))
    if partitions == 1:
        return ["1 = 1"]
    stride = (upper - lower) // partitions
    bounds = [lower + stride * i for i in range(1, partitions)]
    col = f"`{column}`"
    preds = [f"{col} < {bounds[0]} OR {col} IS NULL"]
    preds += [f"{col} >= {lo} AND {col} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{col} >= {bounds[-1]}")
    return preds


def key_bounds(spark: SparkSession, table: Table, column: str) -> tuple[int, int]:
    """The smallest and largest non-NULL value of ``column``: one aggregate, which a database
    computes itself (the query is sent as a subquery) and Spark computes from the key column
    alone for a catalog table."""
    col = f"`{column}`"
    if table.url:
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table.name}) bounds"
        row = spark.read.jdbc(table.url, query, properties=table.properties).first()
    else:
        row = read_table(spark, table).selectExpr(f"min({col}) AS lo", f"max({col}) AS hi").first()
    if row is None or row.lo is None:
        return 0, 0
    return int(row.lo), int(row.hi)


def read_by_ranges(
    spark: SparkSession,
    table: Table,
    column: str,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 10,
) -> DataFrame:
    """Reads a table as parallel key ranges of ``column`` without losing or repeating a row.

    Without bounds, the key's own minimum and maximum are used, so the ranges split the rows
    evenly when keys are spread evenly. JDBC tables use Spark's partitioned JDBC scan, one
    query per range. A catalog table is read once per range predicate, each pushed down to the
    Parquet scan."""
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, table, column)
        lower = lo if lower is None else lower
        upper = hi + 1 if upper is None else upper
    if table.url:
        return spark.read.jdbc(
            table.url,
            table.name,
            column=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=partitions,
            properties=table.properties,
        )
    base = read_table(spark, table)
    parts = [base.where(p) for p in range_predicates(column, lower, upper, partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Up to so many different keys are counted one by one; more are described by so many quantiles.
_KEYS, _QUANTILES = 50_000, 400


def _grouped(weights: list[int], most: int) -> list[int]:
    """Puts neighbouring weights together up to ``most``; a larger one stays alone. Returns each group's first place."""
    starts, held = [], most + 1
    for place, weight in enumerate(weights):
        if held + weight > most:
            starts.append(place)
            held = 0
        held += weight
    return starts


def even_starts(keys: list[int], weights: list[int], partitions: int) -> list[int]:
    """The first keys of at most ``partitions`` ranges of similar weight; as many as there are keys, if these
    are fewer. ``keys`` rise; each weight is that of a key and all up to the next one."""
    low, high = 0, sum(weights)
    while low < high:  # the least limit that gives no more ranges than wanted
        middle = (low + high) // 2
        low, high = (low, middle) if len(_grouped(weights, middle)) <= partitions else (middle + 1, high)
    starts = _grouped(weights, low)
    while len(starts) < min(partitions, len(keys)):
        ends = [*starts[1:], len(keys)]
        widest = max((sum(weights[start:end]), start, end) for start, end in zip(starts, ends) if end - start > 1)
        starts = sorted([*starts, widest[1] + (widest[2] - widest[1]) // 2])
    return [keys[start] for start in starts]


def key_weights(keys: DataFrame, column: str) -> tuple[list[int], list[int]]:
    """Keys in rising order, and about how many rows have each or one up to the next. Few different keys
    are counted. Of many, a quantile sketch gives a bounded number; a key that several quantiles name is
    kept apart from the one after it, since it may hold more rows than a range should."""
    key = F.col(f"`{column}`")
    if keys.agg(F.approx_count_distinct(key)).first()[0] <= _KEYS:
        rows = keys.where(key.isNotNull()).groupBy(key.alias("key")).count().orderBy("key").collect()
        return [row["key"] for row in rows], [row["count"] for row in rows]
    shares = [place / _QUANTILES for place in range(_QUANTILES + 1)]
    found = Counter(keys.agg(F.percentile_approx(key, shares, 100 * _QUANTILES)).first()[0])
    heavy = [value for value, times in found.items() if times > _QUANTILES // 50]
    if heavy:
        following = keys.agg(*[F.min(F.when(key > value, key)) for value in heavy]).first()
        others = keys.where(~key.isin(heavy)).agg(F.percentile_approx(key, shares[:: _QUANTILES // 20], 100 * _QUANTILES)).first()[0] or []
        found.update({value: 0 for value in [*following, *others] if value is not None})
    ordered = sorted(found)
    return ordered, [found[value] for value in ordered]


def read_even_ranges(spark: SparkSession, table: Table, column: str, partitions: int = 10) -> list[DataFrame]:
    """A table as ranges of ``column`` (whole numbers) that hold about equally many rows, each row in one.

    Unlike ranges of equal width, these don't depend on how the keys are spread. Rows with equal keys stay
    together, so a range is larger than its share only if one key is. NULL keys are in the first range.
    A table without keys is one range, one without rows none."""
    if table.url:
        keys = spark.read.jdbc(table.url, f"(SELECT {column} FROM {table.name}) AS their_keys", properties=table.properties)
    else:
        keys = read_table(spark, table).select(f"`{column}`")
    starts = even_starts(*key_weights(keys, column), partitions)
    col = f"`{column}`" if not table.url else column
    if not starts:
        whole = read_table(spark, table)
        return [] if whole.isEmpty() else [whole]
    bounds = [f"{col} >= {low} AND {col} < {high}" for low, high in zip(starts, starts[1:])] + [f"{col} >= {starts[-1]}"]
    bounds[0] = f"{col} < {starts[1]} OR {col} IS NULL" if len(starts) > 1 else "1 = 1"
    if table.url:
        return [spark.read.jdbc(table.url, table.name, predicates=[bound], properties=table.properties) for bound in bounds]
    return [read_table(spark, table).where(bound) for bound in bounds]
