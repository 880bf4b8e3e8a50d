"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by the reference points nearest to it, and listed under each of them.
Vectors that are close share most of these points, so the members of one list that have enough
points in common are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.tables import saved

#: Reference points, how many of them describe a vector, and how many two vectors must share.
PIVOTS, NEAREST, SHARED = 128, 10, 2
#: Vectors that the reference points are chosen from.
SAMPLE = 64 * PIVOTS
#: The most members of one list that a task holds is twice this.
BLOCK = 2000


def _rows(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(row, np.float64) for row in column.to_pylist()]


def _units(pivots: np.ndarray):
    """Scales vectors to length one and finds their nearest pivots. A vector of another dimension
    than the pivots' meets the part of each pivot that it has places for."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, nearest = [], []
            for vector in _rows(batch.column("vector")):
                unit = vector / np.abs(vector).max()
                unit /= np.sqrt(unit @ unit)
                shared = min(len(unit), pivots.shape[1])
                closeness = pivots[:, :shared] @ unit[:shared]
                units.append(unit.tobytes())
                nearest.append(np.argsort(-closeness, kind="stable")[:NEAREST].tolist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("copies"), pa.array(units, pa.binary()), pa.array(nearest, pa.list_(pa.int32()))], ["id", "label", "copies", "unit", "nearest"])

    return describe


def spread_pivots(sample: np.ndarray, closest: float) -> np.ndarray:
    """Up to PIVOTS rows of the sample, none with a cosine above ``closest`` to one before it. So a crowd of similar
    vectors gives one pivot, not most of them, and its members agree on the order of the others."""
    chosen = np.zeros((0, sample.shape[1]))
    for unit in sample:
        if len(chosen) < PIVOTS and (chosen @ unit <= closest).all():
            chosen = np.vstack([chosen, unit])
    return chosen


def _connected(count: int, ones: np.ndarray, twos: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest one that links reach."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, ones, before[twos])
        np.minimum.at(least, twos, before[ones])
        least = least[least]
        if (least == before).all():
            return least


def _compare(threshold: float, shared: int):
    """Links within one block pair of a list: how many each vector has, and to which one it leads.
    A link that several lists find is counted in the list of the first pivot that both ends share."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids, copies, own = (table[name].to_numpy() for name in ("id", "copies", "own"))
        units = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        nearest = np.array(table["nearest"].to_pylist(), np.int64)
        pivot, single = table["pivot"][0].as_py(), table["low"][0].as_py() == table["high"][0].as_py()
        ones, twos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in range(len(ids)):
            rest = slice(row + 1, None)
            near = (units[rest] @ units[row] >= threshold) & (single | (own[rest] != own[row]))
            near = np.flatnonzero(near) + row + 1
            common = (nearest[near][:, :, None] == nearest[row][None, None, :]).any(2)
            first = np.where(common, nearest[near], PIVOTS).min(1, initial=PIVOTS)
            near = near[(common.sum(1) >= shared) & (first == pivot)]
            ones.append(np.full(len(near), row))
            twos.append(near)
        one, two = np.concatenate(ones), np.concatenate(twos)
        links = np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
        found = np.flatnonzero(links)
        lead = _connected(len(ids), one, two)[found]
        return pa.table({"id": ids[found], "lead": ids[lead], "n_links": links[found].astype(np.int64)})

    return compare


def similar_vectors(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.98) -> DataFrame:
    """Groups vectors of equal label whose cosine is at least ``threshold``, directly or through others.

    Returns per row: ``id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is its own). A null label, and a vector that
    is null, empty, zero or holds a null or non-finite component, is linked with nothing. Equal
    vectors are indexed once and counted as often as they occur. The pivots are a bounded sample;
    every vector is indexed. Lists longer than a block are compared in pairs of blocks by several
    tasks. A row without an id is returned as kept, without links. Ids are expected to be unique.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    finite = lambda part: part.isNotNull() & ~F.isnan(part) & (F.abs(part) != float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda part: part != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    usable = rows.where(F.coalesce(usable, F.lit(False)))
    # Zero of either sign is one value.
    usable = usable.withColumn("vector", F.transform("vector", lambda part: part + F.lit(0.0)))
    same = saved(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "same")

    order = F.xxhash64("id")
    sample = [np.asarray(row["vector"]) for row in same.orderBy(order, "id").limit(SAMPLE).select("vector").collect()]
    units = np.zeros((len(sample), max([len(one) for one in sample], default=1)))
    for row, one in enumerate(sample):
        units[row, : len(one)] = one / np.abs(one).max()
    units /= np.maximum(np.sqrt((units**2).sum(1, keepdims=True)), 1e-300)
    # Two pivots are further apart than the two ends of any pair of links.
    pivots = spread_pivots(units, 2 * threshold**2 - 1)

    label_type = same.schema["label"].dataType.simpleString()
    described = same.mapInArrow(_units(pivots), f"id long, label {label_type}, copies long, unit binary, nearest array<int>")
    listed = saved(described.withColumn("dimension", F.length("unit")), "described")
    keys = ["label", "dimension", "pivot"]
    listed = listed.withColumn("pivot", F.explode("nearest"))
    lengths = listed.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    listed = listed.join(lengths, keys).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    listed = listed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    found = saved(listed.groupBy(*keys, "low", "high").applyInArrow(_compare(threshold, min(SHARED, len(pivots))), "id long, lead long, n_links long"), "found")

    grouped = components(found.select("id", "lead")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    same = same.join(links, "id", "left").join(grouped, "id", "left")
    same = same.select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    linked = usable.join(same, ["label", "vector"]).select("id", "links", "component")
    result = rows.select("id").join(linked, "id", "left")
    result = result.select(F.col("id").alias(id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True)))
