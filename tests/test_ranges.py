"""Key ranges that hold about equally many rows."""

from __future__ import annotations

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from podium.plans import queries
from podium.sources import tables
from podium.sources.tables import Table, even_starts, overwrite_table, read_even_ranges
from podium.workspace import table_name
from tests.compare import same_rows, spark_rows


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=60), st.integers(1, 12))
def test_starts_split_weights_evenly(weights, partitions):
    keys = list(range(0, 3 * len(weights), 3))
    starts = even_starts(keys, weights, partitions)
    assert starts[0] == 0 and starts == sorted(set(starts)) and len(starts) == min(partitions, len(keys))
    ends = [*[start // 3 for start in starts[1:]], len(keys)]
    for start, end in zip([start // 3 for start in starts], ends):
        assert end - start == 1 or sum(weights[start:end]) <= 2 * sum(weights) / partitions


SHAPES = {
    "even": [*range(2000)], "far apart": [number**3 for number in range(1500)], "one hot": [7] * 900 + [*range(2000)], "hot and few": [5] * 3000 + [*range(12)],
    "three keys": [1, 1, 2, 9], "one key": [4] * 50, "with nulls": [None] * 20 + [*range(500)], "only nulls": [None] * 5, "none": []}


@pytest.mark.parametrize("counted", [50_000, 5])
@pytest.mark.parametrize("shape", SHAPES)
def test_every_row_is_in_one_even_range(spark, scratch, monkeypatch, shape, counted):
    monkeypatch.setattr(tables, "_KEYS", counted)
    keys = SHAPES[shape]
    stored = Table.catalog(table_name("keys", scratch), f"{scratch}/keys")
    overwrite_table(spark.createDataFrame([(key,) for key in keys], "id long"), stored)
    held = [[row.id for row in part.collect()] for part in read_even_ranges(spark, stored, "id", 10)]
    assert sorted(sum(held, []), key=str) == sorted(keys, key=str) and all(held)
    different = len(set(keys) - {None})
    assert len(held) == min(different, 10) or (shape == "only nulls" and len(held) == 1)
    assert all(len(part) <= len(keys) / 5 or len(set(part)) == 1 for part in held if different > 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_planned_ranges(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    found = [tuple(row) for row in queries.plan_read_ranges(spark, folder).collect()]
    for name, key in (("athlete_bio", "athlete_id"), ("athlete_event_results", "result_id")):
        ids = sorted(row[0] for row in queries.table(spark, folder, name).select(key).collect())
        own = sorted(row[1:] for row in found if row[0] == name)
        assert [row[0] for row in own] == list(range(1, 11))
        assert all(one[2] < two[1] for one, two in zip(own, own[1:]))
        for _, first, last, rows in own:
            assert rows == sum(first <= one <= last for one in ids) <= len(ids) / 5 and {first, last} <= set(ids)
        assert sum(row[3] for row in own) == len(ids)


def test_ranges_read_the_bio_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    _, found = spark_rows(queries.read_bio_by_ranges(spark, folder))
    assert same_rows(found, spark_rows(queries.table(spark, folder, queries.BIO))[1]) is None


def test_both_paths_are_compared_over_the_stored_tables(spark, data_dir):
    from podium.plans.reports import compare_paths

    folder = os.path.join(data_dir, "sf0.001")
    wanted = spark_rows(compare_paths(queries.table(spark, folder, queries.BIO), queries.table(spark, folder, queries.RESULTS)))
    assert same_rows(spark_rows(queries.reconcile_stream_and_lake(spark, folder))[1], wanted[1]) is None
