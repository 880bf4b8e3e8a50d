"""The changing bio and the events that waited for it, against plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from podium.operators.cleaning import coerce_numeric, normalize_strings
from podium.plans import queries, stream


def _versions(rows, changes):
    """For every athlete the days from which something stands, in order, with the rows of each."""
    found = {}
    for row in rows:
        found.setdefault(row[0], {}).setdefault(dt.date.min, []).append(row)
    for *row, day in changes:
        found.setdefault(row[0], {}).setdefault(day, []).append(tuple(row))
    return {athlete: sorted(days.items()) for athlete, days in found.items()}


def _standing(versions, day):
    return next((rows for since, rows in reversed(versions) if since <= day), [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_what_stood_on_each_day(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    bio, changes = ([tuple(row) for row in normalize_strings(queries.table(spark, tables, name)).collect()] for name in (queries.BIO, "athlete_bio_changes"))
    versions = _versions(bio, changes)
    history = [tuple(row) for row in queries.athlete_bio_history(spark, tables).collect()]
    assert len(history) == len(set(history))
    days = sorted({change[-1] for change in changes})
    for day in (days[0] - dt.timedelta(1), *days, days[-1] + dt.timedelta(1)):
        valid = [row[:-2] for row in history if (row[-2] or dt.date.min) <= day < (row[-1] or dt.date.max)]
        wanted = {row for own in versions.values() for row in _standing(own, day)}
        assert len(valid) == len(wanted) and set(valid) == wanted
    # An unbroken run is one entry: none begins on the day on which an equal one ends.
    ends = {(row[:-2], row[-1]) for row in history if row[-1]}
    assert not any((row[:-2], row[-2]) in ends for row in history)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_held_events_are_released_by_the_first_valid_change(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    measured = lambda name: coerce_numeric(queries.table(spark, tables, name), ["height", "weight"])
    bio = [tuple(row) for row in measured(queries.BIO).select("athlete_id", "height", "weight").collect()]
    changes = [tuple(row) for row in measured("athlete_bio_changes").select("athlete_id", "height", "weight", "changed_on").collect()]
    versions = _versions(bio, changes)
    fits = lambda rows: any(row[1] is not None and row[2] is not None for row in rows)
    wanted = set()
    for event in stream.decode_events(queries.table(spark, tables, "result_messages"), keep=("partition", "offset", "timestamp")).collect():
        own, day = versions.get(event.athlete_id, []), event.timestamp.date()
        if event.athlete_id is not None and not fits(_standing(own, day)):
            released = next((since for since, rows in own if since > day and fits(rows)), None)
            wanted.add((event.partition, event.offset, event.athlete_id, event.sport, event.medal, day, released))
    found = queries.retry_unmatched_events(spark, tables)
    assert found.columns == ["partition", "offset", "athlete_id", "sport", "medal", "held_on", "released_on"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted and any(row[-1] for row in rows)
