"""Country ratings against plain counts, and the laws of their strengths."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from podium.operators.ratings import country_strength, strengths
from podium.plans import lake, queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wins_match_plain_counts(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    events, countries = {}, set()
    for row in lake.silver(queries.table(spark, tables, queries.RESULTS)).collect():
        place = re.fullmatch("=?([0-9]+)", row.pos or "")
        if place and None not in (row.edition, row.event, row.country_noc):
            events.setdefault((row.edition, row.event), set()).add((int(place[1]), row.country_noc))
            countries.add(row.country_noc)
    wins = Counter((one, two) for own in events.values() for better, one in own for worse, two in own if better < worse and one != two)
    found = {row.country_noc: row for row in queries.country_strength(spark, tables).collect()}
    assert found.keys() == countries
    for name, row in found.items():
        assert row.wins == sum(count for pair, count in wins.items() if pair[0] == name)
        assert row.losses == sum(count for pair, count in wins.items() if pair[1] == name)
        # At the best strengths every country wins as often as they let expect.
        expected = sum(count * row.strength / (row.strength + found[pair[pair[0] == name]].strength) for pair, count in wins.items() if name in pair)
        assert row.wins + 1 == pytest.approx(expected + 2 * row.strength / (row.strength + 1), rel=1e-8)


def test_reversed_results_give_reciprocal_strengths():
    random = np.random.default_rng(1)
    wins = random.integers(0, 5, (30, 30)) * random.integers(0, 2, (30, 30))
    wins[3, :] += 100_000  # one that nearly always wins
    np.fill_diagonal(wins, 0)
    assert np.allclose(strengths(wins) * strengths(wins.T), 1, rtol=1e-8)
    assert strengths(np.zeros((2, 2))).tolist() == [1, 1] and len(strengths(np.zeros((0, 0)))) == 0


def test_no_results_give_no_country(spark):
    nothing = spark.createDataFrame([], "edition string, event string, country_noc string, pos string")
    assert country_strength(nothing).collect() == []
