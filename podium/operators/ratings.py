"""Countries rated by who finishes ahead of whom."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def placed_results(results: DataFrame) -> DataFrame:
    """The distinct places of every country in every event. A result has a place if its position is a
    number, alone or after one equals sign; a team that is entered once for each athlete counts once."""
    place = F.regexp_extract("pos", r"^=?([0-9]+)\z", 1).try_cast("decimal(38,0)")
    rows = results.select("edition", "event", "country_noc", place.alias("place"))
    return rows.dropna().distinct()


def wins_between(placed: DataFrame) -> DataFrame:
    """How often each ``winner`` finished ahead of each ``loser`` in the same event."""
    event = ["edition", "event"]
    ahead, behind = placed.toDF(*event, "winner", "better"), placed.toDF(*event, "loser", "worse")
    return ahead.join(behind, event).where("better < worse and winner <> loser").groupBy("winner", "loser").agg(F.count("*").alias("wins"))


def strengths(wins: np.ndarray) -> np.ndarray:
    """The strengths under which the given wins (row over column) are likeliest, if one side of a pair wins
    with a chance of its share in the strengths of both. One more win and one more loss against an opponent of
    strength 1 keep every strength finite. Found by Newton's method on their logarithms."""
    count = len(wins)
    wins = np.pad(wins.astype(float), (0, 1), constant_values=1)
    met, level = wins + wins.T, np.zeros(count + 1)
    np.fill_diagonal(met, 0)

    def score(level: np.ndarray) -> float:
        return -(wins * np.logaddexp(0, level[None, :] - level[:, None]) * (met > 0)).sum()

    for _ in range(100):
        chance = 1 / (1 + np.exp(level[None, :] - level[:, None]))
        slope = (wins * (met > 0)).sum(1) - (met * chance).sum(1)
        bend = met * chance * (1 - chance)
        step = np.zeros(count + 1)
        step[:-1] = np.linalg.solve((np.diag(bend.sum(1)) - bend)[:-1, :-1], slope[:-1])
        while score(level + step) < score(level) - 1e-9 * abs(score(level)):
            step /= 2
        level = level + step
        if np.abs(step).max(initial=0) < 1e-12:
            break
    return np.exp(level[:-1])


def country_strength(results: DataFrame) -> DataFrame:
    """``wins``, ``losses`` and ``strength`` of every country with a placed result. Spark counts the wins; only the
    totals between pairs of countries, whose number doesn't grow with the results, are rated in one place."""
    placed = placed_results(results).persist()
    names = sorted(row[0] for row in placed.select("country_noc").distinct().collect())
    number = {name: place for place, name in enumerate(names)}
    wins = np.zeros((len(names), len(names)), np.int64)
    for row in wins_between(placed).collect():
        wins[number[row["winner"]], number[row["loser"]]] = row["wins"]
    placed.unpersist()
    columns = [names, wins.sum(1).tolist(), wins.sum(0).tolist(), strengths(wins).tolist()]
    return results.sparkSession.createDataFrame(list(zip(*columns, strict=True)), "country_noc string, wins bigint, losses bigint, strength double")
