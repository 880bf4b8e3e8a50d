"""The tables over the Games' history, with hand-written results. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from podium.operators.history import athlete_careers, body_trends, medal_table
from podium.operators.stats import stands_on, with_history
from podium.plans import queries

RESULTS = "athlete_id long, edition string, country_noc string, sport string, event string, medal string, is_team_sport boolean"


def test_medals_count_once_per_team_and_per_athlete(spark):
    rows = [
        (1, "2000 x", "aaa", "s", "relay", "gold", True), (2, "2000 x", "aaa", "s", "relay", "gold", True),
        (3, "2000 x", "bbb", "s", "run", "gold", False), (4, "2000 x", "bbb", "s", "run", "gold", None), (4, "2000 x", "bbb", "s", "run", "gold", False),
        (5, "2000 x", "ccc", "s", "run", "gold", False), (None, None, None, "s", None, "bronze", False), (6, "2000 x", "ddd", "s", "run", None, False)]
    found = sorted(map(tuple, medal_table(spark.createDataFrame(rows, RESULTS)).collect()), key=str)
    assert found == sorted([("2000 x", "aaa", 1, 0, 0, 2), ("2000 x", "bbb", 2, 0, 0, 1), ("2000 x", "ccc", 1, 0, 0, 2), (None, None, 0, 0, 1, 1)], key=str)


def test_careers_ignore_copies(spark):
    rows = [(1, "2000 x", "a", "s", "e", "gold", False)] * 2 + [(1, "1996 x", "a", "t", None, "gold", False), (1, "late", "a", None, "e", None, False), (2, None, "a", None, None, None, None), (None, "2000 x", "a", "s", "e", "gold", False)]
    bio = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (3, "c")], "athlete_id long, name string")
    assert sorted(map(tuple, athlete_careers(spark.createDataFrame(rows, RESULTS), bio).collect())) == [(1, "a", 3, 1996, 2000, 2, 2, 0, 0), (2, None, 0, None, None, 0, 0, 0, 0)]


def test_careers_hold_no_row_for_every_count(spark):
    """Distinct counts side by side would expand every row."""
    careers = athlete_careers(spark.createDataFrame([], RESULTS), spark.createDataFrame([], "athlete_id long, name string"))
    assert "Expand" not in careers._jdf.queryExecution().optimizedPlan().toString()


def test_trend_is_the_slope_per_decade(spark):
    rows = [("s", "f", "2000 x", "170", "60"), ("s", "f", "2010 x", "172", "NaN"), ("s", "f", "2020 x", "174", "?"), ("s", "f", "x", "999", "1"), ("s", None, "2000 x", "170", "60")]
    found = body_trends(spark.createDataFrame(rows, "sport string, sex string, edition string, height string, weight string")).orderBy("sex").collect()
    assert [tuple(row) for row in found] == [("s", None, None, None, 1, 1), ("s", "f", pytest.approx(2.0), None, 3, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_landed_record_is_accounted_for(spark, data_dir, folder):
    rows = queries.lake_load_audit(spark, f"{data_dir}/{folder}").collect()
    assert sorted(row["table_name"] for row in rows) == ["athlete_bio", "athlete_event_results"]
    assert all(row["landed"] == row["copies"] + row["unmatched"] + row["matched"] and row["files"] for row in rows)


def test_each_day_sees_the_rows_that_stood_on_it(spark):
    schema = "id long, height string"
    rows = spark.createDataFrame([(1, "old"), (1, "old"), (2, "kept"), (None, "no key")], schema)
    changes = spark.createDataFrame(
        [(1, "first", "2024-08-01"), (1, "other", "2024-08-01"), (1, None, "2024-08-03"), (3, "new", "2024-08-02")],
        f"{schema}, day string").withColumn("day", F.col("day").cast("date"))
    dated = with_history(rows, changes, "id", "day")
    assert dated.count() == 7  # a row without a key matches nothing and is left out
    seen = {day: sorted(dated.where(stands_on(F.lit(day).cast("date"))).select("id", "height").collect(), key=str) for day in ("2024-07-31", "2024-08-01", "2024-08-02", "2024-08-04", None)}
    now = [(1, None), (2, "kept"), (3, "new")]
    assert {day: list(map(tuple, found)) for day, found in seen.items()} == {
        "2024-07-31": [(1, "old"), (1, "old"), (2, "kept")],
        "2024-08-01": [(1, "first"), (1, "other"), (2, "kept")],
        "2024-08-02": [(1, "first"), (1, "other"), (2, "kept"), (3, "new")],
        "2024-08-04": now, None: now}
