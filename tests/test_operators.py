"""The small operators, each on rows the test builds, odd values included."""

from __future__ import annotations

import math
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from podium.operators.cleaning import (
    coerce_numeric,
    flatten_struct,
    normalize_strings,
    project,
    rejected,
    rename_conflicts,
    require_values,
    validated,
)
from podium.operators.quality import repeated_keys, unmatched
from podium.operators.stats import group_means
from podium.streaming.sinks import console_sink


def test_require_values_keeps_zero_negative_and_nan(spark):
    df = spark.createDataFrame(
        [(1, 0.0, -1.0), (2, float("nan"), 1.0), (3, None, 1.0), (4, 1.0, None)], "id int, h double, w double"
    )
    assert sorted(r.id for r in require_values(df, ["h", "w"]).collect()) == [1, 2]


def test_validated_and_rejected_cover_every_row_once(spark):
    df = spark.createDataFrame(
        [(1, "180", "80"), (1, "180", "80"), (2, "NaN", "-1"), (3, "", "80"), (4, "6 ft 1", "80"), (5, None, None)],
        "id int, height string, weight string",
    )
    ok = validated(df, ["height", "weight"])
    bad = rejected(df, ["height", "weight"])
    assert dict(ok.dtypes) == {"id": "int", "height": "double", "weight": "double"}
    assert sorted(r.id for r in ok.collect()) == [1, 1, 2]
    assert sorted(r.id for r in bad.collect()) == [3, 4, 5]
    assert [r.height for r in bad.orderBy("id").collect()] == ["", "6 ft 1", None]


def test_coerce_numeric_takes_text_and_numbers(spark):
    df = spark.createDataFrame([("180d", 72), (" 1e2 ", None)], "height string, weight int")
    rows = coerce_numeric(df, ["height", "weight"]).collect()
    assert [tuple(r) for r in rows] == [(180.0, 72.0), (100.0, None)]


def test_rename_conflicts_keeps_the_key(spark):
    fact = spark.createDataFrame([(1, "USA")], "athlete_id int, country_noc string")
    dim = spark.createDataFrame([(1, "UKR", "Male")], "athlete_id int, country_noc string, sex string")
    assert rename_conflicts(dim, fact, ["athlete_id"], "bio_").columns == ["athlete_id", "bio_country_noc", "sex"]
    assert rename_conflicts(dim.drop("country_noc"), fact, ["athlete_id"], "bio_").columns == ["athlete_id", "sex"]


def test_flatten_struct_and_project(spark):
    df = spark.createDataFrame([((1, "a"), 9)], "data struct<id:int,s:string>, other int")
    assert flatten_struct(df, "data").columns == ["id", "s"]
    assert [tuple(r) for r in flatten_struct(df, "data", ["s"]).collect()] == [("a",)]
    assert [tuple(r) for r in project(df, "CAST(other AS STRING) AS key", "data.id + 1 AS next").collect()] == [("9", 2)]


def test_normalize_strings_handles_dotted_names(spark):
    df = spark.createDataFrame([(" A ", 1)], "`a.b` string, n int")
    out = normalize_strings(df)
    assert out.columns == ["a.b", "n"] and out.first()[0] == "a"


def test_group_means_null_groups_and_nan(spark):
    df = spark.createDataFrame(
        [(None, "180"), (None, "x"), ("a", "NaN"), ("a", "170"), ("b", None)], "g string, height string"
    )
    rows = {r.g: r.avg_height for r in group_means(df, ["g"], ["height"]).collect()}
    assert rows[None] == 180.0 and math.isnan(rows["a"]) and rows["b"] is None


def test_unmatched_keeps_null_keys_and_repeated_keys_counts(spark):
    fact = spark.createDataFrame([(1, "x"), (None, "y"), (7, "z")], "k int, v string")
    dim = spark.createDataFrame([(1,), (1,)], "k int")
    assert sorted((r.v for r in unmatched(fact, dim, "k").collect())) == ["y", "z"]
    assert [tuple(r) for r in repeated_keys(dim.union(spark.createDataFrame([(2,)], "k int")), "k").collect()] == [(1, 2)]


def test_console_sink_prints_every_row(spark, capsys):
    df = spark.range(45).select(F.col("id"), F.concat(F.lit("x" * 30), F.col("id").cast("string")).alias("long"))
    console_sink(None)(df.repartition(3), 4)
    out = capsys.readouterr().out
    assert out.count("\n") == 46 and ("x" * 30 + "44") in out
    console_sink(20)(df, 5)
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_running_means_on_rows_and_on_totals_agree(spark):
    from podium.operators.stats import measure_totals, running_means, running_means_of_totals
    from podium.spec import StatsSpec

    spec = StatsSpec(on="k", keys=("g", "sex"), dim_keys=("sex",), measures=("h",))
    # Made-up events and a dimension with a repeated key, a NaN and a measure that does not parse.
    events = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "b")], "k bigint, g string")
    dim = spark.createDataFrame([(1, "m", "180"), (1, "m", "170"), (2, "m", "NaN"), (3, "f", "x")], "k bigint, sex string, h string")
    rows = running_means(events.join(dim, "k"), spec)
    totals = running_means_of_totals(events.join(measure_totals(dim, spec), "k"), spec)
    assert rows.columns == totals.columns == ["g", "sex", "avg_h", "timestamp"]
    a = {(r.g, r.sex): r.avg_h for r in rows.collect()}
    b = {(r.g, r.sex): r.avg_h for r in totals.collect()}
    assert a.keys() == b.keys() == {("a", "m"), ("b", "f")}
    assert math.isnan(a[("a", "m")]) and math.isnan(b[("a", "m")])
    assert a[("b", "f")] is None and b[("b", "f")] is None


def test_log_sink_prints_every_row_from_its_task(tmp_path):
    """In a session of its own, whose output can be caught whole."""
    program = """
from pyspark.sql import SparkSession, functions as F
from podium.streaming.sinks import log_sink
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").getOrCreate()
rows = spark.range(0, 500, 1, 4).select("id", F.when(F.col("id") % 2 == 0, F.repeat(F.lit("x"), 300)).alias("text"))
log_sink()(rows, 7)
"""
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, timeout=120, cwd=Path(__file__).parents[1])
    lines = (done.stdout + done.stderr).splitlines()
    assert done.returncode == 0 and "-------- batch 7: id | text" in lines
    wanted = [f"{number} | {'NULL' if number % 2 else 'x' * 300}" for number in range(500)]
    assert sorted(line for line in lines if line.split(" | ")[0].isdigit()) == sorted(wanted)
