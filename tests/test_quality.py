"""The quality reports on rows small enough to check by eye."""

from __future__ import annotations

from podium.operators.quality import all_null, out_of_order, parse_outcomes, repeats


def _rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_repeats_point_to_the_first_record(spark):
    records = spark.createDataFrame([(1, "k", "v"), (2, "k", "v"), (3, "k", None), (4, "k", None), (5, None, "v"), (6, "k", "w")], "at int, key string, value string")
    assert _rows(repeats(records, ["key", "value"], ["at"])) == [(2, "k", "v", 1), (4, "k", None, 3)]


def test_out_of_order_looks_across_blocks_but_not_partitions(spark):
    records = spark.createDataFrame([(0, 0, 10), (0, 1, 30), (0, 2, 20), (0, 3, 30), (0, 9, 25), (1, 0, 5), (1, 1, None), (1, 2, 4)], "part int, at int, time int")
    expected = [(0, 2, 20, 30), (0, 9, 25, 30), (1, 2, 4, 5)]
    assert _rows(out_of_order(records, ["part"], "at", "time", block=2)) == expected
    assert _rows(out_of_order(records, ["part"], "at", "time")) == expected


def test_parse_outcomes_count_every_kind(spark):
    texts = ["180", " 1.5e2 ", "NaN", "-Infinity", "  ", "", None, "6 ft"]
    measures = spark.createDataFrame([(text, "70") for text in texts], "height string, weight string")
    assert _rows(parse_outcomes(measures, ["height", "weight"])) == sorted([
        ("height", "number", 2), ("height", "nan", 1), ("height", "infinite", 1), ("height", "empty", 2),
        ("height", "missing", 1), ("height", "unparseable", 1), ("weight", "number", 8)], key=repr)


def test_all_null_needs_every_column(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "", None), (3, None, 0.0)], "id int, text string, number double")
    measured = rows.select("text", "number")
    assert [row[0] for row in rows.select(all_null(measured)).collect()] == [True, False, False]
