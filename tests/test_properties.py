"""Laws: cleaning is idempotent and blind to case and edge spaces; range predicates cover every
key once; delivery to several sinks computes the batch once and stops at a failing sink."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.operators.cleaning import deduplicate, normalize_strings
from podium.plans import lake, queries
from podium.sources.tables import range_predicates
from podium.streaming.sinks import fan_out
from tests.compare import same_rows, spark_rows


@pytest.mark.parametrize("name", ["athlete_bio", "athlete_event_results"])
def test_silver_is_idempotent(spark, data_dir, name):
    df = queries.table(spark, os.path.join(data_dir, "odd"), name)
    once = lake.silver(df)
    twice = lake.silver(once)
    assert same_rows(spark_rows(twice)[1], spark_rows(once)[1]) is None


def test_deduplicate_is_idempotent(spark, data_dir):
    df = queries.table(spark, os.path.join(data_dir, "odd"), "athlete_event_results")
    once = deduplicate(df)
    assert same_rows(spark_rows(deduplicate(once))[1], spark_rows(once)[1]) is None


def test_silver_ignores_case_and_edge_spaces(spark, data_dir):
    df = queries.table(spark, os.path.join(data_dir, "odd"), "athlete_event_results")
    # Upper-casing is not reversible for every letter (sharp s becomes SS), so the law is checked
    # on rows whose text keeps its length when upper-cased.
    safe = F.lit(True)
    for c, t in df.dtypes:
        if t == "string":
            safe = safe & (F.col(c).isNull() | (F.length(F.upper(F.col(c))) == F.length(F.col(c))))
    keep = df.where(safe)
    shouted = keep.select(
        *[F.concat(F.lit("  "), F.upper(c), F.lit(" ")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )
    assert same_rows(spark_rows(lake.silver(shouted).select(*df.columns))[1], spark_rows(lake.silver(keep))[1]) is None


# Text made up for the test: letters, spaces, tabs, Greek and dotted capitals.
text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aAbB \tΣσİi.")), max_size=8))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), text, text), max_size=12))
def test_normalize_then_dedup_is_stable(spark, rows):
    df = spark.createDataFrame(rows, "k int, a string, b string")
    once = deduplicate(normalize_strings(df))
    twice = deduplicate(normalize_strings(once))
    assert same_rows(spark_rows(twice)[1], spark_rows(once)[1]) is None
    assert once.count() <= df.count()


@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-10**7, 10**7)), max_size=40),
    lower=st.integers(-100, 100),
    width=st.integers(0, 10**6),
    parts=st.integers(1, 12),
)
def test_range_predicates_cover_every_key_once(keys, lower, width, parts):
    preds = range_predicates("k", lower, lower + width, parts)
    assert 1 <= len(preds) <= parts
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE t (k BIGINT)")
    if keys:
        con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    sql = " UNION ALL ".join(f"SELECT k FROM t WHERE {p.replace('`', '')}" for p in preds)
    got = sorted(con.execute(sql).fetchall(), key=repr)
    assert got == sorted([(k,) for k in keys], key=repr)


def test_fan_out_stops_at_failing_sink(spark):
    seen = []

    def first(batch, batch_id):
        seen.append(("first", batch_id, batch.count()))

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    def third(batch, batch_id):
        seen.append(("third", batch_id))

    batch = spark.range(5)
    with pytest.raises(RuntimeError):
        fan_out(first, broken, third)(batch, 7)
    # At-least-once: the first sink has the batch, the later ones do not; a retry repeats it.
    assert seen == [("first", 7, 5)]
    assert not batch.is_cached


@pytest.mark.parametrize("block", [1, 7, 97, 10**6])
def test_out_of_order_does_not_depend_on_block_size(spark, data_dir, block):
    from podium.operators.quality import out_of_order
    from podium.plans.sql import statement
    from tests.compare import duckdb_rows

    tables = os.path.join(data_dir, "sf0.01")
    messages = queries._result_messages(spark, tables)
    got = out_of_order(messages, ["topic", "partition"], "offset", "timestamp", block=block)
    _, expected = duckdb_rows(tables, statement("late_result_messages"))
    assert same_rows(spark_rows(got)[1], expected) is None


# Text made up for the test: quotes, backslashes, control characters, non-ASCII, surrogates excluded.
event_text = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x2FFF), max_size=12),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(
        st.tuples(st.integers(0, 10**6), st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), event_text, event_text),
        min_size=1,
        max_size=8,
    )
)
def test_decoding_inverts_encoding(spark, events):
    from podium.functions.messages import encode_keyed
    from podium.plans.stream import decode_events

    df = spark.createDataFrame(events, "result_id bigint, athlete_id bigint, sport string, medal string")
    messages = encode_keyed(df, "result_id", ["athlete_id", "sport", "medal"])
    back = decode_events(messages, rule="json").collect()
    assert [tuple(r) for r in back] == [(a, s, m) for _, a, s, m in events]
    # The strip rule deletes every backslash, so it gives the text back exactly when nothing in it
    # needed a JSON escape: no quote, backslash or control character.
    def plain_text(x):
        return x is None or not any(c in '"\\' or ord(c) < 0x20 for c in x)

    plain = [(a, s, m) for _, a, s, m in events if plain_text(s) and plain_text(m)]
    stripped = decode_events(messages.where(~F.col("value").contains("\\")), rule="strip").collect()
    assert sorted(map(tuple, stripped), key=repr) == sorted(plain, key=repr)


def test_ranges_without_bounds_use_the_key_span(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from podium.sources.tables import Table, overwrite_table, read_by_ranges

    bio = queries.table(spark, os.path.join(data_dir, "sf0.01"), "athlete_bio")
    stored = Table.catalog("ranges_" + scratch.rsplit("-", 1)[-1], f"{scratch}/bio")
    overwrite_table(bio, stored)
    ranged = read_by_ranges(spark, stored, "athlete_id", partitions=10)
    assert same_rows(spark_rows(ranged)[1], spark_rows(bio)[1]) is None
    # With the key's own span, no range holds most of the rows.
    from podium.sources.tables import key_bounds, range_predicates

    lo, hi = key_bounds(spark, stored, "athlete_id")
    sizes = [bio.where(p).count() for p in range_predicates("athlete_id", lo, hi + 1, 10)]
    assert sum(sizes) == bio.count() and max(sizes) < bio.count() / 2


def python_measure(text):
    """The measure rule in plain Python: a decimal number with optional sign, fraction,
    exponent and d/f suffix, or NaN or Infinity (any case, optional sign), less surrounding
    white space; anything else is missing."""
    import re

    if text is None:
        return None
    body = text.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?", body)
    if m:
        return float(m.group(1))
    m = re.fullmatch(r"([+-]?)(nan|infinity)", body, flags=re.IGNORECASE)
    if m:
        if m.group(2).lower() == "nan":
            return float("nan")
        return float("-inf") if m.group(1) == "-" else float("inf")
    return None


# Made-up measure texts: pieces of numbers, suffixes, signs, spaces and the special words.
measure_text = st.one_of(
    st.none(),
    st.lists(
        st.sampled_from(["1", "7", "0", "18", ".", "e", "E", "-", "+", "d", "f", "F", " ", "\t", "x", "_", ",",
                         "NaN", "nan", "Infinity", "inf", "kg"]),
        max_size=6,
    ).map("".join),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(measure_text, min_size=1, max_size=20))
def test_measure_rule_matches_plain_python(spark, texts):
    from podium.functions.measures import parse_measure

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_measure(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = python_measure(t)
        if want is not None and math.isnan(want):
            assert got[i] is not None and math.isnan(got[i]), t
        else:
            assert got[i] == want, repr(t)


# Made-up CSV fields: commas, quotes, newlines, edge spaces and non-ASCII text.
csv_field = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\téΣ')), min_size=1, max_size=8),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.lists(csv_field, min_size=1, max_size=5), min_size=1, max_size=10))
def test_csv_records_round_trip(spark, records):
    import csv
    import io

    from podium.functions.csv_records import count_fields, split_record

    lines = []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(["" if f is None else f for f in fields])
        lines.append(out.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    rows = df.select("i", count_fields(F.col("line")).alias("n"), split_record(F.col("line"), 5).alias("f")).collect()
    for row in sorted(rows, key=lambda r: r.i):
        fields = records[row.i]
        assert row.n == len(fields), lines[row.i]
        assert list(row.f[: len(fields)]) == [None if f in (None, "") else f for f in fields], lines[row.i]
