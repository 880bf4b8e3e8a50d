"""Token counts, packing, vectors and components, against plain versions and round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from podium.llm.components import components
from podium.llm.packing import LENGTHS, pack, pack_sequences, sequence_cost
from podium.llm.similar_vectors import similar_vectors
from podium.llm.tokens import _encoder, attributed, count_tokens, read_vocabulary, section_tokens


def test_section_tokens_add_up_to_the_whole(spark):
    texts = [None, "", "one line", "two\n\n\nlines é\n", " " * 3000 + "x", "a\n" * 5 + "\n \n end"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = read_vocabulary()
    encode = _encoder(vocabulary)[0].encode_ordinary
    found = section_tokens(frame, vocabulary).toPandas().sort_values(["doc_id", "section"])
    whole = {row["doc_id"]: row["n_tokens"] for row in count_tokens(frame, vocabulary).collect()}
    for number, text in enumerate(texts):
        own = found[found.doc_id == number]
        assert "".join((text or "")[start:end] for start, end in zip(own.start, own.end, strict=True)) == (text or "")
        assert own.n_tokens.sum() == whole[number] == len(encode(text or ""))
    assert found.n_crossing.sum() > 0


def test_boundary_rules():
    spans, starts = np.array([0, 2, 7, 9]), np.array([0, 3, 8])
    assert attributed(spans, starts, "first")[0].tolist() == [2, 1, 0]
    assert attributed(spans, starts, "most")[0].tolist() == [1, 2, 0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, max(LENGTHS)), max_size=200))
def test_pack_fills_without_overlap(sizes):
    sizes = np.array(sorted(sizes, reverse=True), np.int64)
    sequence, place, length = pack(sizes, LENGTHS, sequence_cost)
    for number, room in enumerate(length):
        own = np.argsort(place[sequence == number])
        taken, starts = sizes[sequence == number][own], place[sequence == number][own]
        assert (starts == np.concatenate([[0], np.cumsum(taken)[:-1]])).all()
        assert taken.sum() <= room and all(taken.sum() > smaller for smaller in LENGTHS if smaller < room)


def test_long_documents_are_cut_and_kept_whole(spark):
    frame = spark.createDataFrame([(1, 100_000), (2, 5), (3, 0), (4, None), (None, 7)], "doc_id long, size long")
    found = pack_sequences(frame).groupBy("doc_id").sum("size").collect()
    assert {row["doc_id"]: row["sum(size)"] for row in found} == {1: 100_000, 2: 5, None: 7}
    assert pack_sequences(frame.where("size < 0")).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + random.normal(scale=0.05, size=(20, 16)), base[:5], 3 * base[:5]])
    rows = [(number, one.tolist(), number % 20 % 3) for number, one in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(200 + number, one, 1) for number, one in enumerate(odd)] + [(300, base[0].tolist(), None)]
    found = {row["vec_id"]: row for row in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[: len(vectors)]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(units), dtype=bool)
    assert [found[number]["n_links"] for number in range(len(units))] == linked.sum(1).tolist() and linked.any()
    reach = np.linalg.matrix_power((linked | np.eye(len(units), dtype=bool)).astype(float), 32) > 0
    assert [found[number]["component_id"] for number in range(len(units))] == reach.argmax(1).tolist()
    assert all(found[number]["n_links"] == 0 and found[number]["kept"] for number in [*range(200, 206), 300])


def test_components_of_a_long_chain(spark):
    links = [(number, number + 1) for number in range(10, 60)] + [(5, 100), (100, 5), (7, 7), (None, 3)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {number: 10 for number in range(11, 61)} | {100: 5}


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_duplicates", "decontamination", "secrets", "packing"]
    packed = corpus_pipeline.run(spark, folder)
    assert 0.8 * docs.count() < packed.select("doc_id").distinct().count() <= docs.count()
    assert corpus_pipeline.STAGES[3][1](spark, docs.limit(0), folder).columns == docs.columns


@pytest.mark.parametrize("share", [1 / 3, 1 / 2, 9 / 10, 1])
def test_large_clusters_lose_no_link(spark, share):
    random = np.random.default_rng(4)
    count, crowd = 3000, int(3000 * share)
    vectors = random.normal(size=(count, 64))
    vectors[:crowd] = vectors[0] + random.normal(scale=0.12, size=(crowd, 64))
    rows = [(number, one.tolist(), 1) for number, one in enumerate(vectors)]
    found = {row["vec_id"]: row["n_links"] for row in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(1) - 1
    assert 0.2 < links.sum() / crowd**2 < 0.98
    lost = links - np.array([found[number] for number in range(count)])
    assert (lost >= 0).all() and lost.sum() <= 0.001 * links.sum()
