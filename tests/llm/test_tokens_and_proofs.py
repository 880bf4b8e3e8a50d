"""Token alignment, fingerprints and the manifest against plain versions, on made-up rows."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import podium.llm.alignment as alignment
from podium.llm.fingerprints import LEAST, containment, fingerprints, merged, resemblance
from podium.llm.manifest import build_manifest, content_digest, folded, prove
from podium.llm.tables import numbered
from podium.llm.tokens import read_vocabulary

SCHEMA = "doc_id long, text string, pair string, row int, root string"


def rows(texts):
    """Texts with columns whose names the operators use themselves."""
    return [(number, text, "clash", 1, None) for number, text in enumerate(texts)]


TEXTS = [
    None, "", " ", "one", "The cat sat.", "The cat sat.", "the  cat\n\n sat on the mat", "Straße où é 日本語 👩‍👧 <|endoftext|> </s> <0x41>",
    "holds ▁ itself", "\x00\x01 12345 ½", " " * 2500 + "x", "aaaa" * 2000, *["the cat and the dog and the cat"] * 40]


def spelled(texts):
    """The groups of every text by a plain walk over both token lists; none if a tokenizer loses bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(sorted(set(range(256)) - set(plain)))}
    found = []
    for text in texts:
        tokens = [(0, token, bytes(letters[sign] for sign in one.id_to_token(token))) for token in one.encode(f" {text or ''}", add_special_tokens=False).ids]
        others = [(1, token, bytes([int(two.id_to_piece(token)[3:5], 16)]) if two.is_byte(token) else two.id_to_piece(token).replace("▁", " ").encode()) for token in two.encode(text or "")]
        groups = []
        if text and all(b"".join(part[2] for part in own) == f" {text}".encode() for own in (tokens, others)):
            while tokens:
                group = ([tokens.pop(0)], [others.pop(0)])
                while (sizes := [sum(len(part[2]) for part in own) for own in group]) and sizes[0] != sizes[1]:
                    group[sizes[0] > sizes[1]].append((tokens, others)[sizes[0] > sizes[1]].pop(0))
                groups.append(tuple([part[1] for part in own] for own in group))
        found.append(groups)
    return found


@pytest.mark.parametrize("limits", [(1 << 22, 50_000), (50, 7)])
def test_aligned_tokens_match_a_plain_walk(spark, monkeypatch, limits):
    monkeypatch.setattr(alignment, "LINKS", limits[0])
    monkeypatch.setattr(alignment, "DOCUMENTS", limits[1])
    wanted = spelled(TEXTS)
    counts = collections.Counter((one[-1], two[-1]) for groups in wanted for one, two in groups)
    highest = collections.defaultdict(int)
    for (_, two), count in counts.items():
        highest[two] = max(highest[two], count)
    found = alignment.align_tokens(spark.createDataFrame(rows(TEXTS), SCHEMA), read_vocabulary(), alignment.read_pieces())
    documents = {row["doc_id"]: row for row in found.documents.collect()}
    assert sum(map(bool, wanted)) >= len(TEXTS) - 3 and not wanted[8]
    for number, groups in enumerate(wanted):
        own, links = documents[number], [(one[-1], two[-1]) for one, two in groups]
        written = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, two))}" for one, two in groups)
        assert (own["n_links"], own["groups"], own["count_sum"]) == (len(links), written, sum(counts[link] for link in links))
        assert own["n_best"] == sum(counts[link] == highest[link[1]] for link in links)
        assert (own["n_a"], own["n_b"]) == tuple(sum(len(group[side]) for group in groups) for side in (0, 1))
    holding = collections.Counter(link for groups in wanted for link in {(one[-1], two[-1]) for one, two in groups})
    pairs = {(row["a"], row["b"]): (row["n_documents"], row["n_links"], row["best"]) for row in found.pairs.collect()}
    assert pairs == {link: (holding[link], count, count == highest[link[1]]) for link, count in counts.items()}


def test_nothing_to_align(spark):
    found = alignment.align_tokens(spark.createDataFrame([], SCHEMA), read_vocabulary(), alignment.read_pieces())
    assert found.documents.collect() == found.pairs.collect() == []


def test_bitmaps_give_back_their_numbers():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 5000, count)) for count in (1, 3, 300, 4000)]
    first = np.concatenate([[0], np.cumsum([len(one) for one in sets])])
    stored = alignment.bitmaps(np.concatenate(sets), first, 5000)
    numbers, counts = alignment.members(stored, 5000)
    assert (numbers == np.concatenate(sets)).all() and (counts == np.diff(first)).all()
    assert [len(one.as_py()) for one in stored] == [2, 6, 2 * len(sets[2]), 625]


def runs_of(text):
    words = (text or "").lower().split()
    return {tuple(words[max(0, place - 4) : place + 1]) for place in range(len(words))}


def test_fingerprints_estimate_what_texts_share(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    long = [word() for _ in range(20_000)]
    texts = [" ".join(long), " ".join(long[5000:9000]), " ".join(long[:30]), " ".join(long[:25] + ["new"] * 5), None, "", " \n", "One", "ONE", " ".join(word() for _ in range(3000))]
    made = fingerprints(spark.createDataFrame(rows(texts), SCHEMA))
    assert made.columns == ["doc_id", "text", "pair", "row", "root", "fingerprint"]
    made = made.select("doc_id", "fingerprint").persist()
    both = made.crossJoin(made.toDF("other", "second"))
    one, two = F.col("fingerprint"), F.col("second")
    found = both.select("doc_id", "other", resemblance(one, two).alias("near"), containment(one, two).alias("inside"), F.size("fingerprint").alias("size")).collect()
    for row in found:
        own, other = runs_of(texts[row["doc_id"]]), runs_of(texts[row["other"]])
        exact = max(len(own), len(other)) < LEAST
        assert row["near"] == pytest.approx(len(own & other) / len(own | other) if own | other else 1, abs=1e-9 if exact else 0.06)
        assert row["inside"] == pytest.approx(len(own & other) / len(own) if own else 1, abs=1e-9 if exact else 2 / max(1, len(own) / 16) ** 0.5)
        assert row["size"] == pytest.approx(max(min(len(own), LEAST), len(own) / 16), rel=0.2)
    union = spark.createDataFrame([(1, f"{texts[1]}\n{texts[9]}")], "doc_id long, text string")
    whole = set(fingerprints(union).first()["fingerprint"])
    parts = made.where("doc_id = 1").crossJoin(made.where("doc_id = 9").toDF("other", "second")).select(merged(one, two)).first()[0]
    assert len(whole ^ set(parts)) <= 8  # the runs across the seam, and the first words' shorter ones
    assert fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[low : low + 8]) for low in range(0, len(nodes), 8)]
    return nodes[0]


def test_proofs_lead_to_the_root(spark):
    # One tree of 75 leaves, one of 9, one of a single leaf, and repeated rows without a key.
    rows = [(number, "b", "x") for number in range(75)] + [(number, None, "é") for number in range(9)] + [(5, "a", None)] + [(None, "c", "same")] * 20
    frame = spark.createDataFrame(rows, "doc_id long, lang string, root string")
    frame = frame.withColumn("leaf", content_digest(F.col("doc_id"), F.col("root")))
    leaf = lambda row: digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[2])])
    subroots = {lang: root_of([leaf(row) for row in rows if row[1] == lang]) for lang in (None, "a", "b", "c")}
    manifest = build_manifest(frame)
    found = prove(manifest).withColumns({"folded": folded(F.col("row.leaf"), F.col("path")), "changed": folded(F.sha2("row.leaf", 256), F.col("path"))}).collect()
    assert sorted((str(row["row"]["doc_id"]), str(row["row"]["lang"])) for row in found) == sorted((str(row[0]), str(row[1])) for row in rows)
    for row in found:
        assert row["row"]["leaf"] == leaf((row["row"]["doc_id"], None, row["row"]["root"]))
        assert (row["subroot"], row["root"]) == (subroots[row["row"]["lang"]], root_of(list(subroots.values())))
        assert row["folded"] == row["root"] != row["changed"]
    wanted = manifest.leaves.where("node.row.doc_id in (5, 70)").select("tree", "place")
    some = {(row["row"]["doc_id"], row["row"]["lang"]): row["path"] for row in prove(manifest, wanted).collect()}
    assert some == {(row["row"]["doc_id"], row["row"]["lang"]): row["path"] for row in found if row["row"]["doc_id"] in (5, 70)} and len(some) == 4


def test_manifests_of_one_row_and_of_none(spark):
    frame = spark.createDataFrame([(1, "a", "digest")], "doc_id long, lang string, leaf string")
    assert [(row["subroot"], row["root"], row["path"]) for row in prove(build_manifest(frame)).collect()] == [("digest", "digest", [])]
    assert prove(build_manifest(frame.where("doc_id > 1"))).collect() == []


def test_rows_are_numbered_in_order(spark):
    draw = random.Random(1)
    values = [(draw.choice([None, "a", "é", "Z"]), number) for number in range(500)]
    found = numbered(spark.createDataFrame(values, "lang string, id long").repartition(7), "lang", "id").orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(*value, place) for place, value in enumerate(sorted(values, key=lambda one: (one[0] is not None, (one[0] or "").encode(), one[1])))]
