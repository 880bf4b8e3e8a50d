"""Which tokens of two tokenizers stand for each other, counted over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked,
and the tokens between two such places form a group. How often a pair of tokens is linked is kept in
an inverted index: for every pair a compressed bitmap of the documents that link it, and further
bitmaps with the binary digits of how often each of them does so beyond once. Documents are numbered
by block, so the union of a pair's bitmaps is counted by adding up their bits; no link is ever
listed outside the task that found it. The counts then go back to the documents through the bitmaps.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from podium.llm.tables import light, pieces, saved
from podium.llm.tokens import Vocabulary, _encoded, _encoder

#: A block of documents ends with the piece of text that brings it to so many links or documents.
LINKS, DOCUMENTS = 1 << 22, 50_000
#: The most documents that one batch may add to a block; with them its numbers still fit 16 bits.
_BATCH = 10_000
_SEPARATORS = ",|;"


def read_pieces(path: str | None = None) -> bytes:
    """Reads a piece model; without a path, piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Tokens(NamedTuple):
    """A tokenizer: how it encodes texts, and the bytes of each of its tokens."""

    encode: Callable[[list[str]], list[list[int]]]
    values: list[bytes]
    lengths: np.ndarray


@lru_cache(maxsize=2)
def _byte_tokens(vocabulary: Vocabulary) -> Tokens:
    encoder, lengths = _encoder(vocabulary)
    values = [encoder.decode_single_token_bytes(token) if size else b"" for token, size in enumerate(lengths.tolist())]
    return Tokens(lambda texts: [_encoded(encoder, f" {text}") for text in texts], values, lengths)


@lru_cache(maxsize=2)
def _piece_tokens(model: bytes) -> Tokens:
    encoder = SentencePieceProcessor(model_proto=model)
    texts = [(encoder.id_to_piece(token), encoder.is_byte(token)) for token in range(encoder.get_piece_size())]
    values = [bytes([int(text[3:5], 16)]) if single else text.replace("▁", " ").encode() for text, single in texts]
    return Tokens(lambda texts: encoder.encode(texts, num_threads=1), values, np.array([len(value) for value in values]))


@lru_cache(maxsize=2)
def _written(count: int) -> pa.Array:
    """Every number below ``count`` in decimal, followed by each of the separators."""
    return pa.array([f"{number}{mark}".encode() for number in range(count) for mark in _SEPARATORS], pa.large_binary())


def _flat(tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum([len(one) for one in tokens])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(tokens), np.int64, first[-1]), first


class Aligned(NamedTuple):
    """The links of several texts, one after another, and what each text has."""

    ones: np.ndarray
    twos: np.ndarray
    #: The first link of each text; one entry more than texts.
    first: np.ndarray
    n_ones: np.ndarray
    n_twos: np.ndarray
    #: Each text's groups in writing: ``1,2|3;4|5,6``.
    groups: list[bytes]


def align(texts: list[str], one: Tokens, two: Tokens) -> Aligned:
    """Links the tokens of two tokenizers in every text. A text whose tokens don't spell it, after one
    space, has none."""
    tokens = [one.encode(texts), two.encode(texts)]
    for row, text in enumerate(texts):
        wanted = f" {text}".encode() if text else None
        if any(b"".join(map(kind.values.__getitem__, own[row])) != wanted for kind, own in zip((one, two), tokens, strict=True)):
            tokens[0][row] = tokens[1][row] = []
    (ones, first_one), (twos, first_two) = map(_flat, tokens)
    ends_one, ends_two = np.cumsum(one.lengths[ones]), np.cumsum(two.lengths[twos])
    closes_one, closes_two = np.isin(ends_one, ends_two, assume_unique=True), np.isin(ends_two, ends_one, assume_unique=True)
    # Each token's group; the tokens of a group are written together, the first tokenizer's before the second's.
    group_one, group_two = np.cumsum(closes_one) - closes_one, np.cumsum(closes_two) - closes_two
    until_one, until_two = np.flatnonzero(closes_one) + 1, np.concatenate([[0], np.flatnonzero(closes_two) + 1])
    order = np.empty(len(ones) + len(twos), np.int64)
    order[np.arange(len(ones)) + until_two[group_one]] = ones * len(_SEPARATORS) + closes_one
    order[np.arange(len(twos)) + until_one[group_two]] = twos * len(_SEPARATORS) + 2 * closes_two
    written = _written(max(len(one.values), len(two.values))).take(pa.array(order))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[: len(order) + 1][first_one + first_two]
    whole = memoryview(written.buffers()[2]) if len(order) else memoryview(b"")
    groups = [bytes(whole[low : max(high - 1, low)]) for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    first = np.concatenate([[0], np.cumsum(closes_one)])[first_one]
    return Aligned(ones[closes_one], twos[closes_two], first, np.diff(first_one), np.diff(first_two), groups)


def bitmaps(members: np.ndarray, first: np.ndarray, size: int) -> pa.Array:
    """Sets of numbers below ``size`` (each rising, one after another) as bitmaps. A set is stored as its
    16-bit numbers where that takes fewer bytes than one bit for each number."""
    width, counts = -(-size // 8), np.diff(first)
    dense = 2 * counts >= width
    sizes = np.where(dense, width, 2 * counts)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.zeros(offsets[-1], np.uint8)
    data[np.repeat(~dense, sizes)] = members[np.repeat(~dense, counts)].astype("<u2").view(np.uint8)
    for row in np.flatnonzero(dense).tolist():
        bits = np.zeros(8 * width, bool)
        bits[members[first[row] : first[row + 1]]] = True
        data[offsets[row] : offsets[row + 1]] = np.packbits(bits)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def members(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in each of several bitmaps of ``size``, one after another, and how many each has."""
    width, parts = -(-size // 8), column.to_pylist()
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(part, np.uint8))) if len(part) == width else np.frombuffer(part, "<u2") for part in parts]
    return np.concatenate([np.zeros(0, np.int64), *sets]).astype(np.int64), np.array([len(one) for one in sets], np.int64)


_POSTING = ["block", "size", "pair", "plane", "bitmap"]


def _postings(block: int, size: int, pairs: list[np.ndarray], slots: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of every pair in a block. Plane 0 has the documents that link it; plane 1 and those
    above have the binary digits, lowest first, of how many more links than one they hold."""
    keys, counts = np.unique(np.concatenate(pairs) << 16 | np.concatenate(slots), return_counts=True)
    more = counts - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        own = keys if plane == 0 else keys[more >> (plane - 1) & 1 == 1]
        pair = own >> 16
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        if len(starts):
            columns = [np.full(len(starts), block), np.full(len(starts), size), pair[starts], np.full(len(starts), plane)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), bitmaps(own & 0xFFFF, np.append(starts, len(own)), size)], _POSTING)


_DOCUMENT = "id long, n_a long, n_b long, n_links long, groups string"
_SCHEMA = f"{_DOCUMENT}, block long, slot long, size long, pair long, plane long, bitmap binary"


def _widened(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of documents or of bitmaps with the columns of both."""
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    kinds = {"groups": pa.string(), "bitmap": pa.binary()}
    missing = lambda name: pa.nulls(batch.num_rows, kinds.get(name, pa.int64()))
    return pa.RecordBatch.from_arrays([batch.column(name) if name in batch.schema.names else missing(name) for name in names], names)


def _scan(vocabulary: Vocabulary, model: bytes, note: Callable[[bytes], str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _byte_tokens(vocabulary), _piece_tokens(model)
        block, count, held = TaskContext.get().partitionId() << 32, 0, 0
        pairs, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        small = (batch.slice(row, _BATCH) for batch in batches for row in range(0, batch.num_rows, _BATCH))
        for piece in pieces(small, "text"):
            found = align(piece.column(1).to_pylist(), one, two)
            slot = np.arange(count, count + piece.num_rows)
            columns = [found.n_ones, found.n_twos, np.diff(found.first)]
            names = ["id", "n_a", "n_b", "n_links", "groups", "block", "slot"]
            yield _widened(pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, columns), pa.array(map(note, found.groups), pa.string()), pa.array(np.full(len(slot), block)), pa.array(slot)], names))
            pairs.append(found.ones * len(two.values) + found.twos)
            slots.append(np.repeat(slot, np.diff(found.first)))
            count, held = count + piece.num_rows, held + len(found.ones)
            if held >= LINKS or count >= DOCUMENTS:
                yield from map(_widened, _postings(block, count, pairs, slots))
                block, count, held, pairs, slots = block + 1, 0, 0, pairs[:1], slots[:1]
        yield from map(_widened, _postings(block, count, pairs, slots))

    return scan


def _scored(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of one block with the sums that their pairs' bitmaps bring them."""
    best, total = np.zeros((2, 1 << 16), np.int64)
    for part in postings.to_batches(max_chunksize=1 << 16):
        links, top, plane = (part.column(name).to_numpy(zero_copy_only=False) for name in ("links", "top", "plane"))
        slot, counts = members(part.column("bitmap"), part.column("size")[0].as_py())
        times = 1 << np.maximum(plane - 1, 0)
        np.add.at(total, slot, np.repeat(links * times, counts))
        np.add.at(best, slot, np.repeat(top * times, counts))
    slot = documents["slot"].to_numpy()
    names = [part.split()[0] for part in _DOCUMENT.split(", ")]
    return pa.table([*[documents[name] for name in names], pa.array(best[slot]), pa.array(total[slot])], [*names, "n_best", "count_sum"])


class Alignment(NamedTuple):
    #: One row per document.
    documents: DataFrame
    #: One row per linked pair of tokens: ``a``, ``b``, ``n_documents``, ``n_links`` and ``best``, whether no
    #: other ``a`` has more links with this ``b``.
    pairs: DataFrame


def align_tokens(documents: DataFrame, vocabulary: Vocabulary, model: bytes, *, id: str = "doc_id", text: str = "text", note: Callable[[bytes], str] = bytes.decode) -> Alignment:
    """Links the tokens of a byte-level vocabulary (a) and of a piece model (b) in whole texts.

    Both encode the text after one space, without special tokens. Returns per row of the input:
    ``id``, ``n_a`` and ``n_b`` (tokens), ``n_links`` (places where a token of each ends, which is also
    the number of groups), ``groups`` (``1,2|3;4|5,6``: the groups' tokens of a and b), ``n_best``
    (links whose pair is the most frequent one of its b, ties included) and ``count_sum`` (the sum,
    over the links, of how often the corpus links their pair).

    ``note`` turns a document's groups into what is kept of them, such as a digest: they are several
    times as long as the text. A text that is null, empty or not spelled by its tokens has no tokens
    and no groups. Ids may be null or repeated; other columns are ignored. A document's bitmaps and
    scores are handled in blocks of bounded size, so a pair found in every document is no hot key.
    """
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    scanned = saved(rows.mapInArrow(_scan(vocabulary, model, note), _SCHEMA), "scanned")
    postings = scanned.where("pair is not null").select(*_POSTING)

    bits = F.when(F.octet_length("bitmap") == F.ceil(F.col("size") / 8), F.bitmap_count("bitmap")).otherwise(F.octet_length("bitmap") / 2).cast("long")
    times = F.expr("shiftleft(1L, int(greatest(plane - 1, 0)))")
    counts = postings.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, bits)).alias("n_documents"), F.sum(bits * times).alias("links"))
    width = len(_piece_tokens(model).values)
    counts = saved(counts.withColumn("b", F.col("pair") % width), "counts")
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))  # at most one row for each piece of the model
    counts = counts.join(F.broadcast(highest), "b").withColumn("top", (F.col("links") == F.col("highest")).cast("long"))

    known = light(saved(counts.select("pair", "links", "top"), "known"))
    weighted = postings.join(known, "pair").select(*[F.col(name).alias(name) for name in ("block", "size", "plane", "bitmap", "links", "top")])
    by_block = weighted.groupBy("block")
    found = scanned.where("pair is null").groupBy("block").cogroup(by_block).applyInArrow(_scored, f"{_DOCUMENT}, n_best long, count_sum long")
    a = F.floor(F.col("pair") / width).cast("long").alias("a")
    pairs = counts.select(a, "b", "n_documents", F.col("links").alias("n_links"), (F.col("top") == 1).alias("best"))
    return Alignment(found.withColumnRenamed("id", id), pairs)
