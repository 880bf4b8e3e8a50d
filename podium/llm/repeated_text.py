"""Removes text that occurs earlier in the corpus, byte by byte, by comparing all strings of a given
length with each other.

Only a small part of these strings has to meet. In each string the group of bytes with the smallest
hash is its anchor; equal strings have equal anchors, and neighbouring strings mostly share one. So
anchors that occur twice are found first, and just the stretches of text around them are brought
together. There the hashes of all strings come from running sums of a polynomial, a merge sort puts
equal ones side by side in the order of the corpus, and bytes are compared before any are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import light, pieces, saved, text_bytes
from podium.llm.words import mixed

#: Bytes of an anchor; window starts handled at once; stretches of one anchor that a task compares.
ANCHOR, BLOCK, CROWD = 32, 1 << 19, 2000
#: Stretches sent on at once; bytes of one document whose stretches of an anchor stay together.
BATCH, PART = 1 << 16, 1 << 12
_BASE = 0x9E3779B97F4A7C15 | 5
_VALUES = mixed(np.arange(1001, 1257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = (_powers(base, BLOCK + 4096) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes that start at each place with so many bytes left."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _POWERS[: len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * _INVERSES[: len(data) - length + 1])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share an anchor: the anchor's hash, and the first string's
    start and the last one's. No string reaches into another text."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    reach = length - ANCHOR + 1  # anchors a string may have
    position = np.uint64((1 << 20) - 1)
    for low in range(0, len(data) - length + 1, BLOCK):
        part = data[low : low + BLOCK + length - 1]
        hashes = string_hashes(part, ANCHOR)
        # The smallest hash of each string, the leftmost one on a tie, with its place in the low bits.
        least = hashes & ~position | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: width - reach], least[reach - width :])
        high = low + len(least)
        ends = offsets[np.searchsorted(offsets, low, side="right") : np.searchsorted(offsets, high) + 1]  # of the texts in this block
        sizes = np.diff(np.minimum(ends, high), prepend=low)
        inside = np.arange(low + length, high + length) <= np.repeat(ends, sizes)
        begins = inside.copy()
        begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= (least[1:] != least[:-1]) | ~inside[1:]
        begins = np.flatnonzero(begins)
        found.append((hashes[(least[begins] & position).astype(np.int64)], begins + low, np.flatnonzero(closes) + low))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _anchors(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece.column(1))
            anchor, first, _ = stretches(data, offsets, length)
            rows = np.searchsorted(offsets, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(rows)), pa.array(anchor.view(np.int64))], ["id", "anchor"])

    return scan


def _around(length: int):
    """The stretches of text around the marked anchors of each document, with the number of groups
    that each anchor's stretches are spread over."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece.column(1))
            anchor, first, last = stretches(data, offsets, length)
            marks, groups = (column.to_numpy() for column in piece.column(2).flatten().flatten())
            known, row = np.unique(marks.view(np.uint64), return_index=True)
            place = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
            every = np.flatnonzero(known[place] == anchor)
            whole = data.tobytes()
            for at in range(0, len(every), BATCH):
                marked = every[at : at + BATCH]
                rows = np.searchsorted(offsets, first[marked], side="right") - 1
                texts = [whole[low : high + length] for low, high in zip(first[marked].tolist(), last[marked].tolist(), strict=True)]
                columns = [piece.column(0).take(pa.array(rows)), pa.array(anchor[marked].view(np.int64)), pa.array(first[marked] - offsets[rows]), pa.array(texts, pa.binary()), pa.array(groups[row[place[marked]]])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "anchor", "start", "stretch", "groups"])

    return cut


def _compare(length: int):
    """Of the strings in one group of stretches, those that an earlier one equals, as ranges of
    starts; where an anchor's stretches are spread over several groups, also every other string with
    its hash and bytes."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
        texts = table["stretch"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
        strings = sizes - length + 1
        rows = np.repeat(np.arange(len(texts)), strings)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = offsets[rows] + within
        hashes = np.empty(len(rows), np.uint64)
        low = 0
        while low < len(rows):  # strings whose bytes fit the table of powers
            high = int(np.searchsorted(at, at[low] + BLOCK))
            hashes[low:high] = string_hashes(data[at[low] : at[high - 1] + length], length)[at[low:high] - at[low]]
            low = high
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        earliest = np.empty(len(order), np.int64)
        earliest[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        ids, starts = table["id"].to_numpy()[rows], table["start"].to_numpy()[rows] + within
        # Blocks of one document may repeat a string's start; it isn't earlier than itself.
        again = np.flatnonzero((ids[earliest] != ids) | (starts[earliest] != starts))
        covered = np.zeros(len(order), bool)
        eights = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))  # the eight bytes from each place
        for low in range(0, len(again), BLOCK // 8):
            some = again[low : low + BLOCK // 8]
            same = np.ones(len(some), bool)
            for place in sorted({*range(0, length - 7, 8), length - 8}):
                same &= eights[at[some] + place] == eights[at[earliest[some]] + place]
            covered[some] = same
        edge = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
        same_row = np.concatenate([[False], rows[1:] == rows[:-1], [False]])
        split = np.concatenate([[False], covered[1:] & covered[:-1], [False]]) & ~same_row
        begins, closes = np.flatnonzero((edge == 1) | split), np.flatnonzero((edge == -1) | split) - 1
        spread = table["groups"].to_numpy()[rows] > 1
        alone = np.flatnonzero(spread & ~covered)
        strings = np.ndarray((len(data) - length + 1, length), np.uint8, data, strides=(1, 1))[at[alone]]
        edges = np.concatenate([np.zeros(len(begins), np.int32), np.arange(len(alone) + 1, dtype=np.int32) * length])
        return pa.table({
            "id": np.concatenate([ids[begins], ids[alone]]), "start": np.concatenate([starts[begins], starts[alone]]),
            "stop": np.concatenate([starts[closes], starts[alone]]) + length,
            "string": pa.array(np.concatenate([np.zeros(len(begins), np.int64), hashes[alone].view(np.int64)]), mask=np.arange(len(begins) + len(alone)) < len(begins)),
            "bytes": pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(strings)])})

    return compare


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        kept, removed, spans = [], [], []
        for text, ranges in zip(piece.column(1).to_pylist(), piece.column(2).to_pylist(), strict=True):
            data, parts, at, count = text.encode(), [], 0, 0
            for start, stop in sorted((one["start"], one["stop"]) for one in ranges or []):
                if start > at or not count:
                    parts.append(data[at:start])
                    count += 1
                at = max(at, stop)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(count)
        yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["id", "kept", "n_removed", "n_spans"])


def without_repeats(documents: DataFrame, *, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Removes from each text every byte that lies in a string of ``length`` UTF-8 bytes which also
    starts earlier: in a document with a smaller id, or further left in the same one, overlaps
    included. Strings are judged on the input, not on what is left of it.

    Returns ``id``, ``kept`` (the remaining bytes, which may end within a character), ``n_removed``
    and ``n_spans`` (removed runs). A null text is an empty one. Ids are expected to be unique; a row
    without an id is returned whole and removes nothing from others.
    """
    documents = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A whole text that occurred before needs no comparison of its strings.
    long = documents.where(F.col("id").isNotNull() & (F.octet_length("text") >= length)).select("id", F.sha2("text", 256).alias("digest"))
    long = saved(long, "digests")
    first = long.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = light(saved(long.join(first, "digest").where("id <> first").select("id"), "copies"))
    rest = documents.join(copies, "id", "left_anti").where("id is not null")

    anchors = rest.mapInArrow(_anchors(length), "id long, anchor long")
    crowds = saved(anchors.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1"), "anchors")
    spread = crowds.select("anchor", F.ceil(F.col("members") / CROWD).alias("groups"))
    marks = anchors.join(spread, "anchor").groupBy("id").agg(F.collect_set(F.struct("anchor", "groups")).alias("anchors"))
    marked = rest.join(marks, "id").select("id", "text", "anchors")
    around = marked.mapInArrow(_around(length), "id long, anchor long, start long, stretch binary, groups long")
    buckets = crowds.agg(F.sum("members")).first()[0] or 0
    bucket = F.pmod("anchor", F.lit(buckets // 20_000 + 1))
    own = F.when(F.col("groups") > 1, F.struct("anchor", F.pmod(F.xxhash64("id", F.floor(F.col("start") / PART)), "groups").alias("part"))).otherwise(F.struct(bucket.alias("anchor"), F.lit(-1).cast("long").alias("part")))
    found = around.select(own.alias("group"), "id", "start", "stretch", "groups").groupBy("group").applyInArrow(_compare(length), "id long, start long, stop long, string long, bytes binary")
    found = saved(found, "found")

    single = found.where("string is not null")
    # Strings whose hash occurs in several groups meet again as bytes.
    often = single.groupBy("string").agg(F.count("*").alias("copies")).where("copies > 1").select("string")
    single = saved(single.join(often, "string").select("id", "start", "stop", "bytes"), "strings")
    again = single.groupBy("bytes").agg(F.min(F.struct("id", "start")).alias("first"))
    again = single.join(again, "bytes").where("struct(id, start) <> first")
    covered = found.where("string is null").select("id", "start", "stop").union(again.select("id", "start", "stop"))
    ranges = covered.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    whole = copies.select("id", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit((1 << 62)).alias("stop"))).alias("ranges"))
    result = documents.join(ranges.union(whole), "id", "left").select("id", "text", "ranges")
    return result.mapInArrow(_cleaned, "id long, kept binary, n_removed long, n_spans long").withColumnRenamed("id", id)
