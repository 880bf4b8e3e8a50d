"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with the whole of it. Items are
therefore partitioned by size, and each document is seen as all its windows of the smallest size
of each partition. Under one hash function, an item contained in a document and the window inside
it share their minimum with a probability near their similarity; a window minimum that is some
item's minimum makes the pair a candidate. Candidates are verified on their whole shingle sets. Items
too short for a single shingle are looked up as exact runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import pieces, saved, text_bytes
from podium.llm.words import Words, distinct, mixed, row_reduce, shingles, words

MINIMA = 8
_FACTORS = mixed(np.arange(101, 101 + MINIMA, dtype=np.uint64)) | np.uint64(1)
#: Bytes of item text that one pass over the documents searches for.
BLOCK_BYTES = 32 << 20


class Lookup:
    """Finds which of many values are keys, mostly by one look at a small table."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.shift = np.uint64(64 - max(16, min(24, int(len(self.keys)).bit_length() + 4)))
        self.maybe = np.zeros(1 << int(np.uint64(64) - self.shift), bool)
        self.maybe[self.keys >> self.shift] = True

    def hits(self, values: np.ndarray) -> np.ndarray:
        """The positions of the values that are keys."""
        at = np.flatnonzero(self.maybe[values >> self.shift])
        return at[np.isin(values[at], self.keys)]


class Items:
    """Benchmark items as sorted shingle sets, with their minima in each size partition."""

    def __init__(self, ids: list, texts: list[str], width: int):
        column = pa.array(texts, pa.large_string())
        found = words(*text_bytes(column))
        hashes, first = distinct(*shingles(found, width))
        self.ids, self.sets = ids, [hashes[low:high] for low, high in zip(first[:-1], first[1:], strict=True)]
        length = np.diff(found.first)
        #: By number of words below ``width``: a lookup of such runs and the items of each run.
        self.runs: dict[int, tuple[Lookup, dict[int, list[int]]]] = {}
        for size in sorted({int(one) for one in length if 0 < one < width}):
            runs, at = shingles(found, size)
            short: dict[int, list[int]] = {}
            for item in np.flatnonzero(length == size).tolist():
                short.setdefault(int(runs[at[item]]), []).append(item)
            self.runs[size] = Lookup(np.array(list(short), np.uint64)), short
        classes = np.array([len(one).bit_length() - 1 if many >= width else -1 for one, many in zip(self.sets, length, strict=True)])
        #: By exponent of the smallest size: for every hash function a lookup and the items of each minimum.
        self.partitions: dict[int, list[tuple[Lookup, dict[int, list[int]]]]] = {}
        for size in sorted({int(one) for one in classes if one >= 0}):
            self.partitions[size] = []
            for factor in _FACTORS:
                owners: dict[int, list[int]] = {}
                for item in np.flatnonzero(classes == size).tolist():
                    owners.setdefault(int((self.sets[item] * factor).min()), []).append(item)
                self.partitions[size].append((Lookup(np.array(list(owners), np.uint64)), owners))

    def short(self, texts: Words) -> list[tuple[int, int]]:
        """Every text (by number) and item of fewer words than a shingle that stands in it."""
        found = []
        for size, (lookup, owners) in self.runs.items():
            runs, first = shingles(texts, size)
            hits = lookup.hits(runs)
            rows = np.searchsorted(first, hits, side="right") - 1
            pairs = np.unique(np.rec.fromarrays([rows, runs[hits]]))
            found += [(row, item) for row, run in pairs.tolist() for item in owners[run]]
        return found

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text (by number) and an item that share a minimum."""
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        last = (first[1:] - 1)[rows]
        for number, factor in enumerate(_FACTORS):
            least, size = hashes * factor, 0
            own = row_reduce(np.minimum, least, first)
            for wanted, lookups in self.partitions.items():
                while size < wanted:
                    reach = 1 << size
                    least[:-reach] = np.minimum(least[:-reach], least[reach:])
                    size += 1
                # A window that would leave its text is replaced by the whole text.
                inside = np.arange(len(least)) + (1 << size) - 1 <= last
                changed = inside.copy()
                changed[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (rows[1:] != rows[:-1])
                starts = np.flatnonzero(changed)
                lookup, owners = lookups[number]
                hits = starts[lookup.hits(least[starts])]
                found.update((row, item) for row, value in zip(rows[hits].tolist(), least[hits].tolist(), strict=True) for item in owners[value])
                short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < 1 << size))
                hits = short[lookup.hits(own[short])]
                found.update((row, item) for row, value in zip(hits.tolist(), own[hits].tolist(), strict=True) for item in owners[value])
        return found


def _search(items: Items, width: int, percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = words(*text_bytes(piece.column(1)))
            hashes, first = shingles(texts, width)
            short = items.short(texts)
            rows, own, found, shared = [row for row, _ in short], [item for _, item in short], {}, [1] * len(short)
            for row, item in sorted(items.candidates(hashes, first)):
                if row not in found:
                    found = {row: np.unique(hashes[first[row] : first[row + 1]])}
                common = int(np.isin(items.sets[item], found[row], assume_unique=True).sum())
                if 100 * common >= percent * len(items.sets[item]):
                    rows.append(row)
                    own.append(item)
                    shared.append(common)
            sizes = [len(items.sets[item]) for item in own]
            columns = [piece.column(0).take(pa.array(rows, pa.int64())), pa.array([items.ids[item] for item in own], pa.int64())]
            columns += [pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item", "n_shared", "n_item"])

    return search


def contained_items(documents: DataFrame, items: DataFrame, *, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Every pair of a document and a benchmark item of whose distinct ``width``-word shingles at
    least ``percent`` hundredths occur in the document.

    Returns the document's ``id``, the ``item_id``, ``n_shared`` and ``n_item`` (the item's shingles
    in the document, and all) and ``containment``. An item with fewer words than ``width`` is one
    shingle, found wherever its words stand consecutively. Null and empty texts hold nothing
    and are found nowhere; repeated items are reported once, repeated documents each. Ids may be
    null. The items are the query set: they are searched for in blocks of bounded size, each in one
    pass over the documents, whose texts are never shuffled. A block's pairs are written before the
    next block is read, so the driver holds one at a time.
    """
    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    items = saved(items, "items")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        search = _search(Items([row["item"] for row in rows], [row["text"] for row in rows], width), width, percent)
        part = saved(documents.mapInArrow(search, "id long, item long, n_shared long, n_item long"), "pairs")
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id), F.col("item").alias(item_id), "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))
