"""Packs documents into training sequences of several permitted lengths.

Pieces are placed in falling order of length, each into the open sequence that it fills best. If
none has room, a sequence of the permitted length that costs least for its room is opened. At the
end every sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import saved

LENGTHS = (2048, 4096, 8192, 16384, 32768)
#: Pieces that are packed together; more pieces make more groups, not larger ones.
GROUP = 50_000


def sequence_cost(length: int) -> float:
    """What a sequence costs to train on: a fixed part, its length, and attention's square of it."""
    return 256 + length + length * length / 65536


def pack(sizes: np.ndarray, lengths: tuple[int, ...], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and place in it, and every sequence's length. ``sizes`` fall; none is
    above the largest length."""
    lengths = tuple(sorted(lengths))
    cheapest = [min(lengths[first:], key=lambda length: (cost(length) / length, length)) for first in range(len(lengths))]
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[int] = []  # the distinct amounts of room left in open sequences, rising
    having: dict[int, list[int]] = {}
    opened: list[int] = []
    filled: list[int] = []
    for piece, size in enumerate(sizes.tolist()):
        at = bisect_left(room, size)
        if at < len(room):
            left = room[at]
            own = having[left].pop()
            if not having[left]:
                del having[left], room[at]
        else:
            left = cheapest[bisect_left(lengths, size)]
            own = len(opened)
            opened.append(left)
            filled.append(0)
        sequence[piece], place[piece] = own, filled[own]
        filled[own] += size
        if left > size:
            if left - size not in having:
                having[left - size] = []
                insort(room, left - size)
            having[left - size].append(own)
    return sequence, place, np.array(lengths, np.int64)[np.searchsorted(lengths, filled)]


def pack_sequences(documents: DataFrame, *, id: str = "doc_id", size: str = "size", lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Places every document, given its ``size`` in tokens, into sequences.

    Returns one row per piece: ``id``, ``start`` (the piece's first token within the document),
    ``size``, ``sequence`` (its number), ``place`` (its first token within the sequence) and
    ``length`` (the sequence's). A document longer than the largest permitted length is cut into
    pieces of that length and a rest. Nothing is truncated. A null, zero or negative size takes no
    room and gives no row; ids may be null or repeated. Pieces are dealt into groups of about
    50,000 by a hash, and each group is packed by one task, so that no task grows with the input.
    """
    largest = max(lengths)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(size).cast("long").alias("whole")).where("whole > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole") - 1, F.lit(largest).cast("long")))
    rows = saved(rows.withColumn("start", starts), "pieces")
    groups = rows.count() // GROUP + 1
    rows = rows.select("id", "start", F.least(F.col("whole") - F.col("start"), F.lit(largest)).alias("size"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("id", "ascending"), ("start", "ascending")])
        sequence, place, length = pack(table["size"].to_numpy(), lengths, cost)
        number = (table["group"].to_numpy() << 32) + sequence
        columns = [table["id"], table["start"], table["size"], pa.array(number), pa.array(place), pa.array(length[sequence])]
        return pa.table(columns, names=["id", "start", "size", "sequence", "place", "length"])

    packed = rows.groupBy("group").applyInArrow(fill, "id long, start long, size long, sequence long, place long, length long")
    return packed.withColumnRenamed("id", id)
