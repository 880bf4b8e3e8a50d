"""Near-duplicate documents by the Jaccard similarity of their sets of word shingles.

Every set is summarised by a SetSketch: registers that hold truncated, exponentially spaced
minima. The sketch of a union is the larger register of the two, place by place. Documents that
agree in a band of registers share a bucket and are candidates. Their similarity is estimated by
maximum likelihood from how many registers are larger, smaller and equal, and pairs that may reach
the threshold are compared on their full sets.

A bucket may hold a large part of all documents, so its pairs are never listed. First every
document is compared with one central document of each of its buckets, which joins most copies in
linear time. What then lies in different components of one bucket is compared block by block
within tasks, by the parities of the sets: the number of places where they differ is never more
than the number of shingles in only one of the sets, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.tables import light, pieces, saved, text_bytes
from podium.llm.words import distinct, mixed, row_reduce, shingles, words

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
#: Bits of a set's parities, and about how many documents of one bucket a task compares with as many others.
PARITIES, BLOCK = 1024, 2000
#: Ratio between the values of neighbouring registers, and the rate of the exponential minima.
SPACING, RATE = 1.1, 20.0
_FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers for each set of hashes; an empty set has zeros."""
    registers = np.zeros((len(first) - 1, REGISTERS), np.uint8)
    for place, factor in enumerate(_FACTORS):
        least = row_reduce(np.minimum, hashes * factor, first, empty=0)
        value = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64) / RATE
        registers[:, place] = np.clip(np.floor(1 - np.log(np.maximum(value, 1e-300)) / np.log(SPACING)), 0, 255)
    registers[np.diff(first) == 0] = 0
    return registers


def similarity(ones: np.ndarray, twos: np.ndarray, size_one: np.ndarray, size_two: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketched sets of known sizes."""
    more, less = (ones > twos).sum(1)[:, None], (ones < twos).sum(1)[:, None]
    share = (size_one / (size_one + size_two))[:, None]
    limit = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    jaccard = limit * np.linspace(0, 1, 65)[None, :]

    def larger(part):
        return -np.log1p(-np.clip(part, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)

    up, down = larger(share - (1 - share) * jaccard), larger(1 - share - share * jaccard)
    tiny = 1e-12
    fit = more * np.log(up + tiny) + less * np.log(down + tiny)
    fit += (ones.shape[1] - more - less) * np.log(np.maximum(1 - up - down, tiny))
    return np.take_along_axis(jaccard, fit.argmax(1)[:, None], 1)[:, 0]


def parities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its members falls in each of the places, as bits."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = rows * PARITIES + (hashes >> np.uint64(40)).astype(np.int64) % PARITIES
    counts = np.bincount(place, minlength=(len(first) - 1) * PARITIES)
    return np.packbits((counts & 1).astype(bool).reshape(-1, PARITIES), axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _described(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, first = distinct(*shingles(words(*text_bytes(piece.column(1))), width))
            sums = [row_reduce(np.add, mixed(hashes ^ np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            columns = [piece.column(0), pa.array(np.diff(first)), *map(pa.array, sums)]
            columns += [_binary(sketches(hashes, first)), _binary(parities(hashes, first))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "sketch", "parity"])

    return describe


def _shingle_sets(width: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, first = distinct(*shingles(words(*text_bytes(piece.column(1))), width))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column(0), lists], ["id", "hashes"])

    return collect


def _few_differ(ones: np.ndarray, twos: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these parities, of ``sizes`` members together, may reach the threshold."""
    differ = np.bitwise_count(ones ^ twos).sum(1, dtype=np.int64)
    return differ * (100 + percent) <= sizes * (100 - percent)


def _promising(percent: int):
    """Keeps pairs whose estimated similarity is at most five standard errors below the threshold
    and whose sets may differ in few enough shingles."""
    floor = percent / 100
    floor -= 5 * np.sqrt(floor * (1 - floor) / REGISTERS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ones, twos = (_matrix(batch.column(name), REGISTERS) for name in ("sketch_a", "sketch_b"))
                sizes = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("size_a", "size_b")]
                near = similarity(ones, twos, *sizes) >= floor
                near &= _few_differ(*(_matrix(batch.column(name), PARITIES // 8) for name in ("parity_a", "parity_b")), sum(sizes), percent)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return keep


def _across_components(percent: int):
    """Within one block pair of a bucket, the pairs of different components whose sets may differ
    in few enough shingles."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes, component = (table[name].to_numpy() for name in ("id", "n_shingles", "component"))
        bits = np.ascontiguousarray(_matrix(table["parity"], PARITIES // 8)).view(np.uint64)
        asks, answers = (np.flatnonzero(table[name].to_numpy(zero_copy_only=False)) for name in ("asks", "answers"))
        found: list[np.ndarray] = []
        for row in asks:
            near = _few_differ(bits[answers], bits[row], sizes[answers] + sizes[row], percent)
            near = answers[near & (component[answers] != component[row])]
            found.append(np.stack([np.minimum(ids[near], ids[row]), np.maximum(ids[near], ids[row])]))
        pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return compare


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. Only the paired documents' texts are
    turned into sets again."""
    pairs = saved(pairs, "pairs")
    paired = saved(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id"), "paired")
    sets = documents.join(light(paired), "id", "left_semi").mapInArrow(_shingle_sets(width), "id long, hashes array<long>")
    sets = saved(sets, "sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    both = both.select("a", "b", F.size("set_a") + F.size("set_b"), F.size(F.array_intersect("set_a", "set_b")))
    both = both.toDF("a", "b", "sizes", "common").where(F.expr(f"100 * common >= {percent} * (sizes - common)"))
    return saved(both.select("a", "b"), "links")


def near_duplicates(documents: DataFrame, *, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths, directly or through others.

    Words are split at ASCII white space and compared without regard to ASCII case. A text with
    fewer words than ``width`` is one shingle. Returns per row: ``id``, ``n_shingles`` (set size),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own).
    A null, empty or blank text has no shingles and is linked with nothing; a row without an id is
    returned as kept with a null component. Rows that share an id share their component. Other
    columns of the input are ignored.
    """
    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, sketch binary, parity binary"
    described = saved(documents.mapInArrow(_described(width), schema), "described")
    filled = described.where("n_shingles > 0 and id is not null")
    same = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"))
    same = saved(same, "same")
    alone = filled.join(same.select(F.col("first_id").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
    alone = saved(alone.select("id", "n_shingles", "sketch", "parity").dropDuplicates(["id"]), "alone")

    bands = [F.xxhash64(F.lit(band), F.substring("sketch", band * ROWS + 1, ROWS)) for band in range(BANDS)]
    buckets = alone.select("id", F.explode(F.array(*bands)).alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = saved(buckets.join(crowded, "bucket"), "buckets")
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    centre = F.max(F.struct("company", "id")).getField("id").alias("centre")
    centres = saved(buckets.join(company, "id").groupBy("bucket").agg(centre), "centres")

    pairs = buckets.join(centres, "bucket").where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    for end in "ab":
        pairs = pairs.join(alone.toDF(end, f"size_{end}", f"sketch_{end}", f"parity_{end}"), end)
    links = _links(pairs.mapInArrow(_promising(percent), "a long, b long"), documents, width, percent)

    grouped = components(links).withColumnRenamed("node", "id")
    member = buckets.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    member = saved(member, "members")
    main = member.join(centres.select("bucket", F.col("centre").alias("id")), ["bucket", "id"])
    main = main.select("bucket", F.col("component").alias("main"))
    apart = member.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    member = member.join(apart.select("bucket"), "bucket").join(main, "bucket").withColumn("asks", F.col("component") != F.col("main"))
    member = saved(member, "apart")
    asking = member.groupBy("bucket").agg(F.count_if("asks").alias("asking"))
    member = member.join(asking, "bucket").join(alone.select("id", "n_shingles", "parity"), "id")
    # Those outside the bucket's main component ask, and every member answers. Both sides are split
    # into blocks, and each pair of an asking and an answering block is a cell of its own.
    ask_blocks, answer_blocks = F.ceil(F.col("asking") / BLOCK), F.ceil(F.col("members") / BLOCK)
    own_ask, own_answer = F.pmod(F.xxhash64("id"), ask_blocks), F.pmod(F.xxhash64("id"), answer_blocks)
    cell = lambda ask, answer: F.struct(ask.alias("ask"), answer.alias("answer"))
    zero = F.lit(0).cast("long")
    answering = F.transform(F.sequence(zero, ask_blocks - 1), lambda block: cell(block, own_answer))
    everywhere = F.transform(F.sequence(zero, answer_blocks - 1), lambda block: cell(own_ask, block))
    cells = member.withColumn("cell", F.explode(F.when(F.col("asks"), F.array_union(answering, everywhere)).otherwise(answering)))
    cells = cells.withColumn("asks", F.col("asks") & (F.col("cell.ask") == own_ask)).withColumn("answers", F.col("cell.answer") == own_answer)
    rest = cells.groupBy("bucket", "cell").applyInArrow(_across_components(percent), "a long, b long").distinct()
    links = links.union(_links(rest, documents, width, percent))

    grouped = components(links).withColumnRenamed("node", "first_id")
    same = same.join(grouped, "first_id", "left").select("set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    result = described.select("id", "n_shingles", "set_a", "set_b").join(same, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
    result = result.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True)))
