"""A quality score for documents from statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics; ridge regression on them
is fitted from normal equations summed by partition; isotonic regression on rows that the fit has
not seen turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.ridge import ridge, summed_products
from podium.llm.tables import pieces, text_bytes
from podium.llm.words import distinct, row_reduce, shingles, span_hashes, words

#: What a byte is: the share of each kind in a text is a statistic.
KINDS = {
    "space": b" \t\r\x0b\x0c", "line": b"\n", "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)), "digit": b"0123456789",
    "stop": b".,;:?'\"()-", "mark": b"!", "table": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "beyond": bytes(range(128, 256)),
}
STATISTICS = [
    *KINDS, "length", "words", "word_length", "longest_word", "distinct_words", "distinct_pairs", "repeats", "lines", "distinct_lines", "line_length"]


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS))
    for number, own in enumerate(KINDS.values()):
        table[list(own)] = number
    return table


_KINDS = _kind_table()


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; an empty text has zeros."""
    data, offsets = text_bytes(texts)
    count, length = len(texts), np.diff(offsets)
    rows = np.repeat(np.arange(count) * (len(KINDS) + 1), length)
    kinds = np.bincount(rows + _KINDS[data], minlength=count * (len(KINDS) + 1)).reshape(count, -1)[:, :-1]
    found = words(data, offsets)
    number, sizes = np.diff(found.first), found.ends - found.starts
    same = np.zeros(len(sizes), np.int64)
    same[1:] = found.hashes[1:] == found.hashes[:-1]
    same[found.first[found.first < len(same)]] = 0  # a text's first word repeats nothing
    pairs, first_pair = shingles(found, 2)
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets[:-1][length > 0]])) if len(data) else np.zeros(0, np.int64)
    breaks = breaks[breaks < len(data)]
    lines = span_hashes(data, breaks, np.append(breaks[1:], len(data))[: len(breaks)])
    first_line = np.searchsorted(breaks, offsets)
    line_count = np.diff(first_line)
    distinct_of = lambda hashes, first: np.diff(distinct(hashes, first)[1])
    columns = [
        np.log1p(length), np.log1p(number), _share(row_reduce(np.add, sizes, found.first), number), np.log1p(row_reduce(np.maximum, sizes, found.first)),
        _share(distinct_of(found.hashes, found.first), number), _share(distinct_of(pairs, first_pair), np.diff(first_pair)),
        _share(row_reduce(np.add, same, found.first), number), np.log1p(line_count), _share(distinct_of(lines, first_line), line_count), np.log1p(_share(length, line_count))]
    return np.hstack([_share(kinds, length[:, None]), np.stack(columns, 1)]).astype(np.float32)


def document_statistics(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``statistics`` (array<float>, ordered as STATISTICS) of every row; null is empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values = statistics(piece.column(1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([piece.column(0), lists], ["id", "statistics"])

    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return documents.mapInArrow(describe, "id long, statistics array<float>").withColumnRenamed("id", id)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)


class Scorer(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    #: Values of the regression, rising, and the probability at each.
    values: np.ndarray
    chances: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        standard = np.clip((_matrix(column) - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, column: pa.Array) -> np.ndarray:
        return (self.features(column) @ self.weights)[:, 0]


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The rising sequence of shares closest to good / total, weighted by total."""
    blocks: list[list[float]] = []
    for part, whole in zip(good, total, strict=True):
        blocks.append([part, whole, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            part, whole, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + part, blocks[-1][1] + whole, blocks[-1][2] + width]
    return np.concatenate([np.full(int(width), part / whole) for part, whole, width in blocks]) if blocks else np.zeros(0)


def fit_quality(labelled: DataFrame, *, id: str = "doc_id", label: str = "quality", waves: int = 256, width: float = 6.0, penalty: float = 1e-5, seed: int = 7) -> Scorer:
    """Learns from rows with ``statistics`` and a label of 0 or 1; a null label says nothing. A fifth
    of the rows, by a hash of their key, calibrates. ``width`` is the kernel's, in standard
    deviations of the statistics. Without labelled rows every score is one half."""
    rows = labelled.select("statistics", F.col(label).cast("double").alias("label"), (F.pmod(F.xxhash64(id), F.lit(5)) == 0).alias("calibrates"))
    rows = rows.where("label is not null")
    size = len(STATISTICS)
    products = summed_products(rows, lambda batch: np.hstack([_matrix(batch.column(0)), np.ones((batch.num_rows, 1))]), size + 1)
    count = max(products[-1, -1], 1)
    mean = products[-1, :-1] / count
    scale = np.sqrt(np.maximum(np.diag(products)[:-1] / count - mean**2, 0)) + 1e-3
    random = np.random.default_rng(seed)
    scorer = Scorer(mean, scale, random.normal(size=(size, waves)) / width, random.uniform(0, 2 * np.pi, waves), np.zeros((waves + 1, 1)), np.array([0.0]), np.array([0.5]))
    fitted = lambda batch: np.hstack([scorer.features(batch.column(0)), batch.column(1).to_numpy()[:, None]])
    scorer = scorer._replace(weights=ridge(summed_products(rows.where("not calibrates"), fitted, waves + 2), waves + 1, penalty))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.clip(np.round(scorer.raw(batch.column(0)) * 500), -500, 1000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(value), batch.column(1)], ["value", "label"])

    bins = rows.where("calibrates").mapInArrow(binned, "value long, label double")
    bins = bins.groupBy("value").agg(F.sum("label").alias("good"), F.count("*").alias("total")).orderBy("value").toPandas()
    if bins.empty:
        return scorer
    return scorer._replace(values=bins["value"].to_numpy() / 500, chances=isotonic(bins["good"].to_numpy(), bins["total"].to_numpy()))


def score_quality(described: DataFrame, scorer: Scorer, *, id: str = "doc_id") -> DataFrame:
    """Returns ``id`` and ``score``, the probability of label 1, for every row of statistics."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = np.interp(scorer.raw(batch.column(1)), scorer.values, scorer.chances)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], ["id", "score"])

    return described.select(F.col(id).alias("id"), "statistics").mapInArrow(score, "id long, score double").withColumnRenamed("id", id)
