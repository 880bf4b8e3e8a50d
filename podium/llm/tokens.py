"""Token counts of parts of documents.

A document is encoded once, as a whole, since cutting it first would change the tokens at the cuts.
The span of every token is then joined to the sections it lies in, and a token that crosses a
boundary is given to one section by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import pieces

#: How a byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The encoder's pattern search gives up on longer runs of white space; they are cut out first.
_LONG_SPACE = re.compile(r"\s{1000,}")


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary as the lines of its rank file; small enough to go with each task."""

    ranks: bytes
    pattern: str = PATTERN


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a rank file; without a path, byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return Vocabulary(file.read())


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def _encoded(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The text's tokens. All white space of a long run but its last character is one unit of the
    split pattern, so encoding it apart gives the same tokens."""
    tokens, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoder.encode_ordinary(text[at : run.start()])
        tokens += encoder._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoder.encode_ordinary(text[at:])


def token_spans(vocabulary: Vocabulary, text: str) -> np.ndarray:
    """The first byte of every token of the text, and the end of the last one."""
    encoder, lengths = _encoder(vocabulary)
    return np.concatenate([[0], np.cumsum(lengths[np.array(_encoded(encoder, text), np.int64)])])


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row; a null or empty text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)[0]
        for piece in pieces(batches, "text"):
            counts = [len(_encoded(encoder, value)) for value in piece.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return documents.mapInArrow(count, "id long, n_tokens long").withColumnRenamed("id", id)


def line_starts(data: np.ndarray) -> np.ndarray:
    """A text's sections by default: its lines, each with the line feed that ends it."""
    starts = np.flatnonzero(data == 10) + 1
    return np.concatenate([[0], starts[starts < len(data)]])


def attributed(spans: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each section is given, and how many of them cross its boundary. ``first``
    gives a token to the section of its first byte, ``most`` to the one that holds most of its
    bytes, the earlier one on a tie."""
    if len(spans) < 2:
        return np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    owner = np.searchsorted(starts, spans[:-1], side="right") - 1
    last = np.searchsorted(starts, spans[1:] - 1, side="right") - 1
    crossing = np.flatnonzero(last > owner)
    if rule == "most":
        for token in crossing.tolist():
            edges = np.concatenate([[spans[token]], starts[owner[token] + 1 : last[token] + 1], [spans[token + 1]]])
            owner[token] += int(np.diff(edges).argmax())
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[crossing], minlength=len(starts))


def section_tokens(documents: DataFrame, vocabulary: Vocabulary, *, id: str = "doc_id", text: str = "text", sections=line_starts, rule: str = "first") -> DataFrame:
    """One row for each section of each document: ``id``, ``section`` (from 0), ``start`` and ``end``
    (characters, end exclusive), ``n_tokens`` and ``n_crossing`` (tokens among them that reach into
    another section).

    The counts of a document's sections add up to the tokens of the whole. ``sections`` takes a
    text's UTF-8 bytes and returns where its sections start, 0 first. A null or empty text is one
    section without tokens. Ids may be null or repeated; other columns are ignored.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            parts = []
            for row, value in enumerate(piece.column(1).to_pylist()):
                data = np.frombuffer(value.encode(), np.uint8)
                starts = sections(data)
                given, crossing = attributed(token_spans(vocabulary, value), starts, rule)
                edges = np.append(starts, len(data))
                if len(value) < len(data):
                    edges = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]
                parts.append(np.stack([np.full(len(starts), row), np.arange(len(starts)), edges[:-1], edges[1:], given, crossing]))
            rows, *columns = np.concatenate(parts, axis=1)
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(rows)), *map(pa.array, columns)], ["id", "section", "start", "end", "n_tokens", "n_crossing"])

    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    counted = documents.mapInArrow(count, "id long, section long, start long, end long, n_tokens long, n_crossing long")
    return counted.withColumnRenamed("id", id)
