"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once.

A word's hash is a polynomial of its lower-cased bytes, taken from one running sum over the
bytes of all texts, so that no word is ever built as a Python string.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _lowered() -> np.ndarray:
    table = np.arange(256)
    table[65:91] += 32
    return table


#: A random-looking value for every byte; A to Z share theirs with a to z.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_lowered()]
_POWERS, _INVERSES = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)

#: Bytes of words that are split at white space only.
SPACED = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of letters and digits; every byte outside ASCII counts as one.
LETTERS = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


class Words(NamedTuple):
    """The words of several texts, end to end."""

    hashes: np.ndarray
    #: The first word of each text; one entry more than texts.
    first: np.ndarray
    #: The bytes a word covers, counted over all texts.
    starts: np.ndarray
    ends: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> Words:
    """The words of the texts whose bytes are ``data``, each text starting at its offset."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(span_hashes(data, starts, stops), np.searchsorted(starts, offsets), starts, stops)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of every span of bytes, ASCII case ignored; spans are in order and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        until = max(int(np.searchsorted(stops, low + _BLOCK, side="right")), at + 1)
        high = int(stops[until - 1])
        powers, inverses = _POWERS, _INVERSES
        if high - low > _BLOCK:
            powers, inverses = _powers(_BASE, high - low), _INVERSES
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers[: high - low], out=sums[1:])
        span = slice(at, until)
        hashes[span] = (sums[stops[span] - low] - sums[starts[span] - low]) * inverses[starts[span] - low]
        at = until
    return mixed(hashes)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, in order, and each text's first one.
    A text with fewer words has one: its whole sequence. A text without words has none."""
    count = np.diff(found.first)
    size = len(found.hashes)
    runs = np.zeros(size, np.uint64)
    for step in range(width):
        part = found.hashes[step:]
        runs[: len(part)] = runs[: len(part)] * np.uint64(_BASE) + part
    for short in range(1, width):
        rows = found.first[:-1][count == short]
        total = np.full(len(rows), short, np.uint64)
        for step in range(short):
            total = total * np.uint64(_INVERSE) + found.hashes[rows + step]
        runs[rows] = total
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    taken = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], number)
    return mixed(runs[taken]), first


def distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats."""
    hashes = hashes.copy()
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[low:high].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[first[:-1][first[:-1] < len(hashes)]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], before[first]


def row_reduce(reduce: np.ufunc, values: np.ndarray, first: np.ndarray, empty: int = 0) -> np.ndarray:
    """Reduces each text's values; ``empty`` stands for a text without any."""
    out = np.full(len(first) - 1, empty, values.dtype)
    filled = np.diff(first) > 0
    if filled.any():
        out[filled] = reduce.reduceat(values, first[:-1][filled])
    return out
