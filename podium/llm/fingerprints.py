"""Fingerprints that tell how much two documents share, also if one is far longer than the other.

A document is its set of word shingles, each known by a hash. Its fingerprint keeps every hash below a
fixed fraction of all values, so it grows with the document, and a shingle that two documents share is
kept in both or in neither. Short documents would keep too few; theirs is filled up with the next
hashes in order. Made with column expressions alone: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The share of all hash values that is always kept, and the number of hashes that a fingerprint holds if it can.
SHARE, LEAST = 1 / 16, 64
#: Words of a shingle.
WIDTH = 5
#: A word: what stands between white space. Longer runs count as several, so that texts without
#: spaces have shingles too.
_WORD = r"\S{1,16}"
_BELOW = int(SHARE * (1 << 64)) - (1 << 63)


def _lowest(hashes: Column) -> Column:
    """The hashes that a fingerprint keeps of a set, in order."""
    below = F.filter(hashes, lambda one: one < F.lit(_BELOW))
    return F.when(F.size(below) >= LEAST, F.sort_array(below)).otherwise(F.slice(F.sort_array(hashes), 1, LEAST))


def fingerprints(documents: DataFrame, *, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Adds the column ``into``, an array of hashes in rising order, and keeps every other column.

    Shingles are runs of five words, upper and lower case alike; the first words of a text also count as
    shorter runs, so that a short text has several too. Equal texts have equal fingerprints. A text that
    is null, empty or blank has an empty one.
    """
    rows = documents.select(F.struct("*").alias("row"), F.transform(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"))
    # A null, before the first word, leaves a hash as it is.
    run = lambda word, place: F.xxhash64(*[F.get("words", place - back) for back in range(WIDTH - 1, 0, -1)], word)
    rows = rows.select("row", F.array_distinct(F.transform("words", run)).alias("hashes"))
    kept = [F.col("row").getField(name).alias(name) for name in documents.columns if name != into]
    return rows.select(*kept, F.coalesce(_lowest(F.col("hashes")), F.array().cast("array<long>")).alias(into))


def merged(one: Column, two: Column) -> Column:
    """The fingerprint of two documents' shingles together."""
    return _lowest(F.array_union(one, two))


def _comparable(one: Column, two: Column) -> tuple[Column, Column]:
    """Both fingerprints up to the value that both are complete to. A fingerprint with fewer hashes
    than the least has all of its document."""
    complete = lambda own: F.when(F.size(own) < LEAST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.element_at(own, -1), F.lit(_BELOW - 1)))
    until = F.least(complete(one), complete(two))
    return tuple(F.filter(own, lambda value: value <= until) for own in (one, two))


def resemblance(one: Column, two: Column) -> Column:
    """Estimates how many of two documents' shingles both have, from 0 to 1. Two documents without
    words are alike."""
    one, two = _comparable(one, two)
    every = F.size(F.array_union(one, two))
    return F.when(every > 0, F.size(F.array_intersect(one, two)) / every).otherwise(F.lit(1.0))


def containment(one: Column, two: Column) -> Column:
    """Estimates how many of the first document's shingles the second one has, from 0 to 1. A document
    without words is contained in every other."""
    one, two = _comparable(one, two)
    return F.when(F.size(one) > 0, F.size(F.array_intersect(one, two)) / F.size(one)).otherwise(F.lit(1.0))
