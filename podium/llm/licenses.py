"""License notices in documents by diagonal voting.

Every run of a few words in a document is hashed and joined to its places in license templates. A
match at word p of the document and word t of a template votes for the diagonal p - t. An
unchanged copy of a template puts all its votes on one diagonal; inserted or dropped words move
the later ones to neighbouring diagonals, which are merged before a span is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.tables import pieces, saved, text_bytes
from podium.llm.words import LETTERS, shingles, words

GRAM = 3
#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices that are recognised with small changes too.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS": "apache-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution ShareAlike International License": "cc-by-sa",
}


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = words(*text_bytes(texts), LETTERS)
    return *shingles(found, GRAM), np.diff(found.first)


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        hashes, first, count = _grams(piece.column(1))
        grams = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(count), grams], ["id", "n_words", "grams"])


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per place in a template: gram, template, label, place, exact, and the template's
    number of grams."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        hashes = _grams(pa.array([text], pa.large_string()))[0].view(np.int64).tolist()
        rows += [(gram, number, label, place, number < len(phrases), len(hashes)) for place, gram in enumerate(hashes)]
    return spark.createDataFrame(rows, "gram long, template int, label string, place int, exact boolean, size int")


def license_spans(documents: DataFrame, *, id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, slack: int = 3, share: float = 0.7) -> DataFrame:
    """One row per document with its license spans.

    Words are runs of letters and digits, without regard to ASCII case; every character outside
    ASCII counts as a letter. A phrase (of at least three words) is found where all its words stand
    consecutively. A notice is found where at least ``share`` of its word triples occur on diagonals
    that lie at most ``slack`` words apart. Returns ``id``, ``n_words`` and ``spans``: an array of
    (first_word, label, exact, score), ordered, empty where there are none. A null or empty text
    has no words. Ids may be null or repeated: every row is a document of its own.
    The templates are a short list given by the caller, so they are broadcast.
    """
    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rolled = documents.mapInArrow(_rolling, "id long, n_words long, grams array<long>")
    rolled = rolled.withColumn("row", F.monotonically_increasing_id())
    rolled = rolled.select("row", "id", "n_words", F.posexplode_outer("grams").alias("word", "gram"))
    matched = rolled.join(F.broadcast(templates(documents.sparkSession, phrases, notices)), "gram", "left")
    # The first row of each document stays without a match, so that the document does.
    matched = matched.where("template is not null or coalesce(word, 0) = 0")
    # A row's number holds for one run of its task, so the matches are written before they are grouped by it.
    matched = saved(matched.select("row", "id", "n_words", "word", "template", "label", "exact", "size", "place"), "matches")
    diagonal = F.when(F.col("template").isNotNull(), F.col("word") - F.col("place")).alias("diagonal")
    votes = matched.groupBy("row", "id", "n_words", "template", "label", "exact", "size", diagonal).agg(F.collect_set("place").alias("places"))

    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > slack), F.lit(True))
    merged = votes.withColumn("cluster", F.sum(apart.cast("long")).over(order))
    merged = merged.groupBy("row", "id", "n_words", "template", "label", "exact", "size", "cluster").agg(
        F.min("diagonal").alias("first_word"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
    score = F.col("found") / F.col("size")
    verified = F.when(F.col("exact"), F.col("found") == F.col("size")).otherwise(score >= share)
    span = F.when(verified, F.struct(F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"), "label", "exact", score.alias("score")))
    result = merged.groupBy("row", "id", "n_words").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return result.drop("row").withColumnRenamed("id", id)
