"""A manifest that proves which rows a dataset holds: trees of hashes under one root.

Every row is a leaf. Up to eight neighbouring nodes have one parent, whose digest is the hash of theirs.
What is stored is only which children each digest was made of. A row's proof is found from the root
down: at every node the next digit of the row's rank, to the base eight, chooses a child, and the others
are collected. Rows with the same way go together, so each step meets a node once. Read backwards, the
collected digests lead from the row up to the root.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import light, numbered, saved

CHILDREN = 8


def content_digest(*values: Column) -> Column:
    """The SHA-256 of several values together: ``-`` for a null, else the number of UTF-8 bytes, ``:`` and
    the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


class Manifest(NamedTuple):
    #: ``tree``, ``place`` (the rank in its tree, from 0) and ``node`` of every row.
    leaves: DataFrame
    #: The uppermost node; no row if there are no leaves.
    top: DataFrame
    #: From the top down, the nodes above the trees' roots, and those of the trees: ``tree``, ``place``,
    #: ``digest`` and the ``children`` it was made of.
    above: list[DataFrame]
    within: list[DataFrame]


def _grown(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Joins neighbouring nodes of each tree until one is left. Returns these, and the records of every
    level from the top. ``count`` is how many nodes of the level the tree has."""
    nothing = F.lit(None).cast(nodes.schema["node"].dataType)
    roots, levels = [], []
    while True:
        roots.append(nodes.where("count = 1").select("tree", "node"))
        run, count = F.floor(F.col("place") / CHILDREN).alias("place"), F.ceil(F.col("count") / CHILDREN).alias("count")
        runs = nodes.where("count > 1").groupBy("tree", run, count).agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "node"))).alias("run"))
        runs = runs.select("tree", "place", "count", F.col("run").getField("node").alias("children"))
        level = saved(runs.withColumn("digest", F.sha2(F.array_join(F.col("children").getField("digest"), ""), 256)), "level")
        if level.isEmpty():
            return reduce(DataFrame.union, roots), levels
        levels.insert(0, level)
        node = F.struct(F.col("digest"), nothing.getField("root_of").alias("root_of"), nothing.getField("row").alias("row"))
        nodes = level.select("tree", "place", "count", node.alias("node"))


def build_manifest(rows: DataFrame, *, digest: str = "leaf", tree: str = "lang", order: str = "doc_id") -> Manifest:
    """Builds one tree for each value of ``tree`` (null is one too), its leaves in the order of the column
    ``order``, and one above them over the trees' roots in the order of their values: nulls first, text by
    its bytes. Rows equal in both are ordered by ``digest``. All other columns stay with their leaf."""
    rows = rows.select(F.col(tree).alias("value"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    ranked = numbered(rows, "value", "key", "digest")
    # A tree is named by the rank of its first leaf, so trees are in the order of their values.
    trees = light(saved(ranked.groupBy("value").agg(F.min("rank").alias("tree"), F.count("*").alias("count")).withColumnRenamed("value", "of"), "trees"))
    node = F.struct("digest", F.lit(None).cast("long").alias("root_of"), "row").alias("node")
    leaves = ranked.join(trees, F.col("value").eqNullSafe(F.col("of"))).select("tree", (F.col("rank") - F.col("tree")).alias("place"), "count", node)
    roots, within = _grown(leaves)
    roots = numbered(roots, "tree", into="place")
    node = F.struct(F.col("node.digest").alias("digest"), F.col("tree").alias("root_of"), F.col("node.row").alias("row")).alias("node")
    top, above = _grown(roots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(roots.count()).cast("long").alias("count"), node))
    return Manifest(leaves.drop("count"), top, above, within)


def _descended(ways: DataFrame, level: DataFrame) -> DataFrame:
    """Goes from every node that the level has a record of to its children, and notes for each the
    digests beside it. A node without a record is a root whose tree is lower; it waits."""
    record = level.select("tree", "place", F.col("digest").alias("address"), "children")
    met = ways.withColumn("address", F.col("node.digest")).join(record, ["tree", "place", "address"], "left")
    met = met.select("tree", "place", "path", "subroot", "root", "children", F.posexplode(F.coalesce("children", F.array("node"))).alias("digit", "child"))
    digests = F.col("children").getField("digest")
    beside = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("digit")), "").alias("before"), F.array_join(F.slice(digests, F.col("digit") + 2, F.lit(CHILDREN)), "").alias("after"))
    went = F.col("children").isNotNull()
    return met.select(
        "tree", F.when(went, F.col("place") * CHILDREN + F.col("digit")).otherwise(F.col("place")).alias("place"), F.col("child").alias("node"),
        F.when(went, F.concat("path", F.array(beside))).otherwise(F.col("path")).alias("path"), "subroot", "root")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The proof of every requested leaf (``tree`` and ``place``, as in the manifest's ``leaves``), or of all.

    Returns ``row`` (a struct of the leaf's own columns), ``subroot`` and ``root`` (digests) and ``path``: for each
    level from the leaf up, the digests ``before`` and ``after`` it among its parent's children, joined together.
    """
    empty = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    ways = manifest.top.select("tree", F.lit(0).cast("long").alias("place"), "node", empty, F.lit(None).cast("string").alias("subroot"), F.col("node.digest").alias("root"))
    for level in manifest.above:
        ways = _descended(ways, level)
    ways = ways.select(F.col("node.root_of").alias("tree"), F.lit(0).cast("long").alias("place"), "node", "path", F.col("node.digest").alias("subroot"), "root")

    def asked(ways: DataFrame, height: int) -> DataFrame:
        if requests is None:
            return ways
        return ways.join(requests.select("tree", F.floor(F.col("place") / CHILDREN**height).alias("place")).distinct(), ["tree", "place"], "left_semi")

    ways = asked(ways, len(manifest.within))
    for height, level in reversed(list(enumerate(reversed(manifest.within)))):
        ways = asked(_descended(ways, level), height)
    return ways.select("node.row", "subroot", "root", F.reverse("path").alias("path"))


def siblings_digest(path: Column) -> Column:
    """The digest of all that a proof holds, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.getField("before"), step.getField("after"))), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to by its path; another than the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step.getField("before"), digest, step.getField("after")), 256))
