"""Connected components of a table of links, found by joins that shrink every component to a
star around its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import saved


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the node's smallest neighbour, itself included."""
    both = edges.union(edges.select("low", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
    return both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "low").distinct()


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    ties = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return ties.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """Takes links (first two columns, any order, repeats allowed) and returns ``node`` and
    ``component``, the smallest node reachable from it, for every linked node but the smallest of
    each component, which stands for itself. Links with a null end or from a node to itself say
    nothing and are left out."""
    one, two = (F.col(name) for name in links.columns[:2])
    edges = links.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("low")).where(one != two).distinct()
    edges = saved(edges, "links")
    while True:
        many = edges.groupBy("node").count().where("count > 1").select("node")
        chained = edges.select(F.col("low").alias("node")).join(edges.select("node"), "node", "left_semi")
        if many.union(chained).isEmpty():
            return edges.withColumnRenamed("low", "component")
        edges = saved(_among_smaller(_toward_smallest(edges)), "links")
