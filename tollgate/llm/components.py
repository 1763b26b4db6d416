"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import stage


def _are_stars(links: DataFrame) -> bool:
    """Whether no node links to two smaller ones, or to a smaller one while a larger one links to it."""
    ends = links.where("a != b").select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    nodes = ends.select("end.*").groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.count(F.when(F.expr("up > 1 OR up = 1 AND down = 1"), 1))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (columns ``a``, ``b``); a component is named by its smallest node.

    Each round re-links all neighbours of a node to the smallest one, first
    for larger neighbours, then for smaller ones, until only stars are left.
    Rounds grow with the logarithm of the longest chain, and no step gathers a
    node's neighbours in one place: they are reduced to a minimum before they
    are shuffled. Self-links are allowed and make a node a component.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b >= a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
        links = stage(small.distinct(), "components")
    named = links.union(links.select("b", "b"))
    return named.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
