"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshot.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has two long columns, in any order and with repeats; returns
    (id, component_id). Nulls and self-links are ignored.

    Alternates two steps until every tree is a star: each node ties its larger, then
    its smaller neighbours to the smallest one. Both are an aggregation (which
    combines before the shuffle) and a join on the node, so that a node with very
    many links is no single task's burden. Every round is checkpointed. Joins are never
    broadcast: the tables of many small rounds would pile up in the driver's memory.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where("u < v").distinct().checkpoint()
    while not _stars(edges):
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        edges = both.join(low.hint("merge"), "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = edges.union(low.where("m < v").select("v", F.col("m").alias("u"))).where("u < v")
        low = edges.groupBy("v").agg(F.min("u").alias("m"))
        tied = edges.join(low.hint("merge"), "v").where("u > m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = tied.union(low.select("v", F.col("m").alias("u"))).distinct().checkpoint()
    found = edges.select(F.col("v").alias("id"), F.col("u").alias("component_id"))
    return found.union(found.select(F.col("component_id").alias("id"), "component_id").distinct())


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour (u of its v) or only larger ones."""
    ends = edges.select(F.col("v").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select(F.col("u").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
