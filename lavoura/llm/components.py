"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.lineage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b`` of the same ordered type. Returns
    ``node`` and ``root`` for every node that has a link; no links give no rows.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths
    shrink by a constant factor each round, and the number of links never grows.
    A node's smallest neighbour is found by aggregation and joined back, so a
    node with very many links is no single task's work.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outer = both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u")
        joined = inner.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(joined.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        parents = edges.select(F.col("v").alias("u")).distinct()
        if (edges.join(parents, "u", "left_semi").isEmpty()
                and edges.groupBy("u").count().where("count > 1").isEmpty()):
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))
                           .distinct()))
