"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import staged


def _hooked(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.toDF("node", "next")
    least = around.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        around.where("next > node")
        .join(least, "node")
        .select(F.col("next").alias("high"), F.col("least").alias("low"))
        .where("high > low")
        .distinct()
    )


def _gathered(edges: DataFrame) -> DataFrame:
    """Links a node's smaller neighbours, and the node, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of node ids; direction, repeats and self-links
    don't matter, and links with a null end are ignored. Returns ``node`` and
    ``component``, one row per node that has a link to another. Both steps only
    take minima per node and join them back, so a node with very many links
    costs one row per task in the shuffle and a join that Spark can split; the
    number of passes grows with the logarithm of the longest chain.
    """
    left, right = links.columns
    edges = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    )
    edges = staged(edges.distinct(), "links")
    while True:
        parents = edges.groupBy("high").agg(F.count("*").alias("n"))
        chained = edges.join(parents.select(F.col("high").alias("low")), "low", "left_semi")
        if parents.where("n > 1").isEmpty() and chained.isEmpty():
            break
        edges = staged(_gathered(_hooked(edges)), "links")
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select(F.col("low").alias("node"), F.col("low").alias("component"))
    )
