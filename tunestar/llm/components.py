"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two bigint columns, read as undirected edges; repeats and
    loops are allowed.  Returns ``node, root`` for each node of at least one
    edge between two different nodes; no rows for no such edges.

    Alternates two steps until nothing changes: hang a node's larger
    neighbours on its smallest one, then hang all its smaller neighbours there
    too.  Each round is a grouped minimum and a join, and is stored in the
    shared folder; the rounds grow with the logarithm of the largest component.
    """
    a, b = (F.col(c) for c in links.columns)
    tree = reliable_checkpoint(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    seen = None
    while (state := _digest(tree)) != seen:
        seen = state
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        upper = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        parent = upper.groupBy("node").agg(F.min("root").alias("low"))
        moved = upper.join(parent, "node").where("root != low").select(F.col("root").alias("node"), "low")
        tree = reliable_checkpoint(parent.union(moved).distinct().toDF("node", "root"))
    return tree


def _digest(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
