"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.runtime import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, without nulls; the result has ``node``
    and ``root`` for every node that has a link to another one and isn't the smallest
    itself.

    Every round points the larger neighbours of a node to its smallest one, then
    the smaller ones too, until nothing moves; the number of rounds grows with the
    logarithm of a component's size. Each round is checkpointed in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node <> root").distinct().checkpoint())
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
        upward = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = upward.groupBy("node").agg(F.min("root").alias("least"))
        edges = (upward.join(least, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint())
    return edges
