"""Connected components of a link table, by repeated star contraction.

Each pass links every node's larger neighbours to its smallest neighbour, then
links a node's smaller neighbours to the smallest of them.  Links shrink towards
stars whose centre is the component's smallest id, in a number of passes that
grows with the logarithm of the longest chain.  All steps are aggregations and
equi-joins, so no component has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.staging import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, component_id (the smallest id reachable) for every linked node.

    ``links`` may repeat pairs, name them in either order, and hold self-links
    or nulls, which are ignored.  Unlinked nodes are not returned.
    """
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    pairs, seen = stage(pairs, "links"), None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                        ).first()
        if now == seen or now[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())
        seen = now
        both = pairs.union(pairs.select("v", "u"))
        centre = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.join(centre, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        pairs = stage(small, "links")
