"""Connected components of a link table, by alternating star contraction.

Each round hangs the neighbours of every node on its least neighbour, first the
larger ones, then the smaller ones, until every node hangs on the least node of its
component.  Links never become more, minima are combined before they are shuffled,
and every round is a table on shared storage, so nothing is gathered anywhere and a
lost executor costs one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for links ``a``, ``b`` between longs.

    Nodes that are their own root, loops and NULL ends are left out.
    """
    spark = links.sparkSession
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), None
    for step in itertools.count():
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        edges = (
            small.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(small.select("node", F.col("least").alias("root")))
            .where("node <> root")
            .distinct()
        )
