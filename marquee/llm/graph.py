"""Connected components of an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map each node of ``edges`` to the smallest node of its component.

    Columns ``node`` and ``root``.  Alternating star contraction: every node
    hands its larger neighbours, then its smaller ones, to the smallest of
    them, until each component is one star.  A round is a few grouped minimums
    and joins on nodes; a node with very many neighbours is aggregated before
    the shuffle and its join is split by Spark's skew handling.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(a), F.col(b)
    stars = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .filter("node is not null and root is not null").distinct().checkpoint())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = (both.join(least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("m").alias("root")))
        large = large.unionByName(stars.filter("node = root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("m").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("m").alias("root")))).alias("e"))
        stars = small.select("e.*").distinct().checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
