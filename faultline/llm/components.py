"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``(a, b)`` edges; the root is the component's least node.

    Alternates large-star and small-star steps until the edges form stars. Each
    step takes minima by node, combined before the shuffle, and joins them back.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        after = materialize(small.where("a <> b").distinct())
        roots = after.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        # Stars: every node has one smaller neighbour, and that has none.
        if (roots.where("n > 1").isEmpty() and after.join(roots.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = after
