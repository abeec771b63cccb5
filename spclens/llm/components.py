"""Connected components of a large graph as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, from links `a`, `b` (long).

    Every round, each node learns the smallest label among its neighbours and then the
    label of its label, which halves the paths that are left. Labels are written to the
    checkpoint folder every round; only the number of changes reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both = materialize(both)
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    labels = labels.withColumnRenamed("a", "node")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b")
        least = seen.groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        near = labels.join(least, "node").select("node", "label", F.least("label", "near").alias("near"))
        far = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step = near.join(far, "near").select("node", "label", F.least("near", "far").alias("new"))
        step = materialize(step)
        labels = step.select("node", F.col("new").alias("label"))
        if step.where("new < label").isEmpty():
            return labels.withColumnRenamed("label", "component")
