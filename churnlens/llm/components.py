"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Rows (node, component), the component being its smallest node, for every node with an edge.

    Labels spread to neighbours and then jump to their label's own label, so
    the number of steps grows with the logarithm of a component's diameter.
    Each step is written to the checkpoint folder; only the count of changed
    labels reaches the driver. Self-loops and repeated edges change nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    there = edges.select(F.col(src).alias("node"), F.col(dst).alias("other"))
    back = there.select(F.col("other").alias("node"), F.col("node").alias("other"))
    links = there.union(back).dropna().distinct().checkpoint()
    labels = (links.groupBy("node").agg(F.min("other").alias("other"))
              .select("node", F.least("node", "other").alias("component")).checkpoint())
    while True:
        near = (links.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", F.least("component", "near").alias("next"), F.col("component").alias("was")))
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        moved = (lower.join(target, "next")
                 .select("node", F.least("next", "jump").alias("component"), "was").checkpoint())
        changed = moved.filter(F.col("component") != F.col("was")).limit(1).count()
        labels = moved.drop("was")
        if not changed:
            return labels
