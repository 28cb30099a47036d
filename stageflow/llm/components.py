"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``), as ``node`` and
    ``component``; nodes without an edge are not listed.

    In each step a node takes the smallest label among its neighbours, and then the label of
    that label, so long chains shrink by half. Each step is stored; the driver only sees the
    number of labels that changed. A node with very many edges has them pre-aggregated, and
    the joins leave large keys to be split."""
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = stored(labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("changed")), "labels")
        if not lower.where("changed").limit(1).count():
            return labels
        target = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stored(lower.join(target, "component").select("node", F.col("further").alias("component")), "labels")
