"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, so distances halve and long chains end after a
    logarithmic number of rounds. Each round is checkpointed, so neither the
    plan nor the work after a lost executor grows with the rounds.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        seen = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(seen, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        ).checkpoint()
        jump = lowered.select(F.col("node").alias("at"), F.col("component").alias("further"))
        jumped = lowered.join(jump, F.col("component") == F.col("at")).select(
            "node", "old", F.least("component", "further").alias("component")
        ).checkpoint()
        labels = jumped.select("node", "component")
        if jumped.where("old != component").isEmpty():
            return labels
