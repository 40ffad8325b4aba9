"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node that it is connected to: node, component.

    In each round every node takes the smallest label among itself and its
    neighbours, then the label of its label, so that paths halve. Rounds are stored
    in the shared checkpoint folder; the last one changes nothing.
    """
    shared_root(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        beyond = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        found = lower.join(beyond, "label", "left").select("node", "old", F.least("label", "next").alias("component")).checkpoint()
        changed = found.where("component != old").limit(1).count()
        labels = found.select("node", "component")
        if not changed:
            return labels
