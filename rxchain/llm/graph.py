"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b); label is the smallest node it can reach.

    Every pass takes the smallest label among the neighbours and then the label of
    that label, so distances shrink by half or more. Minima are formed before rows
    move, so a node with many links loads no single task.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        step = (labels.join(near, labels["node"] == near["a"])
                .select("node", F.col("label").alias("was"), F.least("label", "near").alias("label")))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        step = stored(step.join(jump, step["label"] == jump["via"])
                      .select("node", "was", F.least("label", "beyond").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("label < was").isEmpty():
            return labels
