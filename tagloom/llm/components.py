"""Connected components of a link table, by repeated Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `links` (a, b); a component is its smallest node.

    Every pass gives a node the smallest label among its neighbours, and then
    that label's own label, so long chains shrink fast.  Each pass is stored:
    a lost executor repeats one pass at most, and a node with very many
    neighbours is joined from stored rows, which lets Spark split it.
    """
    links = cut_lineage(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(links.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = (links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        best = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        far = labels.select(F.col("node").alias("at"), F.col("component").alias("far"))
        after = cut_lineage(best.join(far, F.col("component") == F.col("at"), "left").select(
            "node", "before", F.least("component", "far").alias("component")))
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
