"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sinks.workspace import stage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round gives a node the smallest label among its neighbours, then the
    label of its label, so the number of rounds grows with the logarithm of a
    component's width. Links and labels are stored tables: joins deal out both
    sides anew, which lets Spark split a node or label with very many rows.
    """
    both = stage(spark, links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stage(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    before = None
    while True:
        near = both.join(labels, both.a == labels.node).select(F.col("b").alias("node"), "component")
        nearest = stage(spark, near.union(labels).groupBy("node").agg(F.min("component").alias("component")), "labels")
        of = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stage(spark, nearest.join(of, "component").select("node", F.col("next").alias("component")), "labels")
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return labels
        before = now
