"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import staged


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """(id, component) for every node of the links; a component is named by its smallest id.

    Each round gives every node the smallest label among its neighbours and then the
    label of that label, so a chain of n nodes takes about log n rounds. Each round's
    labels are stored, which keeps plans short and lets Spark split the joins of nodes
    with very many links.
    """
    edges = staged(links.select(F.col(first).alias("a"), F.col(second).alias("b"))
                   .union(links.select(second, first)).where("a != b").distinct(), "edges")
    labels = staged(edges.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["id"])
                .groupBy("a").agg(F.min("component").alias("near")))
        moved = staged(labels.join(near, labels["id"] == near["a"])
                       .select("id", F.least("component", "near").alias("component"),
                               (F.col("near") < F.col("component")).alias("moved")), "labels")
        if moved.where("moved").isEmpty():
            return labels
        further = moved.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = staged(moved.join(further, "component")
                        .select("id", F.least("component", "further").alias("component")), "labels")
