"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a``, ``b``) with the smallest vertex it is connected to.

    Returns ``vertex`` and ``component``. Each round takes the smallest label
    among a vertex's neighbours and then the label of that label, so long chains
    shorten by halves. A vertex with very many edges is reduced before the
    shuffle, and each round is written to the shared folder. No edges give no rows.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("vertex")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.vertex)
                .groupBy(F.col("a").alias("vertex")).agg(F.min("component").alias("near")))
        stepped = labels.join(near, "vertex").select("vertex", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        jump = labels.select(F.col("vertex").alias("now"), F.col("component").alias("further"))
        labels = materialize(stepped.join(jump, "now").select("vertex", "was", F.least("now", "further").alias("component")), "labels")
        if labels.where("component <> was").isEmpty():
            return labels.select("vertex", "component")
        labels = labels.select("vertex", "component")
