"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmetrics.llm.storage import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node
    of ``links`` (``a``, ``b``).

    Every node points at its smallest neighbour, the pointers are followed to
    their ends, and links between different ends form the next, smaller graph.
    All steps are joins and pre-aggregated groups of written tables."""
    edges = written(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = written(both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("node"), F.least("a", "to").alias("to")), "pointers")
        while True:  # each pass halves the way to the end
            onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("onward"))
            pointers = written(pointers.join(onward, "to").select("node", F.col("onward").alias("to"), (F.col("to") != F.col("onward")).alias("moved")), "pointers")
            moved = pointers.where("moved").isEmpty()
            pointers = pointers.drop("moved")
            if moved:
                break
        labels = pointers if labels is None else written(
            labels.join(pointers.select(F.col("node").alias("to"), F.col("to").alias("end")), "to", "left")
            .select("node", F.coalesce("end", "to").alias("to")), "labels",
        )
        ends = [pointers.select(F.col("node").alias(c), F.col("to").alias(f"{c}_end")) for c in "ab"]
        edges = written(
            edges.join(ends[0], "a").join(ends[1], "b").where(F.col("a_end") != F.col("b_end"))
            .select(F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(), "links",
        )
    if labels is None:
        labels = edges.select(F.col("a").alias("node"), F.col("b").alias("to"))
    return labels.select("node", F.col("to").alias("component"))
