"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it can reach, for each node in ``links`` (a, b).

    Every round points each node at its smallest neighbour, follows pointers twice, and replaces the
    nodes of the links by what they point at, until no link joins two different nodes.
    """
    edges = written(links.where("a != b").distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        to = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "node")
        for _ in range(2):
            onward = to.select(F.col("node").alias("to"), F.col("to").alias("next"))
            to = written(to.join(onward, "to").select("node", F.col("next").alias("to")), "component-pointers")
        if found is None:
            found = to
        else:
            later = to.select(F.col("node").alias("to"), F.col("to").alias("next"))
            found = written(found.join(later, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "components")
        ends = [to.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab"]
        edges = written(edges.join(ends[0], "a").join(ends[1], "b").where("a_to != b_to")
                        .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.withColumnRenamed("to", "component")
