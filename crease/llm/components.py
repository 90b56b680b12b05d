"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in ``edges``.

    ``edges`` has two columns of one type. Each round orders the nodes at random (by a hash that
    changes with the round), merges every node into the first one among itself and its neighbours,
    and goes on with the edges that still join two merged nodes. A constant share of the nodes
    goes in each round, whatever the shape of the graph, so long chains take few rounds. What a
    round leaves is written with ``checkpoint()``: plans stay short, and a lost executor costs no
    more than the current round.

    Self-loops, repeated edges and an empty table are fine; edges with a null end are ignored.
    """
    first, second = edges.columns
    links = edges.select(F.col(first).alias("a"), F.col(second).alias("b"))
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL").distinct())
    labels, number = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), 0
    while not links.isEmpty():
        number += 1

        def placed(node: str, number: int = number) -> Column:
            return F.struct(F.xxhash64(F.lit(number), F.col(node)), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        merged = stored(both.groupBy("a").agg(F.least(placed("a"), F.min(placed("b")))["node"].alias("into")))
        ends = [merged.select(F.col("a").alias(end), F.col("into").alias(new)) for end, new in (("a", "x"), ("b", "y"))]
        links = links.join(ends[0], "a").join(ends[1], "b").where("x <> y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        labels = labels.join(merged, labels["label"] == merged["a"], "left").select("node", F.coalesce("into", "label").alias("label"))
    labels = stored(labels)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
