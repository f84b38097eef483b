"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import output_path


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, read from a table written under the session's checkpoint folder.

    Like a checkpoint it cuts the lineage and outlives executors, but computes the rows only once.
    """
    path = output_path(frame.sparkSession, f"step-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node that has none itself."""
    nodes = edges.select("a").unionByName(edges.select(F.col("b").alias("a")).distinct())
    return nodes.groupBy("a").count().where("count > 1").isEmpty()


def connected_groups(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its connected group.

    `links` has columns a and b (any one orderable type, no nulls). Returns columns node and
    label, one row per node that has a link to another node. Every round points each node at
    the smallest node that it can see and passes that on to its neighbours, so groups shrink to
    stars in a number of rounds that grows with the logarithm of their width. The smallest
    neighbour is found with map-side aggregation; no node's links are gathered in one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours move to the smallest node in sight.
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Smaller neighbours, and the node itself, do the same.
        lower = stars.groupBy("a").agg(F.min("b").alias("least"))
        linked = stars.join(lower, "a")
        moved = linked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.unionByName(lower.select("a", F.col("least").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
