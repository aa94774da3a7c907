"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.session import shared_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds each ``a``'s least neighbour as ``m``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    near = _with_least(edges)
    moved = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(near.where("b = m").select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns ``a`` and ``b``: every node that isn't the least of its component, and that least one.

    ``edges`` has two columns of comparable values. Nodes without an edge to
    another node are not returned. The number of rounds grows with the logarithm
    of the longest path, and every round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    left, right = edges.columns
    state = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a > b")
    state = state.distinct().checkpoint()
    while True:
        following = _small_star(_large_star(state)).checkpoint()
        changed = following.exceptAll(state).limit(1).count() or state.exceptAll(following).limit(1).count()
        if not changed:
            return following
        state = following
