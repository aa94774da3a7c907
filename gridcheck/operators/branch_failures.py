"""What each line or transformer would cut off if it failed.

A connection of the feeder tree cuts off the buses below it, unless another
connection leads out of that subtree. Each other connection puts the same random
number on both of its ends. Combined by exclusive or over a subtree, those with both
ends inside cancel out, so what is left tells whether any leads out of it. Two sets of
connections cancel by chance about once in 2^64 subtrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.operators.components import connected_components
from gridcheck.operators.feeder_tree import subtree_sums


def connections(vertices: DataFrame, branches: DataFrame) -> DataFrame:
    """Unordered pairs of buses joined by branches, in service if any of these is: ``bus_a``, ``bus_b``, ``live``."""
    pairs = branches.where("f_bus <> t_bus").groupBy(F.least("f_bus", "t_bus").alias("bus_a"), F.greatest("f_bus", "t_bus").alias("bus_b"))
    pairs = pairs.agg(F.coalesce(F.max(F.col("br_status") == 1), F.lit(False)).alias("live"))
    ids = vertices.select("bus_i")
    return pairs.join(ids.toDF("bus_a"), "bus_a", "left_semi").join(ids.toDF("bus_b"), "bus_b", "left_semi").select("bus_a", "bus_b", "live")


def _marks(links: DataFrame, name: str) -> DataFrame:
    """Per bus, the exclusive or of the numbers of its ``links``."""
    number = F.xxhash64(F.lit(name), "bus_a", "bus_b")
    ends = links.select(F.explode(F.array("bus_a", "bus_b")).alias("bus_i"), number.alias("_number"))
    return ends.groupBy("bus_i").agg(F.bit_xor("_number").alias(name))


def _ties(tree: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of supplied buses that closing all open connections would join, also by way of buses without supply."""
    supplied = tree.select("bus_i", F.lit(True).alias("_on"))
    for end in ("bus_a", "bus_b"):
        links = links.join(supplied.toDF(end, f"_{end}"), end, "left")
    links = links.withColumns({f"_{end}": F.coalesce(f"_{end}", F.lit(False)) for end in ("bus_a", "bus_b")})
    direct = links.where("_bus_a and _bus_b and not live").select("bus_a", "bus_b")
    dark = connected_components(links.where("not _bus_a and not _bus_b").select("bus_a", "bus_b")).toDF("dark", "_island")
    rim = links.where("_bus_a <> _bus_b").select(
        F.when(F.col("_bus_a"), F.col("bus_b")).otherwise(F.col("bus_a")).alias("dark"),
        F.when(F.col("_bus_a"), F.col("bus_a")).otherwise(F.col("bus_b")).alias("bus_b"),
    )
    rim = rim.join(dark, "dark", "left").select(F.coalesce("_island", "dark").alias("_island"), "bus_b").distinct()
    # All buses around an island without supply are joined to the least of them.
    least = rim.groupBy("_island").agg(F.min("bus_b").alias("bus_a"))
    return direct.union(rim.join(least, "_island").where("bus_a <> bus_b").select("bus_a", "bus_b")).distinct()


def branch_failure_impact(tree: DataFrame, links: DataFrame, latest: DataFrame) -> DataFrame:
    """Buses, meters and energy that each in-service connection would cut off, and whether open ones could restore them.

    ``tree`` is the feeder tree, ``links`` come from :func:`connections`, and ``latest``
    has one current reading per meter and time. A connection on a loop cuts off nothing.
    """
    upward = tree.where(F.col("parent").isNotNull()).select(
        F.least("bus_i", "parent").alias("bus_a"), F.greatest("bus_i", "parent").alias("bus_b"), "bus_i"
    )
    live = links.where("live").select("bus_a", "bus_b")
    loops = live.join(upward, ["bus_a", "bus_b"], "left_anti")
    meters = latest.groupBy(F.col("node").alias("bus_i")).agg(F.sum("kwh").alias("cut_kwh"), F.lit(1).alias("cut_meters"))
    own = tree.select("bus_i", F.lit(1).alias("cut_buses")).join(meters, "bus_i", "left")
    own = own.join(_marks(loops, "_loops"), "bus_i", "left").join(_marks(_ties(tree, links), "_ties"), "bus_i", "left")
    totals, marks = ["cut_buses", "cut_meters", "cut_kwh"], ["_loops", "_ties"]
    own = own.select("bus_i", *[F.coalesce(x, F.lit(0)).alias(x) for x in (*totals, *marks)])
    cut = subtree_sums(tree, own, totals, marks).where("_loops = 0").join(upward, "bus_i")
    found = live.join(cut.select("bus_a", "bus_b", *totals, (F.col("_ties") != 0).alias("restorable")), ["bus_a", "bus_b"], "left")
    kinds = {"cut_buses": "bigint", "cut_meters": "bigint", "cut_kwh": "double"}
    return found.select("bus_a", "bus_b", *[F.coalesce(x, F.lit(0)).cast(k).alias(x) for x, k in kinds.items()], "restorable")
