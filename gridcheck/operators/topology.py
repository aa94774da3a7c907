"""Grid topology: coverage checks, feeder depth and islands.

The graph is held as DataFrames of vertices and undirected edges. Breadth-first
search runs as iterative joins, one level per iteration; every iteration is checkpointed to the shared checkpoint folder so
the plan stays short, and the loop ends when an iteration changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.operators.components import connected_components
from gridcheck.session import shared_dir


def topology_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named topology table, repeated rows included."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(t.columns)).cast("int").alias("columns")
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bus_meter_coverage(clean: DataFrame, buses: DataFrame) -> DataFrame:
    """Every id that is a metered node, a bus, or both (exact comparison)."""
    meters = clean.select(F.col("node").alias("id")).distinct().withColumn("has_readings", F.lit(True))
    ids = buses.select(F.col("bus_i").alias("id")).where(F.col("id").isNotNull()).distinct()
    ids = ids.withColumn("has_bus", F.lit(True))
    return meters.join(ids, "id", "full").select(
        "id",
        F.coalesce("has_readings", F.lit(False)).alias("has_readings"),
        F.coalesce("has_bus", F.lit(False)).alias("has_bus"),
    )


def branch_endpoint_check(branches: DataFrame, buses: DataFrame) -> DataFrame:
    """Distinct branches with an end that is not a bus, and how often each occurs."""
    ids = buses.select("bus_i").where(F.col("bus_i").isNotNull()).distinct()
    pairs = branches.groupBy("f_bus", "t_bus").agg(F.count(F.lit(1)).alias("copies"))
    f_ok = ids.select(F.col("bus_i").alias("f_bus"), F.lit(True).alias("_f"))
    t_ok = ids.select(F.col("bus_i").alias("t_bus"), F.lit(True).alias("_t"))
    j = pairs.join(f_ok, "f_bus", "left").join(t_ok, "t_bus", "left")
    f_missing = F.col("_f").isNull()
    t_missing = F.col("_t").isNull()
    end = F.when(f_missing & t_missing, "both").when(f_missing, "from").when(t_missing, "to")
    return j.select("f_bus", "t_bus", end.alias("missing_end"), "copies").where(F.col("missing_end").isNotNull())


def graph(buses: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(bus_i, is_root)`` and in-service undirected edges ``(src, dst)``."""
    vertices = buses.where(F.col("bus_i").isNotNull()).groupBy("bus_i").agg(
        F.max(F.col("bus_type") == 3).alias("is_root")
    )
    v = vertices.select("bus_i")
    live = branches.where(F.col("br_status") == 1).select("f_bus", "t_bus")
    live = live.join(v.withColumnRenamed("bus_i", "f_bus"), "f_bus").join(
        v.withColumnRenamed("bus_i", "t_bus"), "t_bus"
    )
    edges = (
        live.select(F.col("f_bus").alias("src"), F.col("t_bus").alias("dst"))
        .unionByName(live.select(F.col("t_bus").alias("src"), F.col("f_bus").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    return vertices, edges


def _cut(df: DataFrame) -> DataFrame:
    """Materialises an iteration's state in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def feeder_tree_depth(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest in-service hops from every bus to a substation, and that substation.

    Level-synchronous breadth-first search from all roots at once; a bus first
    reached at level ``k`` takes the smallest root among its reached neighbours,
    which is the smallest of its nearest roots.
    """
    reached = _cut(
        vertices.where(F.col("is_root")).select("bus_i", F.col("bus_i").alias("root"), F.lit(0).alias("hops"))
    )
    frontier = reached
    level = 0
    while frontier.limit(1).count() > 0:
        level += 1
        step = (
            frontier.join(edges, frontier["bus_i"] == edges["src"])
            .groupBy(F.col("dst").alias("bus_i"))
            .agg(F.min("root").alias("root"))
            .join(reached.select("bus_i"), "bus_i", "left_anti")
            .select("bus_i", "root", F.lit(level).alias("hops"))
        )
        frontier = _cut(step)
        reached = _cut(reached.unionByName(frontier))
    return vertices.select("bus_i").join(reached, "bus_i", "left").select(
        "bus_i", "root", F.col("hops").cast("int").alias("hops")
    )


def network_islands(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components named by their smallest bus; long chains take few rounds."""
    links = connected_components(edges.select("src", "dst")).select(F.col("a").alias("bus_i"), F.col("b").alias("island"))
    labels = vertices.join(links, "bus_i", "left").withColumn("island", F.coalesce("island", "bus_i"))
    islands = labels.groupBy("island").agg(F.count(F.lit(1)).alias("island_size"), F.max("is_root").alias("has_root"))
    return labels.select("bus_i", "island").join(islands, "island").select("bus_i", "island", "island_size", "has_root")


def tree_parents(depth: DataFrame, edges: DataFrame) -> DataFrame:
    """Parent of every reachable non-root bus: the smallest neighbour one hop closer."""
    d = depth.where(F.col("hops").isNotNull())
    near = d.select(F.col("bus_i").alias("dst"), F.col("hops").alias("_ph"))
    return (
        d.where(F.col("hops") > 0)
        .join(edges, d["bus_i"] == edges["src"])
        .join(near, "dst")
        .where(F.col("_ph") == F.col("hops") - 1)
        .groupBy("bus_i")
        .agg(F.min("dst").alias("parent"))
    )


def node_areas(buses: DataFrame) -> DataFrame:
    """Grid area of each bus id: the smallest ``bus_area`` among its rows."""
    return buses.where(F.col("bus_i").isNotNull()).groupBy(F.col("bus_i").alias("node")).agg(
        F.min("bus_area").cast("int").alias("area")
    )


def consumption_by_grid_area(clean: DataFrame, buses: DataFrame) -> DataFrame:
    """Monthly energy, active meters and readings per grid area (null: no bus)."""
    j = clean.join(node_areas(buses), "node", "left")
    return j.groupBy("area", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"),
        F.count_distinct("node").alias("meters"),
        F.count(F.lit(1)).alias("readings"),
    )


TOPOLOGY_ROW_COUNTS_SQL = """
select 'buses' as table_name, count(*) as rows, 13 as columns from buses
union all select 'branches', count(*), 21 from branches
"""

BUS_METER_COVERAGE_SQL = """
with m as (select distinct node as id from meter_readings where ts is not null),
b as (select distinct bus_i as id from buses where bus_i is not null)
select coalesce(m.id, b.id) as id, m.id is not null as has_readings, b.id is not null as has_bus
from m full join b on m.id = b.id
"""

BRANCH_ENDPOINT_CHECK_SQL = """
with b as (select distinct bus_i from buses where bus_i is not null),
p as (select f_bus, t_bus, count(*) as copies from branches group by all)
select f_bus, t_bus,
  case when f_bus not in (select bus_i from b) and t_bus not in (select bus_i from b) then 'both'
       when f_bus not in (select bus_i from b) then 'from' else 'to' end as missing_end, copies
from p where f_bus not in (select bus_i from b) or t_bus not in (select bus_i from b)
"""

CONSUMPTION_BY_GRID_AREA_SQL = """
with c as (select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh
           from meter_readings where ts is not null),
a as (select bus_i, cast(min(bus_area) as integer) as area from buses group by bus_i)
select a.area, strftime(c.ts, '%Y-%m') as month, coalesce(sum(c.kwh), 0) as kwh,
       count(distinct c.node) as meters, count(*) as readings
from c left join a on a.bus_i = c.node group by all
"""
