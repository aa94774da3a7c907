"""Runs of consecutive zero readings per meter.

A run is a maximal sequence of consecutive rows in series order (ts, then seq)
with ``kwh`` exactly 0. A null or non-zero reading ends it; a time gap does not.
Runs are found as islands: a zero row's position in the meter's series minus
its position among the meter's zero rows is constant along one run. Both
come from one bucketed pass, so a long series is never held by one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.operators.ordering import DAY, with_day_bucket


def zero_rows_with_run(clean: DataFrame) -> DataFrame:
    """Zero readings, each with ``run``: an id shared by the rows of one run.

    One window per ``(meter, day)`` gives each row its place in the day and the
    zeros up to it; a table of one row per ``(meter, day)`` adds the rows and
    zeros of the meter's earlier days. ``run`` is then the number of non-zero
    rows before the row in series order, which is constant along a run.
    """
    d = with_day_bucket(clean).select(
        "seq", "node", "ts", "kwh", DAY, F.coalesce(F.col("kwh") == 0, F.lit(False)).alias("_z")
    )
    day = Window.partitionBy("node", "_b").orderBy("ts", "seq")
    local = d.select(
        "*",
        F.row_number().over(day).alias("_lpos"),
        F.sum(F.col("_z").cast("long")).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("_lz"),
    )
    counts = d.groupBy("node", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_z").cast("long")).alias("_nz")
    )
    before = Window.partitionBy("node").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "node", "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pb"),
        F.coalesce(F.sum("_nz").over(before), F.lit(0)).alias("_zb"),
    )
    nonzero_before = (F.col("_pb") + F.col("_lpos")) - (F.col("_zb") + F.col("_lz"))
    return (
        local.where(F.col("_z"))
        .join(offsets, ["node", "_b"])
        .select("seq", "node", "ts", "kwh", nonzero_before.cast("long").alias("run"))
    )


def zero_run_segments(clean: DataFrame) -> DataFrame:
    """Every maximal zero run: first seq, first and last time, and row count."""
    runs = zero_rows_with_run(clean)
    return runs.groupBy("node", "run").agg(
        F.min(F.struct("ts", "seq")).alias("_first"),
        F.max(F.struct("ts", "seq")).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "node",
        F.col("_first.seq").alias("first_seq"),
        F.col("_first.ts").alias("run_start"),
        F.col("_last.ts").alias("run_end"),
        "rows",
    )


def zero_runs(segments: DataFrame, longer_than: int = 6) -> DataFrame:
    """Meters with runs of more than ``longer_than`` rows, and how many."""
    return (
        segments.where(F.col("rows") > longer_than)
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


ZERO_RUN_SEGMENTS_SQL = """
with c as (select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh
           from meter_readings where ts is not null),
p as (select *, row_number() over (partition by node order by ts, seq) as pos from c),
z as (select *, pos - row_number() over (partition by node order by ts, seq) as run
      from p where kwh = 0)
select node, arg_min(seq, pos) as first_seq, min(ts) as run_start, max(ts) as run_end,
       count(*) as rows
from z group by node, run
"""

ZERO_RUNS_SQL = f"""
with s as ({ZERO_RUN_SEGMENTS_SQL})
select node, count(*) as runs from s where rows > 6 group by node
"""
