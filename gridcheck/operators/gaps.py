"""Grid gaps, cadence and neighbouring readings per meter.

The hourly grid of a meter runs from its own first reading to its last and is
anchored at the first reading, not at the clock hour. A reading is on the grid
when its offset from the epoch has the same phase modulo the step as the first
reading, so the present-point count needs no join and no materialised grid:
distinct times are counted per ``(meter, phase)`` with map-side partial
aggregation, and the phase of the first reading is picked afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.functions import HOUR_US, epoch_us, format_month, from_epoch_us, hours_between
from gridcheck.functions import day_bucket
from gridcheck.operators.ordering import DAY, with_day_bucket, with_next_distinct_ts, with_running_count


def grid_summary(clean: DataFrame, step_us: int = HOUR_US) -> DataFrame:
    """Per meter: first and last ts, grid size, present and missing grid points."""
    us = epoch_us("ts")
    per_day = (
        with_day_bucket(clean)
        .select("node", "ts", DAY, F.pmod(us, F.lit(step_us)).alias("_phase"))
        .groupBy("node", DAY, "_phase")
        .agg(
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
            F.count_distinct("ts").alias("_present"),
        )
    )
    # Distinct times of different days are different, so day counts add up.
    per_phase = per_day.groupBy("node", "_phase").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_present").alias("_present")
    )
    per_node = per_phase.groupBy("node").agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.min_by("_present", "_first").alias("present"),
    )
    expected = F.floor((epoch_us("last_ts") - epoch_us("first_ts")) / F.lit(step_us)) + 1
    return per_node.select(
        "node",
        "first_ts",
        "last_ts",
        expected.cast("long").alias("expected"),
        F.col("present").cast("long").alias("present"),
        (expected - F.col("present")).cast("long").alias("missing"),
    )


def missing_slots(clean: DataFrame, step_us: int = HOUR_US) -> DataFrame:
    """Every absent grid point of every meter, as ``(node, slot)``.

    Only on-grid readings bound a gap, so the grid is expanded gap by gap between
    consecutive on-grid times; a meter's full grid is never built. After the last
    of them the grid goes on up to the meter's last reading.
    """
    anchors = grid_summary(clean, step_us).select(
        "node",
        F.pmod(epoch_us("first_ts"), F.lit(step_us)).alias("_anchor"),
        (epoch_us("first_ts") + F.col("expected") * F.lit(step_us)).alias("_end"),
    )
    on_grid = (
        clean.select("node", "ts")
        .join(anchors, "node")
        .where(F.pmod(epoch_us("ts"), F.lit(step_us)) == F.col("_anchor"))
        .select("node", "ts")
        .distinct()
    )
    bounded = with_next_distinct_ts(on_grid).join(anchors.select("node", "_end"), "node")
    bounded = bounded.withColumn("_next", F.coalesce(epoch_us("next_ts"), "_end"))
    gaps = bounded.where(F.col("_next") - epoch_us("ts") > F.lit(step_us))
    slot_us = F.explode(
        F.sequence(
            epoch_us("ts") + F.lit(step_us),
            F.col("_next") - F.lit(step_us),
            F.lit(step_us).cast("long"),
        )
    )
    return gaps.select("node", slot_us.alias("_us")).select("node", from_epoch_us(F.col("_us")).alias("slot"))


def gap_trend_monthly(slots: DataFrame) -> DataFrame:
    """Missing grid points per meter and calendar month of the slot."""
    return (
        slots.groupBy("node", format_month("slot").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("missing"))
    )


def gap_intervals(clean: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """Pairs of consecutive distinct reading times more than ``min_hours`` apart."""
    distinct = clean.select("node", "ts").distinct()
    pairs = with_next_distinct_ts(distinct).where(F.col("next_ts").isNotNull())
    return pairs.select(
        "node",
        F.col("ts").alias("gap_start"),
        F.col("next_ts").alias("gap_end"),
        hours_between("next_ts", "ts").alias("gap_hours"),
    ).where(F.col("gap_hours") > F.lit(min_hours))


def node_cadence(clean: DataFrame) -> DataFrame:
    """The most frequent spacing between a meter's consecutive distinct times.

    Ties go to the smaller spacing; ``cadence_share`` is the share of all
    spacings that have it.
    """
    return cadence_of_times(clean.select("node", "ts").distinct())


def cadence_of_times(distinct: DataFrame, following: DataFrame | None = None) -> DataFrame:
    """The same from the distinct ``(node, ts)`` themselves, and the same with ``next_ts`` if that is known already."""
    counts = distinct.groupBy("node").agg(F.count(F.lit(1)).alias("distinct_ts"))
    diffs = (
        (following or with_next_distinct_ts(distinct))
        .where(F.col("next_ts").isNotNull())
        .select("node", ((epoch_us("next_ts") - epoch_us("ts")) / 1_000_000).cast("long").alias("d"))
        .groupBy("node", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mode = diffs.groupBy("node").agg(
        F.max(F.struct("n", (-F.col("d")).alias("neg_d"))).alias("best"),
        F.sum("n").alias("all_n"),
    )
    return counts.join(mode, "node", "left").select(
        "node",
        "distinct_ts",
        (-F.col("best.neg_d")).cast("long").alias("cadence_seconds"),
        (F.col("best.n") / F.col("all_n")).alias("cadence_share"),
    )


def activity_spans(clean: DataFrame, max_gap_hours: float = 168.0) -> DataFrame:
    """A meter's active spans: its readings split at gaps longer than ``max_gap_hours``.

    The first time after each long gap starts a new span; a reading's span is
    the running count of span starts up to it, so no reading is paired with
    the meter's gaps.
    """
    per_ts = clean.groupBy("node", "ts").agg(F.count(F.lit(1)).alias("_rows"))
    starts = gap_intervals(clean, max_gap_hours).select("node", F.col("gap_end").alias("ts"), F.lit(True).alias("_start"))
    flagged = per_ts.join(starts, ["node", "ts"], "left").withColumn("_start", F.coalesce("_start", F.lit(False)))
    spans = with_running_count(flagged, ["node"], ["ts"], day_bucket("ts"), "_start", "_k")
    return spans.groupBy("node", (F.col("_k") + 1).cast("int").alias("span")).agg(
        F.min("ts").alias("span_start"),
        F.max("ts").alias("span_end"),
        F.sum("_rows").alias("readings"),
        F.count(F.lit(1)).alias("distinct_ts"),
    )


MISSING_TIMESTAMPS_SQL = """
with c as (select node, ts from meter_readings where ts is not null),
s as (select node, min(ts) as first_ts, max(ts) as last_ts from c group by node)
select s.node, s.first_ts, s.last_ts,
       cast((epoch_us(s.last_ts) - epoch_us(s.first_ts)) // 3600000000 + 1 as bigint) as expected,
       cast(count(distinct case when (epoch_us(c.ts) - epoch_us(s.first_ts)) % 3600000000 = 0
                                then c.ts end) as bigint) as present,
       expected - present as missing
from s join c on c.node = s.node
group by s.node, s.first_ts, s.last_ts
"""

MISSING_SLOTS_SQL = """
with c as (select node, ts from meter_readings where ts is not null),
s as (select node, min(ts) as first_ts, max(ts) as last_ts from c group by node),
g as (select s.node, unnest(generate_series(s.first_ts, s.last_ts, interval 1 hour)) as slot from s)
select g.node, g.slot from g
where not exists (select 1 from c where c.node = g.node and c.ts = g.slot)
"""

GAP_INTERVALS_SQL = """
with d as (select distinct node, ts from meter_readings where ts is not null),
n as (select node, ts, lead(ts) over (partition by node order by ts) as nxt from d)
select node, ts as gap_start, nxt as gap_end,
       (epoch_us(nxt) - epoch_us(ts)) / 3600000000.0 as gap_hours
from n where nxt is not null and epoch_us(nxt) - epoch_us(ts) > 3600000000
"""

NODE_CADENCE_SQL = """
with d as (select distinct node, ts from meter_readings where ts is not null),
n as (select node, (epoch_us(lead(ts) over (partition by node order by ts)) - epoch_us(ts)) // 1000000 as diff
      from d),
k as (select node, diff, count(*) as c from n where diff is not null group by node, diff),
b as (select node, arg_max(diff, c * 1e12 - diff) as cadence_seconds, max(c) as top, sum(c) as total
      from k group by node),
t as (select node, count(*) as distinct_ts from d group by node)
select t.node, t.distinct_ts, cast(b.cadence_seconds as bigint) as cadence_seconds,
       b.top / b.total as cadence_share
from t left join b on b.node = t.node
"""

GAP_TREND_MONTHLY_SQL = """
with c as (select node, ts from meter_readings where ts is not null),
s as (select node, min(ts) as first_ts, max(ts) as last_ts from c group by node),
g as (select s.node, unnest(generate_series(s.first_ts, s.last_ts, interval 1 hour)) as slot from s),
m as (select g.node, g.slot from g
      where not exists (select 1 from c where c.node = g.node and c.ts = g.slot))
select node, strftime(slot, '%Y-%m') as year_month, count(*) as missing from m group by all
"""

ACTIVITY_SPANS_SQL = """
with d as (select node, ts, count(*) as n from meter_readings where ts is not null group by node, ts),
g as (select *, case when epoch_us(ts) - epoch_us(lag(ts) over (partition by node order by ts))
                      > 168 * 3600000000 then 1 else 0 end as s from d),
k as (select *, sum(s) over (partition by node order by ts rows unbounded preceding) as k from g)
select node, cast(k + 1 as integer) as span, min(ts) as span_start, max(ts) as span_end,
       sum(n) as readings, count(*) as distinct_ts
from k group by node, k
"""
