"""Reading gaps and zero runs checked against outage tickets.

Tickets match a meter by id, trimmed and lower-cased; exactly repeated ticket
rows count once. Matching intervals is a range join. To avoid pairing every
interval of a meter with every ticket of that meter, both sides are cut into
calendar months and joined on ``(meter, month)``; an open ticket is cut at the
end of the readings' span. The overlap test then runs on those pairs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _months(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")))


def normalised_tickets(tickets: DataFrame) -> DataFrame:
    """Distinct ticket rows with a matchable meter key."""
    return (
        tickets.distinct()
        .where(F.col("node").isNotNull())
        .select("ticket_id", F.lower(F.trim("node")).alias("_key"), "started_at", "ended_at")
    )


def count_overlapping_tickets(
    intervals: DataFrame,
    key: list[str],
    start: str,
    end: str,
    tickets: DataFrame,
    strict: bool,
    horizon: Column,
) -> DataFrame:
    """Adds ``tickets``: distinct matching tickets overlapping each interval.

    ``key`` identifies an interval. With ``strict`` the overlap is
    ``started_at < end and (ended_at is null or ended_at > start)``; otherwise
    the end points count. ``horizon`` (the last reading time) caps open tickets.
    """
    t = normalised_tickets(tickets)
    t_end = F.greatest(F.col("started_at"), F.least(F.coalesce(F.col("ended_at"), horizon), horizon))
    tm = t.where(F.col("started_at") <= horizon).select(
        "ticket_id", "_key", "started_at", "ended_at", _months(F.col("started_at"), t_end).alias("_m")
    )
    im = intervals.select(
        *key,
        F.lower(F.col("node")).alias("_key"),
        F.col(start).alias("_s"),
        F.col(end).alias("_e"),
        _months(F.col(start), F.col(end)).alias("_m"),
    )
    pairs = im.join(tm, ["_key", "_m"])
    ended = F.col("ended_at")
    if strict:
        overlap = (F.col("started_at") < F.col("_e")) & (ended.isNull() | (ended > F.col("_s")))
    else:
        overlap = (F.col("started_at") <= F.col("_e")) & (ended.isNull() | (ended >= F.col("_s")))
    hits = pairs.where(overlap).groupBy(*key).agg(F.count_distinct("ticket_id").alias("tickets"))
    return intervals.join(hits, key, "left").withColumn(
        "tickets", F.coalesce("tickets", F.lit(0)).cast("bigint")
    )


def gap_outage_match(gaps: DataFrame, tickets: DataFrame, horizon: Column) -> DataFrame:
    """Each reading gap with its overlapping tickets and a reason code."""
    g = count_overlapping_tickets(gaps, ["node", "gap_start"], "gap_start", "gap_end", tickets, True, horizon)
    return g.select(
        "node", "gap_start", "gap_end", "gap_hours", "tickets",
        F.when(F.col("tickets") > 0, "outage").otherwise("unexplained").alias("reason"),
    )


def zero_runs_vs_outages(segments: DataFrame, tickets: DataFrame, horizon: Column, longer_than: int = 6) -> DataFrame:
    """Long zero runs with their overlapping tickets; unexplained runs need a visit."""
    long = segments.where(F.col("rows") > longer_than)
    r = count_overlapping_tickets(long, ["first_seq"], "run_start", "run_end", tickets, False, horizon)
    return r.select(
        "node", "first_seq", "run_start", "run_end", "rows", "tickets",
        (F.col("tickets") > 0).alias("explained"),
    )


_TICKETS_SQL = """
t as (select distinct ticket_id, lower(trim(node)) as k, started_at, ended_at
      from (select distinct * from outage_tickets) x where node is not null)
"""

GAP_OUTAGE_MATCH_SQL = f"""
with d as (select distinct node, ts from meter_readings where ts is not null),
n as (select node, ts, lead(ts) over (partition by node order by ts) as nxt from d),
g as (select node, ts as gap_start, nxt as gap_end, (epoch_us(nxt) - epoch_us(ts)) / 3600000000.0 as gap_hours
      from n where nxt is not null and epoch_us(nxt) - epoch_us(ts) > 3600000000),
{_TICKETS_SQL}
select g.node, g.gap_start, g.gap_end, g.gap_hours, count(distinct t.ticket_id) as tickets,
       case when count(distinct t.ticket_id) > 0 then 'outage' else 'unexplained' end as reason
from g left join t on t.k = lower(g.node) and t.started_at < g.gap_end
                  and (t.ended_at is null or t.ended_at > g.gap_start)
group by all
"""

ZERO_RUNS_VS_OUTAGES_SQL = f"""
with c as (select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh
           from meter_readings where ts is not null),
p as (select *, row_number() over (partition by node order by ts, seq) as pos from c),
z as (select *, pos - row_number() over (partition by node order by ts, seq) as run from p where kwh = 0),
s as (select node, arg_min(seq, pos) as first_seq, min(ts) as run_start, max(ts) as run_end, count(*) as rows
      from z group by node, run having count(*) > 6),
{_TICKETS_SQL}
select s.node, s.first_seq, s.run_start, s.run_end, s.rows, count(distinct t.ticket_id) as tickets,
       count(distinct t.ticket_id) > 0 as explained
from s left join t on t.k = lower(s.node) and t.started_at <= s.run_end
                  and (t.ended_at is null or t.ended_at >= s.run_start)
group by all
"""
