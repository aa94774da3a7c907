"""What late readings and negative energy do to monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import format_month, nan_to_null


def late_arrival_impact(readings: DataFrame, hours: int = 24) -> DataFrame:
    """How much each month's hourly totals changed after the first day of arrivals.

    A total's first version counts only the readings that arrived within ``hours`` of
    their time. ``change_kwh`` is the net change, and ``moved_kwh`` adds up the changes
    of single totals without sign, so that ups and downs don't cancel.
    """
    rows = readings.where(F.col("ts").isNotNull()).select(
        "ts", nan_to_null("kwh").alias("kwh"), (F.col("received_at") > F.col("ts") + F.expr(f"interval {hours} hours")).alias("late")
    )
    late = F.coalesce("late", F.lit(False))
    totals = rows.groupBy("ts").agg(
        F.coalesce(F.sum(F.when(~late, F.col("kwh"))), F.lit(0.0)).alias("first"),
        F.coalesce(F.sum(F.when(late, F.col("kwh"))), F.lit(0.0)).alias("more"),
        F.count_if(late & F.col("kwh").isNotNull()).alias("late"),
    )
    return totals.groupBy(format_month("ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("totals"),
        F.count_if(F.col("late") > 0).alias("restated_totals"),
        F.sum("first").alias("first_kwh"),
        F.sum(F.col("first") + F.col("more")).alias("final_kwh"),
        F.sum("more").alias("change_kwh"),
        F.sum(F.abs("more")).alias("moved_kwh"),
    )


def feed_in_meters(latest: DataFrame, min_days: int = 5) -> DataFrame:
    """Monthly energy drawn and fed in, for meters that have negative readings.

    Negative energy on ``min_days`` dates or more is taken for feed-in of a solar
    plant, on fewer for sign errors. ``latest`` has one current reading per meter and time.
    """
    kwh, below = F.col("kwh"), F.col("kwh") < 0
    days = latest.where(below).groupBy("node", F.to_date("ts").alias("day")).agg(F.lit(1).alias("_n"))
    kinds = days.groupBy("node").agg(F.when(F.count(F.lit(1)) >= min_days, "feed_in").otherwise("sign_error").alias("kind"))
    return latest.join(kinds, "node").groupBy("node", format_month("ts").alias("year_month"), "kind").agg(
        F.coalesce(F.sum(F.when(kwh > 0, kwh)), F.lit(0.0)).alias("drawn_kwh"),
        F.coalesce(F.sum(F.when(below, -kwh)), F.lit(0.0)).alias("fed_in_kwh"),
        F.count_if(below).alias("negative_readings"),
    )


def billing_corrections(readings: DataFrame, day: int = 6) -> DataFrame:
    """What each monthly billing run charges per meter and month, and how that corrects earlier runs.

    Runs are at midnight on the ``day`` of every month. A reading enters the first run
    after its arrival and after the end of its month. Of the readings of one time that a
    run knows, the latest delivery counts. Each run's best delivery of a time is set
    against that of the run before, so that only changes are added up.
    """
    rows = readings.where(F.col("ts").isNotNull()).withColumn("kwh", nan_to_null("kwh"))
    known = F.greatest("received_at", F.add_months(F.trunc("ts", "month"), 1).cast("timestamp_ntz"))
    run = lambda months: F.date_add(F.add_months(F.trunc(known, "month"), months), day - 1).cast("timestamp_ntz")
    run_at = F.when(run(0) > known, run(0)).otherwise(run(1))
    times = rows.groupBy("node", "ts", run_at.alias("run_at")).agg(F.max(F.struct("received_at", "seq", "kwh")).alias("_best"))
    runs = Window.partitionBy("node", "ts").orderBy("run_at")
    kwh = F.coalesce("_best.kwh", F.lit(0.0))
    changes = times.select("node", "ts", "run_at", (kwh - F.coalesce(F.lag(kwh).over(runs), F.lit(0.0))).alias("_change"))
    changes = changes.groupBy("node", format_month("ts").alias("year_month"), "run_at").agg(F.sum("_change").alias("_change"))
    before = Window.partitionBy("node", "year_month").orderBy("run_at")
    return changes.select(
        "node",
        "year_month",
        "run_at",
        F.when(F.row_number().over(before) == 1, "invoice").otherwise("correction").alias("kind"),
        F.round(F.sum("_change").over(before.rowsBetween(Window.unboundedPreceding, 0)), 6).alias("billed_kwh"),
        F.round("_change", 6).alias("change_kwh"),
    )


BILLING_CORRECTIONS_SQL = """
with c as (select *, strftime(ts, '%Y-%m') as year_month,
                  greatest(received_at, date_trunc('month', ts) + interval 1 month) as known from meter_readings where ts is not null),
e as (select node, ts, year_month, seq, received_at, case when isnan(kwh) then null else kwh end as kwh,
             case when date_trunc('month', known) + interval 5 day > known then date_trunc('month', known) + interval 5 day
                  else date_trunc('month', known) + interval 1 month + interval 5 day end as run_at from c),
r as (select distinct node, year_month, run_at from e),
k as (select r.node, r.year_month, r.run_at, e.kwh,
             row_number() over (partition by r.node, r.year_month, r.run_at, e.ts order by e.received_at desc, e.seq desc) as rn
      from r join e on e.node = r.node and e.year_month = r.year_month and e.run_at <= r.run_at),
b as (select node, year_month, run_at, coalesce(sum(kwh), 0) as billed from k where rn = 1 group by all)
select node, year_month, run_at, case when row_number() over w = 1 then 'invoice' else 'correction' end as kind,
       round(billed, 6) as billed_kwh, round(billed - coalesce(lag(billed) over w, 0), 6) as change_kwh
from b window w as (partition by node, year_month order by run_at)
"""

LATE_ARRIVAL_IMPACT_SQL = """
with c as (select ts, case when isnan(kwh) then null else kwh end as kwh,
                  coalesce(received_at > ts + interval 24 hours, false) as late from meter_readings where ts is not null),
t as (select ts, coalesce(sum(kwh) filter (where not late), 0) as a, coalesce(sum(kwh), 0) as b,
             count(kwh) filter (where late) as n from c group by ts)
select strftime(ts, '%Y-%m') as year_month, count(*) as totals, count(*) filter (where n > 0) as restated_totals,
       sum(a) as first_kwh, sum(b) as final_kwh, sum(b) - sum(a) as change_kwh, sum(abs(b - a)) as moved_kwh
from t group by all
"""

FEED_IN_METERS_SQL = """
with l as (select node, ts, case when isnan(kwh) then null else kwh end as kwh from (
        select *, row_number() over (partition by node, ts order by received_at desc, seq desc) as rn
        from meter_readings where ts is not null) where rn = 1),
k as (select node, case when count(distinct cast(ts as date)) >= 5 then 'feed_in' else 'sign_error' end as kind
      from l where kwh < 0 group by node)
select node, strftime(ts, '%Y-%m') as year_month, kind, coalesce(sum(kwh) filter (where kwh > 0), 0) as drawn_kwh,
       coalesce(-sum(kwh) filter (where kwh < 0), 0) as fed_in_kwh, count(*) filter (where kwh < 0) as negative_readings
from l join k using (node) group by all
"""
