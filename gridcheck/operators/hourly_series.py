"""Complete hourly series per meter from readings of any spacing.

Coarse readings are spread over the hours that they cover, finer ones are averaged
as rates. Hours without a valid reading are estimated between their neighbours, and
every value tells where it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcheck.functions import HOUR_US, epoch_us, from_epoch_us
from gridcheck.operators.ordering import DAY, with_next_across_days, with_next_in_day
from gridcheck.session import stored

_CHUNK = 720  # hours that one row of an expanded span holds at most


def _expanded(spans: DataFrame) -> DataFrame:
    """One row per hour ``h`` from ``a`` to before ``b``, in two steps so that no long list arises."""
    spans = spans.where(F.col("a") < F.col("b"))
    chunks = spans.withColumn("_c", F.explode(F.sequence("a", F.col("b") - 1, F.lit(_CHUNK).cast("long"))))
    return chunks.withColumn("h", F.explode(F.sequence("_c", F.least(F.col("_c") + _CHUNK, "b") - 1))).drop("_c")


def gap_filled_hourly(latest: DataFrame, stats: DataFrame, cadence: DataFrame, z: float = 3.0) -> DataFrame:
    """One row per meter and clock hour from its first to its last covered hour.

    ``latest`` has one current reading per meter and time, ``stats`` each meter's
    ``mean_kwh`` and ``std_kwh``, and ``cadence`` its usual spacing in seconds (an hour
    where unknown). A reading covers the hour of its time and, if the spacing is
    longer, the hours after it. It is valid if it has a value that isn't a spike.

    An hour covered by valid readings is ``measured`` and has their mean rate. Any
    other is ``estimated``: on the line between the nearest measured hours, or null
    where there is none on one side. ``run_hours`` is the length of the unbroken run
    of estimated hours, 0 for measured ones.
    """
    seconds = F.coalesce("cadence_seconds", F.lit(3600))
    spike = (F.col("std_kwh") > 0) & (F.abs(F.col("kwh") - F.col("mean_kwh")) > z * F.col("std_kwh"))
    rows = latest.join(cadence.select("node", seconds.alias("_s")), "node").join(stats.select("node", "mean_kwh", "std_kwh"), "node")
    start = F.floor(epoch_us("ts") / HOUR_US)
    rows = rows.select(
        "node",
        start.alias("a"),
        (start + F.greatest(F.lit(1), F.ceil(F.col("_s") / 3600))).alias("b"),
        F.when(F.col("kwh").isNotNull() & ~F.coalesce(spike, F.lit(False)), F.col("kwh") * 3600 / F.greatest("_s", F.lit(1))).alias("rate"),
    )
    hours = _expanded(rows.where(F.col("rate").isNotNull())).select("node", "h", "rate", F.floor(F.col("h") / 24).alias(DAY))
    # Dealt by day, the hours find the next measured one without another shuffle.
    measured = hours.repartition("node", DAY).groupBy("node", DAY, "h").agg(F.avg("rate").alias("kwh"))
    measured = measured.withColumn("ts", from_epoch_us(F.col("h") * HOUR_US))
    measured = stored(with_next_in_day(measured, also=["kwh"]), "measured_hours")
    bounds = rows.groupBy("node").agg(F.min("a").alias("first"), F.max("b").alias("end"))
    inside = measured.groupBy("node").agg(F.min("h").alias("low"), F.max("h").alias("high"))
    return _filled(measured, bounds.join(inside, "node", "left"))


def _filled(measured: DataFrame, bounds: DataFrame) -> DataFrame:
    """Measured hours, which know the next one of their day, with the runs between, before and after them."""
    hour = lambda h: from_epoch_us(h * HOUR_US)
    following = with_next_across_days(measured, also=["kwh"])
    gaps = following.select(
        "node", "kwh", "next_kwh", (F.col("h") + 1).alias("a"), F.floor(epoch_us("next_ts") / HOUR_US).alias("b")
    )
    inner = _expanded(gaps)
    share = (F.col("h") - F.col("a") + 1) / (F.col("b") - F.col("a") + 1)
    inner = inner.withColumn("kwh", F.col("kwh") + (F.col("next_kwh") - F.col("kwh")) * share)
    span = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    edges = F.array(
        span(F.col("first"), F.coalesce("low", "end")), span(F.coalesce(F.col("high") + 1, F.col("end")), F.col("end"))
    )
    outer = _expanded(bounds.select("node", F.inline(edges))).withColumn("kwh", F.lit(None).cast("double"))
    run = (F.col("b") - F.col("a")).cast("bigint")
    parts = [(measured, "measured", F.lit(0).cast("bigint")), (inner, "estimated", run), (outer, "estimated", run)]
    parts = [
        part.select("node", hour(F.col("h")).alias("hour"), "kwh", F.lit(source).alias("source"), length.alias("run_hours"))
        for part, source, length in parts
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def area_report(hourly: DataFrame, areas: DataFrame, stats: DataFrame) -> DataFrame:
    """Yearly consumption per grid area from complete hourly series, set against official statistics.

    ``areas`` gives each meter's area; meters without one form the area null, which has
    no official figure. Each meter's year is summed up before it meets its area.
    """
    estimated = F.col("source") == "estimated"
    years = hourly.groupBy("node", F.year("hour").alias("year")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(estimated).alias("estimated_hours"),
        F.count_if(F.col("kwh").isNull()).alias("open_hours"),
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("total_kwh"),
        F.coalesce(F.sum(F.when(estimated, F.col("kwh"))), F.lit(0.0)).alias("estimated_kwh"),
    )
    sums = ["hours", "estimated_hours", "open_hours", "total_kwh", "estimated_kwh"]
    found = years.join(areas, "node", "left").groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("meters"), *[F.sum(x).alias(x) for x in sums]
    )
    official = stats.select("area", "year", F.col("net_consumption_gwh").alias("official_gwh"))
    share = F.try_divide(100 * F.col("total_kwh"), 1_000_000 * F.col("official_gwh"))
    return found.join(official, ["area", "year"], "left").select(
        "area", "year", "meters", *sums, "official_gwh", share.alias("share_pct")
    )


SERIES_SQL = """
c as (select node, ts, seq, received_at, case when isnan(kwh) then null else kwh end as kwh
      from meter_readings where ts is not null),
stats as (select node, avg(kwh) as mean, stddev_samp(kwh) as std from c group by node),
t as (select distinct node, ts from c),
g as (select node, cast(epoch(lead(ts) over (partition by node order by ts)) - epoch(ts) as bigint) as gap from t),
pace as (select node, gap from (select node, gap, row_number() over (partition by node order by count(*) desc, gap) as rn
         from g where gap is not null group by node, gap) where rn = 1),
latest as (select * from (select *, row_number() over (partition by node, ts order by received_at desc, seq desc) as rn from c)
           where rn = 1),
cover as (select l.node, cast(floor(epoch(ts) / 3600) as bigint) as h,
                 greatest(1, cast(ceil(coalesce(gap, 3600) / 3600.0) as bigint)) as n,
                 case when kwh is not null and not coalesce(std > 0 and abs(kwh - mean) > 3 * std, false)
                      then kwh * 3600 / coalesce(gap, 3600) end as rate
          from latest l join stats using (node) left join pace on pace.node = l.node),
hours as (select node, unnest(range(h, h + n)) as h, rate from cover),
known as (select node, h, avg(rate) as kwh from hours group by node, h),
grid as (select node, unnest(range(min(h), max(h) + 1)) as h from hours group by node),
beside as (select g.node, g.h, k.kwh,
             last_value(case when k.kwh is not null then k.h end ignore nulls) over before as h0,
             last_value(k.kwh ignore nulls) over before as k0,
             first_value(case when k.kwh is not null then k.h end ignore nulls) over after as h1,
             first_value(k.kwh ignore nulls) over after as k1
      from grid g left join known k using (node, h)
      window before as (partition by node order by g.h rows between unbounded preceding and current row),
             after as (partition by node order by g.h rows between current row and unbounded following)),
series as (select node, make_timestamp(h * 3600000000) as hour,
       case when kwh is not null then kwh else k0 + (k1 - k0) * (h - h0) / (h1 - h0) end as kwh,
       case when kwh is not null then 'measured' else 'estimated' end as source,
       case when kwh is not null then 0 else count(*) over (partition by node, kwh is null, h0, h1) end as run_hours
from beside)"""

GAP_FILLED_HOURLY_SQL = f"with {SERIES_SQL} select * from series"
