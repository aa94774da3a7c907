"""Meters that stopped reporting.

A meter's signs of life are kept as spans: times of arrival that follow each other
within the meter's limit. Spans of any batches merge to the same spans in any order,
and what lies between two spans is a silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import epoch_us, from_epoch_us

_STRETCH = 4096  # slots that are joined in one window

SPAN_SCHEMA = "node string, limit_us bigint, first_us bigint, last_us bigint"


def silence_limits(cadence: DataFrame, spacings: int = 6, usual_seconds: int = 3600) -> DataFrame:
    """How long each meter may be silent: so many of its usual spacings."""
    return cadence.select("node", (F.coalesce("cadence_seconds", F.lit(usual_seconds)) * spacings * 1_000_000).alias("limit_us"))


def signs_of_life(readings: DataFrame, limits: DataFrame, other_us: int = 6 * 3_600_000_000) -> DataFrame:
    """Spans of the arrival times of a batch; meters without a limit have ``other_us``.

    Times in one slot as long as the limit always belong together, so they are
    summed up before the shuffle. Slots are joined within stretches of many slots
    first, so that no task sees all slots of a busy meter.
    """
    rows = readings.join(limits, "node", "left").select(
        "node", F.coalesce("limit_us", F.lit(other_us)).alias("limit_us"), epoch_us("received_at").alias("_us")
    )
    slot = F.floor(F.col("_us") / F.greatest("limit_us", F.lit(1)))
    slots = rows.groupBy("node", "limit_us", slot.alias("_slot")).agg(F.min("_us").alias("first_us"), F.max("_us").alias("last_us"))
    stretches = slots.withColumn("_stretch", F.floor(F.col("_slot") / _STRETCH)).drop("_slot")
    return merged_spans(merged_spans(stretches, "_stretch").drop("_stretch"))


def merged_spans(spans: DataFrame, *within: str) -> DataFrame:
    """Joins spans of a meter that overlap or follow each other within its limit, on request only those of equal ``within``."""
    order = Window.partitionBy("node", *within).orderBy("first_us", "last_us")
    reach = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_us") > F.col("_reach") + F.col("limit_us"), F.lit(True)).cast("int")
    joined = spans.withColumn("_reach", reach).withColumn("_apart", apart)
    joined = joined.withColumn("_span", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = joined.groupBy("node", *within, "limit_us", "_span")
    return joined.agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")).drop("_span")


def silences(spans: DataFrame) -> DataFrame:
    """Every silence with its last sign of life, when it became an alert, and its end.

    A silence that lasts has a null ``back_at``; it counts once the newest arrival of
    any meter lies beyond the limit.
    """
    now = F.broadcast(spans.agg(F.max("last_us").alias("_now")))
    following = F.lead("first_us").over(Window.partitionBy("node").orderBy("first_us"))
    ends = spans.withColumn("_back", following).crossJoin(now)
    late = F.col("last_us") + F.col("limit_us")
    return ends.where(F.col("_back").isNotNull() | (F.col("_now") > late)).select(
        "node",
        from_epoch_us(F.col("last_us")).alias("last_received_at"),
        from_epoch_us(late).alias("silent_at"),
        from_epoch_us(F.col("_back")).alias("back_at"),
    )


SILENT_METERS_SQL = """
with d as (select distinct node, ts from meter_readings where ts is not null),
n as (select node, (epoch_us(lead(ts) over (partition by node order by ts)) - epoch_us(ts)) // 1000000 as diff from d),
k as (select node, diff, count(*) as c from n where diff is not null group by node, diff),
b as (select node, arg_max(diff, c * 1e12 - diff) as cadence from k group by node),
s as (select distinct node, received_at from meter_readings),
g as (select s.node, s.received_at, s.received_at + to_seconds(6 * coalesce(b.cadence, 3600)) as silent_at,
             lead(s.received_at) over (partition by s.node order by s.received_at) as back_at
      from s left join b on b.node = s.node)
select node, received_at as last_received_at, silent_at, back_at from g
where coalesce(back_at, (select max(received_at) from meter_readings)) > silent_at
"""
