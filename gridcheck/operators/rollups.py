"""Consumption roll-ups and feed profiles.

Totals are plain grouped sums with map-side partial aggregation. Hourly totals
are keyed by the exact reading time, so a hot meter adds rows to every key
rather than to one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import DAY_US, HOUR_US, epoch_us, format_month

# Meter ids such as K03V0.4M0012345: area, voltage level in kV, kind and number.
VOLTAGE_IN_ID = r"^K[0-9]+V([0-9]{1,3}(?:\.[0-9]{1,3})?)[A-Z]"


def hourly_totals(clean: DataFrame) -> DataFrame:
    """Total of all meters per exact reading time; null-only times total 0.

    Times are not truncated and rows are not deduplicated, so resends count again.
    """
    return clean.groupBy("ts").agg(F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("total_kwh")).select(
        "ts", "total_kwh", format_month("ts").alias("year_month")
    )


def annual_totals(hourly: DataFrame) -> DataFrame:
    """Per calendar year: kWh, number of hourly rows and GWh (4 dp, half to even)."""
    return hourly.groupBy(F.year("ts").alias("year")).agg(
        F.sum("total_kwh").alias("total_kwh"),
        F.count(F.lit(1)).alias("hourly_rows"),
    ).select(
        F.col("year").cast("int").alias("year"),
        "total_kwh",
        "hourly_rows",
        F.bround(F.col("total_kwh") / 1_000_000, 4).alias("total_gwh"),
    )


def monthly_totals(hourly: DataFrame, unit_divisor: float = 1000.0) -> DataFrame:
    """Every calendar month of the span, empty months as 0, in kWh and MWh.

    The month calendar is generated from the span's two ends (a few hundred rows
    at most) and left-joined to the grouped sums.
    """
    sums = hourly.groupBy(F.trunc("ts", "month").alias("_m")).agg(F.sum("total_kwh").alias("_kwh"))
    span = hourly.agg(F.trunc(F.min("ts"), "month").alias("lo"), F.trunc(F.max("ts"), "month").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("_m")
    )
    j = months.join(sums, "_m", "left")
    kwh = F.coalesce(F.col("_kwh"), F.lit(0.0))
    return j.select(
        F.date_format("_m", "yyyy-MM").alias("month"),
        kwh.alias("total_kwh"),
        (kwh / unit_divisor).alias("total_mwh"),
    )


def monthly_readings(hourly: DataFrame) -> DataFrame:
    """Monthly kWh and the number of hourly rows behind it."""
    return hourly.groupBy("year_month").agg(
        F.sum("total_kwh").alias("total_kwh"), F.count(F.lit(1)).alias("readings")
    )


def dataset_overview(clean: DataFrame) -> DataFrame:
    """Rows, distinct times, distinct meters and the covered dates."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ts").alias("distinct_ts"),
        F.count_distinct("node").alias("distinct_nodes"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
    )


def node_profile(clean: DataFrame) -> DataFrame:
    """Per meter: records; min, max and mean kWh (2 dp); first and last date."""
    return clean.groupBy("node").agg(
        F.count(F.lit(1)).alias("records"),
        F.bround(F.min("kwh"), 2).alias("min_kwh"),
        F.bround(F.max("kwh"), 2).alias("max_kwh"),
        F.bround(F.avg("kwh"), 2).alias("mean_kwh"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
    )


def filter_date_range(hourly: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Rows whose calendar date lies in ``[start, end]``, both ends included.

    Written as ``start <= ts < end + 1 day`` on the bare column so the bound
    reaches the Parquet scan.
    """
    lo = F.to_timestamp_ntz(F.lit(str(start)))
    hi = F.to_timestamp_ntz(F.lit(str(end))) + F.expr("interval 1 day")
    return hourly.where((F.col("ts") >= lo) & (F.col("ts") < hi))


def peak_hourly_total(hourly: DataFrame) -> DataFrame:
    """Largest hourly total (earliest time on ties), mean total and row count."""
    return hourly.agg(
        F.min_by("ts", F.struct((-F.col("total_kwh")).alias("neg"), F.col("ts"))).alias("peak_ts"),
        F.max("total_kwh").alias("peak_kwh"),
        F.avg("total_kwh").alias("mean_kwh"),
        F.count(F.lit(1)).alias("hourly_rows"),
    )


def calendar_completeness(hourly: DataFrame) -> DataFrame:
    """Daily grid from the first time: expected, missing, rows and two ratios.

    ``rows_per_day_pct`` divides hourly rows by expected days, which exceeds 100 for an
    hourly series; ``completeness_pct`` is the true share of days
    present. The grid needs no expansion: a day point is present when some time
    equals it, found by comparing each time's phase with the first time's.
    """
    us = epoch_us("ts")
    per_phase = hourly.select("ts", F.pmod(us, F.lit(DAY_US)).alias("_ph")).groupBy("_ph").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count_distinct("ts").alias("_present"),
        F.count(F.lit(1)).alias("_rows"),
    )
    s = per_phase.agg(
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.min_by("_present", "_first").alias("present"),
        F.sum("_rows").alias("rows"),
    )
    expected = (F.floor((epoch_us("last") - epoch_us("first")) / F.lit(DAY_US)) + 1).cast("long")
    out = s.select(
        F.coalesce(expected, F.lit(0)).alias("expected_days"),
        F.coalesce(expected - F.col("present"), F.lit(0)).cast("long").alias("missing_days"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return out.select(
        "*",
        F.bround(F.try_divide(100.0 * F.col("rows"), F.col("expected_days")), 1).alias("rows_per_day_pct"),
        F.bround(
            F.try_divide(100.0 * (F.col("expected_days") - F.col("missing_days")), F.col("expected_days")), 1
        ).alias("completeness_pct"),
    )


def voltage_level_consumption(clean: DataFrame) -> DataFrame:
    """Monthly energy, meters and readings by the voltage level that the meter id names.

    ``K03V0.4M0012345`` is a 0.4 kV meter. Ids of another form count under a null level.
    """
    level = F.regexp_extract("node", VOLTAGE_IN_ID, 1).try_cast("decimal(6,3)")
    # Meters first, so that no list of distinct ids arises for a level.
    per_meter = clean.groupBy("node", F.date_format("ts", "yyyy-MM").alias("year_month")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"), F.count(F.lit(1)).alias("readings")
    )
    return per_meter.groupBy(level.alias("level_kv"), "year_month").agg(
        F.sum("kwh").alias("kwh"), F.count("node").alias("meters"), F.sum("readings").alias("readings")
    )


VOLTAGE_LEVEL_CONSUMPTION_SQL = """
with c as (select node, ts, case when isnan(kwh) then null else kwh end as kwh from meter_readings where ts is not null)
select try_cast(nullif(regexp_extract(node, '^K[0-9]+V([0-9]{1,3}(\\.[0-9]{1,3})?)[A-Z]', 1), '') as decimal(6,3)) as level_kv,
       strftime(ts, '%Y-%m') as year_month, coalesce(sum(kwh), 0) as kwh, count(distinct node) as meters, count(*) as readings
from c group by all
"""


def readings_preview(clean: DataFrame, node: str, n: int = 20) -> DataFrame:
    """The first ``n`` readings of one meter in series order."""
    w = Window.partitionBy("node").orderBy("ts", "seq")
    return (
        clean.where(F.col("node") == node)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select(F.col("position").cast("int").alias("position"), "seq", "ts", "kwh")
    )


def null_profile(readings: DataFrame) -> DataFrame:
    """Missing values per column of the feed (NaN counts as missing for kwh)."""
    cols = readings.columns
    total = F.count(F.lit(1)).alias("_all")

    def missing(c: str):
        dtype = dict(readings.dtypes)[c]
        cond = F.col(c).isNull()
        if dtype in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(c)

    agg = readings.agg(total, *[missing(c) for c in cols])
    long = agg.unpivot(["_all"], cols, "column_name", "missing")
    return long.select(
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        F.bround(F.try_divide(100.0 * F.col("missing"), F.col("_all")), 1).alias("missing_pct"),
    )


def late_readings_profile(readings: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Per meter: rows with a time, rows arriving more than ``lag_hours`` late."""
    delay = (epoch_us("received_at") - epoch_us("ts")) / F.lit(float(HOUR_US))
    r = readings.where(F.col("ts").isNotNull()).select("node", delay.alias("_d"))
    g = r.groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") > lag_hours).alias("late_rows"),
        F.max("_d").alias("max_delay_hours"),
    )
    return g.select(
        "node",
        "rows",
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.bround(100.0 * F.col("late_rows") / F.col("rows"), 1).alias("late_pct"),
        "max_delay_hours",
    )


_CLEAN = (
    "(select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh "
    "from meter_readings where ts is not null)"
)
_HOURLY = f"(select ts, coalesce(sum(kwh), 0) as total_kwh, strftime(ts, '%Y-%m') as year_month " \
          f"from {_CLEAN} group by ts)"

READINGS_HOURLY_TOTALS_SQL = f"select * from {_HOURLY}"

ANNUAL_TOTALS_SQL = f"""
select cast(year(ts) as integer) as year, sum(total_kwh) as total_kwh, count(*) as hourly_rows,
       round_even(sum(total_kwh) / 1000000, 4) as total_gwh
from {_HOURLY} group by 1
"""

MONTHLY_TOTALS_SQL = f"""
with h as {_HOURLY},
m as (select unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)),
                                    interval 1 month)) as m from h)
select strftime(m.m, '%Y-%m') as month, coalesce(sum(h.total_kwh), 0) as total_kwh,
       coalesce(sum(h.total_kwh), 0) / 1000 as total_mwh
from m left join h on date_trunc('month', h.ts) = m.m group by m.m
"""

MONTHLY_READINGS_SQL = f"""
select year_month, sum(total_kwh) as total_kwh, count(*) as readings from {_HOURLY} group by 1
"""

DATASET_OVERVIEW_SQL = f"""
select count(*) as rows, count(distinct ts) as distinct_ts, count(distinct node) as distinct_nodes,
       cast(min(ts) as date) as first_date, cast(max(ts) as date) as last_date
from {_CLEAN}
"""

NODE_PROFILE_SQL = f"""
select node, count(*) as records,
       cast(round_even(cast(min(kwh) as decimal(28, 10)), 2) as double) as min_kwh,
       cast(round_even(cast(max(kwh) as decimal(28, 10)), 2) as double) as max_kwh,
       round_even(avg(kwh), 2) as mean_kwh, cast(min(ts) as date) as first_date,
       cast(max(ts) as date) as last_date
from {_CLEAN} group by node
"""

HOURLY_IN_DATE_RANGE_SQL = f"""
select * from {_HOURLY} where cast(ts as date) between date '2020-01-01' and date '2020-12-31'
"""

PEAK_HOURLY_TOTAL_SQL = f"""
select arg_min(ts, struct_pack(a := -total_kwh, b := ts)) as peak_ts, max(total_kwh) as peak_kwh,
       avg(total_kwh) as mean_kwh, count(*) as hourly_rows
from {_HOURLY}
"""

CALENDAR_COMPLETENESS_SQL = f"""
with h as {_HOURLY},
s as (select min(ts) as lo, max(ts) as hi, count(*) as n from h),
g as (select unnest(generate_series(lo, hi, interval 1 day)) as d from s),
e as (select count(*) as expected_days,
             count(*) filter (where d not in (select ts from h)) as missing_days from g)
select expected_days, missing_days, n as rows,
       round_even(100.0 * n / expected_days, 1) as rows_per_day_pct,
       round_even(100.0 * (expected_days - missing_days) / expected_days, 1) as completeness_pct
from e, s
"""

READINGS_PREVIEW_SQL = f"""
select cast(position as integer) as position, seq, ts, kwh from (
  select *, row_number() over (order by ts, seq) as position from {_CLEAN} where node = 'K01V22.0F0001')
where position <= 20
"""

NULL_PROFILE_SQL = """
with t as (select count(*) as n,
  count(*) filter (where seq is null) as seq,
  count(*) filter (where node is null) as node,
  count(*) filter (where ts is null) as ts,
  count(*) filter (where kwh is null or isnan(kwh)) as kwh,
  count(*) filter (where received_at is null) as received_at from meter_readings)
select column_name, missing, round_even(100.0 * missing / n, 1) as missing_pct from (
  unpivot t on seq, node, ts, kwh, received_at into name column_name value missing)
"""

LATE_READINGS_PROFILE_SQL = """
select node, count(*) as rows,
       count(*) filter (where epoch_us(received_at) - epoch_us(ts) > 24 * 3600000000) as late_rows,
       round_even(100.0 * late_rows / rows, 1) as late_pct,
       max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0) as max_delay_hours
from meter_readings where ts is not null group by node
"""
