"""Jobs over the head-end feed ``meter_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.operators import clean as clean_ops
from gridcheck.operators import day_summary, duplicates, gaps, hourly_series, report, restatement, rollups, values, zeros
from gridcheck.operators.ordering import DAY, by_meter_day, with_next_across_days, with_next_in_day, with_series_position
from gridcheck.session import read_table, run_dir, stored, use_wall_clock

DETAIL_NODE = "K01V22.0F0001"


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_wall_clock(spark)
    return read_table(spark, base, "meter_readings")


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_ops.clean_readings(_readings(spark, base))


def feed_report(spark: SparkSession, base: str) -> DataFrame:
    """The quality report of every meter in the feed, built once and written.

    The readings are summarised by meter and day once. The summaries are stored
    below the shared folder, and the report is put together from them; no readings
    are cached. Summaries of the report then read the small report.
    """
    readings = _readings(spark, base)
    clean = clean_ops.clean_readings(readings)
    out = run_dir(spark, "feed_report")
    day_summary.day_summaries(clean, rows=readings.count()).write.parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    negatives = values.negatives_by_source_order(readings)
    report.report_from_days(readings.select("node"), clean, days, negatives).write.json(f"{out}/report")
    return spark.read.schema(report.REPORT_SCHEMA).json(f"{out}/report")


def feed_report_plan(spark: SparkSession, base: str) -> DataFrame:
    """The same report as :func:`feed_report`, as a lazy plan that writes nothing."""
    readings = _readings(spark, base)
    return report.quality_report(
        readings.select("node"), clean_ops.clean_readings(readings), values.negatives_by_source_order(readings)
    )


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return rollups.hourly_totals(_clean(spark, base))


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base)


def readings_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Builds the feed report, writes it as JSON lines and returns it."""
    return feed_report(spark, base)


def missing_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return gaps.grid_summary(_clean(spark, base))


def negative_values(spark: SparkSession, base: str) -> DataFrame:
    return values.negatives_by_source_order(_readings(spark, base))


def spike_summary(spark: SparkSession, base: str) -> DataFrame:
    return values.spike_summary(_clean(spark, base))


def spike_points(spark: SparkSession, base: str) -> DataFrame:
    return values.spike_points(_clean(spark, base))


def upper_spikes(spark: SparkSession, base: str) -> DataFrame:
    return values.upper_spikes(_clean(spark, base))


def readings_zscore(spark: SparkSession, base: str) -> DataFrame:
    return values.with_zscore(_clean(spark, base)).select("seq", "node", "ts", "kwh", "zscore")


def zero_runs(spark: SparkSession, base: str) -> DataFrame:
    return zeros.zero_runs(zeros.zero_run_segments(_clean(spark, base)))


def zero_run_segments(spark: SparkSession, base: str) -> DataFrame:
    return zeros.zero_run_segments(_clean(spark, base))


def missing_slots(spark: SparkSession, base: str) -> DataFrame:
    return gaps.missing_slots(_clean(spark, base))


def gap_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    return gaps.gap_trend_monthly(gaps.missing_slots(_clean(spark, base)))


def gap_intervals(spark: SparkSession, base: str) -> DataFrame:
    return gaps.gap_intervals(_clean(spark, base))


def node_cadence(spark: SparkSession, base: str) -> DataFrame:
    return gaps.node_cadence(_clean(spark, base))


def duplicate_readings(spark: SparkSession, base: str) -> DataFrame:
    return duplicates.duplicate_readings(_clean(spark, base))


def rolling_mean_spikes(spark: SparkSession, base: str) -> DataFrame:
    return values.rolling_mean_spikes(_clean(spark, base))


def spike_interpolation(spark: SparkSession, base: str) -> DataFrame:
    return values.spike_interpolation(values.spike_points(_clean(spark, base)), _readings(spark, base).count())


def late_readings_profile(spark: SparkSession, base: str) -> DataFrame:
    return rollups.late_readings_profile(_readings(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return rollups.null_profile(_readings(spark, base).select("seq", "node", "ts", "kwh", "received_at"))


def readings_hourly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Builds the hourly totals, writes them as Parquet and returns them."""
    out = run_dir(spark, "readings_hourly_totals")
    _hourly(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    return rollups.dataset_overview(_clean(spark, base))


def annual_totals(spark: SparkSession, base: str) -> DataFrame:
    return rollups.annual_totals(_hourly(spark, base))


def monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    return rollups.monthly_totals(_hourly(spark, base))


def monthly_readings(spark: SparkSession, base: str) -> DataFrame:
    return rollups.monthly_readings(_hourly(spark, base))


def node_profile(spark: SparkSession, base: str) -> DataFrame:
    return rollups.node_profile(_clean(spark, base))


def hourly_in_date_range(spark: SparkSession, base: str, start: str = "2020-01-01", end: str = "2020-12-31") -> DataFrame:
    return rollups.filter_date_range(_hourly(spark, base), start, end)


def peak_hourly_total(spark: SparkSession, base: str) -> DataFrame:
    return rollups.peak_hourly_total(_hourly(spark, base))


def calendar_completeness(spark: SparkSession, base: str) -> DataFrame:
    return rollups.calendar_completeness(_hourly(spark, base))


def readings_preview(spark: SparkSession, base: str, node: str = DETAIL_NODE, n: int = 20) -> DataFrame:
    return rollups.readings_preview(_clean(spark, base), node, n)


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Builds the scorecard, writes it as Parquet and returns it."""
    out = run_dir(spark, "quality_scorecard")
    report.quality_scorecard(feed_report(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def report_findings(spark: SparkSession, base: str) -> DataFrame:
    return report.report_findings(feed_report(spark, base))


def anomaly_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return report.anomaly_type_counts(feed_report(spark, base))


def anomaly_histogram(spark: SparkSession, base: str) -> DataFrame:
    return report.anomaly_histogram(feed_report(spark, base))


def status_summary(spark: SparkSession, base: str) -> DataFrame:
    return report.status_summary(feed_report(spark, base))


def fleet_kpis(spark: SparkSession, base: str) -> DataFrame:
    return report.fleet_kpis(feed_report(spark, base), _hourly(spark, base))


def top_spike_nodes(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return report.top_spike_nodes(values.spike_summary(_clean(spark, base)), k)


def top_spike_series(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Spike-flagged series of the top spike meters: a semi join on at most k ids."""
    clean = _clean(spark, base)
    top = report.top_spike_nodes(values.spike_summary(clean), k).select("node", "rank")
    points = values.spike_points(clean.join(F.broadcast(top), "node", "left_semi"))
    return points.join(F.broadcast(top), "node").select(
        "rank", "seq", "node", "ts", "kwh", "mean_kwh", "std_kwh", "lower", "upper", "is_spike"
    )


def missing_by_node(spark: SparkSession, base: str) -> DataFrame:
    return report.missing_by_node(_readings(spark, base), gaps.grid_summary(_clean(spark, base)))


def missing_days_ranking(spark: SparkSession, base: str) -> DataFrame:
    return report.missing_days_ranking(gaps.grid_summary(_clean(spark, base)))


def node_names(spark: SparkSession, base: str) -> DataFrame:
    return report.node_names(_readings(spark, base))


def node_detail(spark: SparkSession, base: str, node: str = DETAIL_NODE) -> DataFrame:
    """One meter's status and records beside its spike-flagged series in order.

    The meter's statistics and its report are one row each. They are sent to the
    readings, since a join by meter would bring all of these to one task.
    """
    readings = _readings(spark, base).where(F.col("node") == node)
    clean = clean_ops.clean_readings(readings)
    stats = F.broadcast(values.node_stats(clean))
    rep = report.quality_report(readings.select("node"), clean, values.negatives_by_source_order(readings), stats=stats)
    rep = rep.select("node", "status", "records")
    points = values.spike_points(clean, stats=stats)
    ordered = with_series_position(points, "_pos")
    return ordered.join(F.broadcast(rep), "node").select(
        "node",
        "status",
        "records",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        "seq",
        "ts",
        "kwh",
        "is_spike",
    )


def flagged_readings_export(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its quality flags, written partitioned by month."""
    clean = _clean(spark, base)
    points = values.spike_points(clean).select("seq", "node", "ts", "kwh", "is_spike")
    zero_rows = zeros.zero_rows_with_run(clean)
    long_runs = (
        zero_rows.groupBy("node", "run").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 6)
    )
    in_runs = zero_rows.join(long_runs, ["node", "run"]).select("seq", F.lit(True).alias("_in_run"))
    dup_keys = (
        clean.groupBy("node", "ts").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
        .select("node", "ts", F.lit(True).alias("_dup"))
    )
    flagged = (
        points.join(in_runs, "seq", "left")
        .join(dup_keys, ["node", "ts"], "left")
        .select(
            "seq",
            "node",
            "ts",
            "kwh",
            F.coalesce(F.col("kwh") < 0, F.lit(False)).alias("is_negative"),
            (F.col("is_spike") & F.col("kwh").isNotNull()).alias("is_spike"),
            (F.coalesce(F.col("_in_run"), F.lit(False)) & F.col("kwh").isNotNull()).alias("in_zero_run"),
            (F.coalesce(F.col("_dup"), F.lit(False)) & F.col("kwh").isNotNull()).alias("is_duplicate"),
            F.date_format("ts", "yyyy-MM").alias("year_month"),
        )
    )
    out = run_dir(spark, "flagged_readings_export")
    flagged.write.mode("overwrite").partitionBy("year_month").parquet(out)
    return spark.read.parquet(out).select(
        "seq", "node", "ts", "kwh", "is_negative", "is_spike", "in_zero_run", "is_duplicate", "year_month"
    )


def latest_readings(spark: SparkSession, base: str, by_day: bool = False) -> DataFrame:
    """One reading per meter and time: the latest delivery, ties by the larger seq.

    On request they are dealt to tasks by meter and day.
    """
    rows = _readings(spark, base).where(F.col("ts").isNotNull())
    newest = F.max_by(clean_ops.nan_to_null("kwh"), F.struct("received_at", "seq"))
    if by_day:
        return by_meter_day(rows).groupBy("node", DAY, "ts").agg(newest.alias("kwh"))
    return rows.groupBy("node", "ts").agg(newest.alias("kwh"))


def complete_hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """Every meter's complete hourly series, for jobs that sum it up."""
    # The latest readings have every time of a meter once. Dealt by day, they find the next time without another shuffle.
    latest = stored(with_next_in_day(latest_readings(spark, base, by_day=True)), "latest_readings")
    cadence = stored(gaps.cadence_of_times(latest.select("node", "ts"), with_next_across_days(latest)), "cadence")
    # With a known size, these tables of one row per meter are sent to the readings, which then need no shuffle.
    stats = stored(values.node_stats(_clean(spark, base)), "node_stats")
    return hourly_series.gap_filled_hourly(latest.select("node", "ts", "kwh"), stats, cadence)


def gap_filled_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Writes every meter's complete hourly series by month and returns it."""
    series = complete_hourly_series(spark, base)
    out = run_dir(spark, "gap_filled_hourly")
    # A month's rows go to a few files, however many tasks made them.
    series = series.withColumn("year_month", F.date_format("hour", "yyyy-MM"))
    series.repartition("year_month", F.pmod(F.xxhash64("node"), F.lit(16))).write.partitionBy("year_month").parquet(out)
    return spark.read.parquet(out).select("node", "hour", "kwh", "source", "run_hours")


def voltage_level_consumption(spark: SparkSession, base: str) -> DataFrame:
    return rollups.voltage_level_consumption(_clean(spark, base))


def late_arrival_impact(spark: SparkSession, base: str) -> DataFrame:
    """How much late readings restated each month's hourly totals."""
    return restatement.late_arrival_impact(_readings(spark, base))


def billing_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What every monthly billing run charges per meter, and its corrections of months already invoiced."""
    return restatement.billing_corrections(_readings(spark, base))


def feed_in_meters(spark: SparkSession, base: str) -> DataFrame:
    """Meters with negative energy: solar feed-in or sign errors, with monthly energy both ways."""
    return restatement.feed_in_meters(latest_readings(spark, base))


def approx_node_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from gridcheck.operators import approx

    return approx.node_quantiles(_clean(spark, base))


def approx_daily_active_meters(spark: SparkSession, base: str) -> DataFrame:
    from gridcheck.operators import approx

    return approx.daily_active_meters(_clean(spark, base))


def meter_activity_spans(spark: SparkSession, base: str) -> DataFrame:
    return gaps.activity_spans(_clean(spark, base))


FLAGGED_READINGS_EXPORT_SQL = """
with c as (select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh
           from meter_readings where ts is not null),
s as (select node, avg(kwh) as m, stddev_samp(kwh) as sd from c group by node),
p as (select *, row_number() over (partition by node order by ts, seq) as pos from c),
z as (select seq, node, pos - row_number() over (partition by node order by ts, seq) as run from p where kwh = 0),
l as (select seq from z where (node, run) in (select node, run from z group by node, run having count(*) > 6)),
d as (select seq, count(*) over (partition by node, ts) as copies from c)
select c.seq, c.node, c.ts, c.kwh,
       coalesce(c.kwh < 0, false) as is_negative,
       coalesce(s.sd > 0 and abs(c.kwh - s.m) > 3 * s.sd, false) and c.kwh is not null as is_spike,
       c.seq in (select seq from l) and c.kwh is not null as in_zero_run,
       coalesce(d.copies > 1, false) and c.kwh is not null as is_duplicate,
       strftime(c.ts, '%Y-%m') as year_month
from c join s on s.node = c.node join d on d.seq = c.seq
"""
