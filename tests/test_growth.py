"""Work that must not pile up in one task or be done again as the tables grow."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcheck.operators import clean, day_summary, ordering, report, silence, values
from gridcheck.plans import readings
from gridcheck.session import use_wall_clock
from gridcheck.streaming import readings_stream


def _readings(spark, rows):
    """Made-up readings from (seq, node, hours since 2020, kwh), received after an hour."""
    start = dt.datetime(2020, 1, 1)
    rows = [(s, n, start + dt.timedelta(hours=h), k, start + dt.timedelta(hours=h + 1)) for s, n, h, k in rows]
    return spark.createDataFrame(rows, readings_stream.READINGS_SCHEMA)


def _tables(df):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.parquet(f"{base}/meter_readings.parquet")
    return base


def test_more_shuffled_bytes_make_more_tasks(spark):
    use_wall_clock(spark)
    numbers = [F.xxhash64("id", F.lit(i)).alias(f"n{i}") for i in range(4)]
    rows = spark.range(4_000_000).select(*numbers).repartition("n0", "n1", "n2", "n3")
    tasks = rows.select(F.spark_partition_id()).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_report_stream_summarises_only_the_days_of_a_batch(spark, monkeypatch):
    first = [(i, n, i, -1.0 if i % 50 == 3 else float(i % 7 > 0)) for i in range(0, 240, 2) for n in ("a", "b")]
    # The second batch has a late row for the third day of one meter and a new day of the other.
    second = [(9, "a", 51, -2.0), (900, "b", 500, 1.0)]
    summarised = []
    summaries = day_summary.day_summaries

    def counted(rows, *args, **kwargs):
        summarised.append(rows.count())
        return summaries(rows, *args, **kwargs)

    monkeypatch.setattr(day_summary, "day_summaries", counted)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in (first, second):
        _readings(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = readings_stream.stream_node_report(spark, f"{root}/landing", f"{root}/job")
    assert summarised == [240, 12 + 2]
    everything = _readings(spark, first + second)
    want = report.quality_report(everything, clean.clean_readings(everything), values.negatives_by_source_order(everything))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_series_of_one_meter_stays_spread_over_tasks(spark):
    base = _tables(_readings(spark, [(i, "a", i, float(i % 5)) for i in range(2000)]))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        detail = readings.node_detail(spark, base, "a")
        per_task = detail.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in per_task) == 2000
    assert len(per_task) > 1


def test_slots_of_a_busy_meter_are_joined_in_stretches(spark, monkeypatch):
    seen = []
    merged = silence.merged_spans

    def counted(spans, *within):
        if not within:
            seen.append(spans.count())
        return merged(spans, *within)

    monkeypatch.setattr(silence, "merged_spans", counted)
    hours = [h for h in range(20_000) if h != 9_000 and not 12_000 < h < 12_010]
    limits = spark.createDataFrame([("a", 2 * 3_600_000_000)], "node string, limit_us bigint")
    got = silence.signs_of_life(_readings(spark, [(i, "a", h, 1.0) for i, h in enumerate(hours)]), limits)
    # One silence of ten hours; the missing hour is within the limit.
    assert got.count() == 2
    assert seen == [4]  # three stretches of 4,096 slots, one of them with the silence


def test_large_files_are_read_in_small_parts(spark):
    use_wall_clock(spark)
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/numbers"
    numbers = spark.range(5_000_000).select(F.xxhash64("id").alias("n"))
    numbers.coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(path)
    old = spark.conf.get("spark.sql.files.minPartitionNum", None)
    try:
        # As with very large tables, the number of cores doesn't make the parts smaller.
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert spark.read.parquet(path).rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if old is None else spark.conf.set("spark.sql.files.minPartitionNum", old)


def test_hourly_series_shuffles_no_stored_reading_again(spark):
    rows = _readings(spark, [(i, n, 5 * i, float(i)) for i in range(40) for n in ("a", None)]).select("node", "ts", "kwh")
    kept = ordering.with_next_in_day(rows, also=["kwh"]).localCheckpoint()
    got, want = ordering.with_next_across_days(kept, also=["kwh"]), ordering.with_next_distinct_ts(rows, also=["kwh"])
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert got.where("next_ts is null").count() == 1


def test_report_is_put_together_without_sorting_every_table(spark):
    rows = [(i, n, i + 3 * (i > 60), v) for n in ("a", "b") for i, v in enumerate([5.0, -1.0, 4.0, 0.0] * 9 + [0.0] * 9 + [5.0] * 90 + [900.0])]
    feed = _readings(spark, rows + [(999, "c", 1, 2.0)])
    negatives = values.negatives_by_source_order(feed)
    usable = clean.clean_readings(feed)
    got = report.report_from_days(feed.select("node"), usable, day_summary.day_summaries(usable).localCheckpoint(), negatives)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    want = report.quality_report(feed.select("node"), usable, negatives)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.node: len(r.anomalies) for r in got.collect()} == {"a": 4, "b": 4, "c": 0}


def test_live_totals_hold_no_sums_in_memory_between_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in ([(1, "a", 0, 1.0), (2, "b", 0, 2.0), (3, "a", 1, None)], [(4, "c", 0, 4.0), (5, "a", 2, 8.0)]):
        _readings(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = readings_stream.stream_hourly_totals(spark, f"{root}/landing", f"{root}/job")
    assert [(r.ts.hour, r.total_kwh) for r in got.orderBy("ts").collect()] == [(0, 7.0), (1, 0.0), (2, 8.0)]
    assert not os.path.exists(f"{root}/job/checkpoint/state")
