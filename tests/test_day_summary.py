"""The report from day summaries against the one computed from all readings. Small rows are made up for the tests."""

import random
from datetime import datetime, timedelta

from gridcheck.operators import day_summary, ordering, report, values
from gridcheck.operators.clean import clean_readings
from gridcheck.plans import readings
from gridcheck.session import read_table, use_wall_clock

READING = "seq long, node string, ts timestamp_ntz, kwh double, received_at timestamp_ntz"
DAY = datetime(2020, 1, 1)


def _same(left, right):
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_report_of_random_series(spark):
    """Many short meters with zeros over midnight, whole days of zeros, repeats, nulls, odd phases and spikes."""
    use_wall_clock(spark)
    pick, rows = random.Random(4), []
    for meter in range(150):
        at, quiet = DAY + timedelta(minutes=pick.choice([0, 0, 30, 7])), 0
        for _ in range(pick.randint(1, 150)):
            at += timedelta(minutes=pick.choice([60, 60, 60, 60, 0, 120, 30, 600]))
            quiet = pick.randint(3, 40) if pick.random() < 0.05 else quiet - 1
            value = 0.0 if quiet > 0 else pick.choice([1.0, 1.5, 2.0, -1.0, None, float("nan"), 90.0 if pick.random() < 0.2 else 1.0])
            rows.append((len(rows), f"m{meter}", at if pick.random() > 0.02 else None, value, at))
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, READING)
    clean, negatives = clean_readings(frame), values.negatives_by_source_order(frame)
    days = day_summary.day_summaries(clean)
    found = report.report_from_days(frame, clean, days, negatives)
    _same(found, report.quality_report(frame, clean, negatives))


def test_feed_report_of_the_odd_tables(spark, odd):
    _same(readings.feed_report(spark, odd), readings.feed_report_plan(spark, odd))


def test_many_readings_are_summarised_in_many_tasks(spark, monkeypatch):
    use_wall_clock(spark)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 20)
    rows = [(k, "A", datetime(2020, 1, 1) + timedelta(hours=k), float(k % 7)) for k in range(1000)]
    clean = spark.createDataFrame(rows, "seq long, node string, ts timestamp_ntz, kwh double")
    assert ordering.by_meter_day(clean, 1000).rdd.getNumPartitions() == 50
    days = day_summary.day_summaries(clean, rows=1000)
    assert days.exceptAll(day_summary.day_summaries(clean)).isEmpty() and days.count() == 42
