"""Physical-plan properties: built-in expressions only, pushdown, and shuffles."""

import re
from datetime import datetime, timedelta

import pytest

from gridcheck.operators import ordering, values
from gridcheck.plans import  readings
from gridcheck.session import use_wall_clock


def plan(df) -> str:
    df.collect()  # run once so the adaptive plan is final
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [readings.missing_timestamps, readings.spike_summary, readings.zero_runs, readings.missing_slots,
            readings.rolling_mean_spikes, readings.spike_interpolation],
)
def test_per_meter_work_never_gathers_into_one_partition(spark, sf001, job):
    assert "SinglePartition" not in plan(job(spark, sf001))


def test_date_range_reaches_the_scan(spark, sf001):
    p = plan(readings.hourly_in_date_range(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts,2020-01-01T00:00\)[^\]]*LessThan\(ts,2021-01-01", p)


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(readings.missing_timestamps(spark, sf001))
    assert "ReadSchema: struct<node:string,ts:timestamp_ntz>" in p


def test_report_detectors_read_one_partitioned_copy(spark, sf001):
    from gridcheck.operators import report
    from gridcheck.operators.clean import clean_readings
    from gridcheck.operators.ordering import by_meter_day
    from gridcheck.operators.values import negatives_by_source_order
    from gridcheck.session import read_table

    r = read_table(spark, sf001, "meter_readings")
    shared = by_meter_day(clean_readings(r)).persist()
    try:
        p = plan(report.quality_report(r.select("node"), shared, negatives_by_source_order(r)))
    finally:
        shared.unpersist()
    # The feed is shuffled by (meter, day) once, inside the kept copy; every
    # detector scans that copy.
    # The initial and final adaptive plans print the same exchange, so compare
    # the partitioning attributes rather than plan ids.
    keys = set(re.findall(r"Exchange hashpartitioning\((node#\d+, _b#\d+)L?, \d+\), REPARTITION_BY_COL", p))
    assert len(keys) == 1
    assert p.count("InMemoryTableScan") >= 4


def test_spikes_among_many_readings_are_interpolated_in_many_tasks(spark, monkeypatch):
    use_wall_clock(spark)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 20)
    rows = [(k, "A", datetime(2020, 1, 1) + timedelta(hours=k), float(k), k % 100 == 50) for k in range(1000)]
    points = spark.createDataFrame(rows, "seq long, node string, ts timestamp_ntz, kwh double, is_spike boolean")
    found = values.spike_interpolation(points, rows=1000)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert {r.seq: r.filled_kwh for r in found.collect()} == {k: float(k) for k in range(50, 1000, 100)}
