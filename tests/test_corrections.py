"""Cases that once gave wrong results: late arrivals, long rankings, grids that end between points, odd text."""

import json
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridcheck.functions.parsing import strip_cr
from gridcheck.operators import forecasting, gaps, values
from gridcheck.operators.clean import clean_readings
from gridcheck.operators.ordering import with_rank
from gridcheck.session import read_table, shared_dir, use_wall_clock
from gridcheck.sources import  tables

READING = "seq long, node string, ts timestamp_ntz, kwh double, received_at timestamp_ntz"
DAY = datetime(2020, 1, 1)


def _folder(spark):
    return f"{shared_dir(spark)}/{uuid.uuid4().hex}"


def _series(spark, rows, node="A"):
    """Readings from (hours after the first day's start, kwh)."""
    rows = [(k, node, DAY + timedelta(hours=h), v, DAY) for k, (h, v) in enumerate(rows)]
    return clean_readings(spark.createDataFrame(rows, READING))


def test_rank_is_complete_for_many_rows(spark):
    rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("node"), (F.col("id") % 97).alias("missing"))
    path = _folder(spark)
    with_rank(rows.repartition(13), ["missing", "node"]).write.parquet(path)
    got = spark.read.parquet(path)
    first, last, distinct = got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert (first, last, distinct) == (1, 300_000, 300_000)
    ordered = got.orderBy("position").limit(2000).select("missing", "node").collect()
    assert ordered == sorted(ordered)


@pytest.mark.parametrize("hours,slots", [([0, 3.5], 3), ([0, 0.5, 5], 4), ([0], 0), ([0, 1, 2.25], 1)])
def test_slots_reach_the_last_reading(spark, hours, slots):
    use_wall_clock(spark)
    rows = _series(spark, [(h, 1.0) for h in hours])
    assert gaps.grid_summary(rows).first().missing == slots
    assert gaps.missing_slots(rows).count() == slots


def test_a_faulty_reading_outside_the_window_leaves_the_deviation_alone(spark):
    use_wall_clock(spark)
    usual = [(h, 1.0 + 0.01 * (h % 2)) for h in range(48)]
    find = lambda rows: values.rolling_mean_spikes(_series(spark, rows)).where("kwh = 9").first()
    alone, beside = find([*usual, (48, 9.0)]), find([*usual, (48, 9.0), (60, -1e7)])
    assert beside.rolling_std == pytest.approx(alone.rolling_std, rel=1e-9) == pytest.approx(0.0050529, rel=1e-4)


def test_names_and_carriage_returns(spark):
    wide = spark.createDataFrame([(1, 2, 3)], ["_c0", "_cost 2020", "Unnamed: 1"])
    assert tables.drop_unnamed(wide).columns == ["_cost 2020"]
    assert spark.createDataFrame([("a\r\r",)], ["x"]).select(strip_cr("x")).first()[0] == "a\r"


def test_peaks_are_forecast_without_later_readings(spark):
    use_wall_clock(spark)
    past = _series(spark, [(h, 5.0 if h % 24 == 18 else 1.0) for h in range(24 * 28)]).withColumn("area", F.lit(3))
    got = forecasting.peak_hour_forecast(past, "2020-01-29", "2020-02-01").orderBy("date").collect()
    assert [(r.area, r.predicted_hour, r.actual_hour, r.hit) for r in got] == [(3, 18, None, None)] * 3
