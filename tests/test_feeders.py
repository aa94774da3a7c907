"""Hourly series and feeder jobs: small cases by hand, and the odd tables against SQL. Small rows are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest

from gridcheck.operators import gaps, hourly_series, topology, values
from gridcheck.plans import readings
from gridcheck.session import use_wall_clock

DAY = datetime(2020, 1, 1)
CLEAN = "seq long, node string, ts timestamp_ntz, kwh double"


def _clean(spark, series):
    """Readings of several meters from (hour, kwh) pairs."""
    rows = [(node, DAY + timedelta(hours=h), v) for node, own in series.items() for h, v in own]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], CLEAN)


def _network(spark, links, roots):
    buses = sorted({x for link in links for x in link} | set(roots))
    vertices = spark.createDataFrame([(x, x in roots) for x in buses], "bus_i string, is_root boolean")
    return vertices, spark.createDataFrame([*links, *[(b, a) for a, b in links]], "src string, dst string")


def test_hourly_series_of_a_daily_and_an_hourly_meter(spark):
    use_wall_clock(spark)
    clean = _clean(spark, {"day": [(0, 48.0), (24, None), (48, 24.0), (72, 24.0)], "hour": [(0, 1.0), (1, 2.0), (2, 3.0), (5, 6.0), (6, None)]})
    found = hourly_series.gap_filled_hourly(clean, values.node_stats(clean), gaps.node_cadence(clean))
    rows = {(r.node, int((r.hour - DAY) / timedelta(hours=1))): tuple(r[2:]) for r in found.collect()}
    assert len(rows) == 96 + 7
    assert {rows["day", h] for h in range(24)} == {(2.0, "measured", 0)}
    assert rows["day", 24][1:] == ("estimated", 24) and rows["day", 47][0] == pytest.approx(2 - 24 / 25)
    assert [rows["hour", h] for h in (3, 4, 5, 6)] == [(4.0, "estimated", 2), (5.0, "estimated", 2), (6.0, "measured", 0), (None, "estimated", 1)]


def test_a_long_chain_is_one_island(spark):
    links = [(f"{k:04d}", f"{k + 1:04d}") for k in range(2000)]
    found = topology.network_islands(*_network(spark, [*links, ("x", "y")], {"1000"}))
    assert {tuple(r) for r in found.select("island", "island_size", "has_root").distinct().collect()} == {("0000", 2001, True), ("x", 2, False)}
