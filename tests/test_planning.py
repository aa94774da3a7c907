"""Failure impact, silences, billing and the area report on small rows made up for the tests."""

import random
from datetime import datetime, timedelta

from gridcheck.operators import hourly_series, restatement, silence
from gridcheck.session import use_wall_clock

START = datetime(2020, 1, 1)


def _reached(roots, links):
    found, todo = set(roots), list(roots)
    while todo:
        at = todo.pop()
        for link in links:
            if at in link:
                other = link[0] if link[1] == at else link[1]
                if other not in found:
                    found.add(other)
                    todo.append(other)
    return found


def test_silences_do_not_depend_on_the_order_of_arrival(spark):
    use_wall_clock(spark)
    hours = {"a": [10, 16, 23.5], "b": [0, 1, 30], "c": [24, 29]}
    rows = [(x, START + timedelta(hours=h)) for x, own in hours.items() for h in own] * 2
    limits = silence.silence_limits(spark.createDataFrame([("a", 3600), ("b", None)], "node string, cadence_seconds long"))
    random.Random(2).shuffle(rows)
    spans = None
    for at in range(0, len(rows), 6):
        new = silence.signs_of_life(spark.createDataFrame(rows[at : at + 6], "node string, received_at timestamp_ntz"), limits)
        spans = new if spans is None else silence.merged_spans(spans.unionByName(new)).checkpoint()
    hour = lambda x: x and (x - START) / timedelta(hours=1)
    got = {(r.node, *map(hour, r[1:])) for r in silence.silences(spans).collect()}
    assert got == {("a", 16, 22, 23.5), ("a", 23.5, 29.5, None), ("b", 1, 7, 30)}


def test_corrections_of_an_invoiced_month(spark):
    use_wall_clock(spark)
    at = lambda month, day: datetime(2020, month, day)
    rows = [
        (1, "m", at(1, 3), 5.0, at(1, 3)), (2, "m", at(1, 4), 2.0, at(2, 6)), (3, "m", at(1, 3), 4.0, at(3, 1)),
        (4, "m", at(1, 3), 4.0, at(3, 7)), (5, "m", None, 9.0, at(1, 3)), (6, "m", at(1, 4), None, at(5, 1)),
    ]
    frame = spark.createDataFrame(rows, "seq long, node string, ts timestamp_ntz, kwh double, received_at timestamp_ntz")
    got = [tuple(r[1:]) for r in restatement.billing_corrections(frame).orderBy("run_at").collect()]
    assert got == [
        ("2020-01", at(2, 6), "invoice", 5.0, 5.0), ("2020-01", at(3, 6), "correction", 6.0, 1.0),
        ("2020-01", at(4, 6), "correction", 6.0, 0.0), ("2020-01", at(5, 6), "correction", 4.0, -2.0),
    ]


def test_area_report(spark):
    use_wall_clock(spark)
    rows = [("a", START, 2.0, "measured"), ("a", START + timedelta(hours=1), 3.0, "estimated"), ("b", START, None, "estimated"), ("x", START, 7.0, "measured")]
    hourly = spark.createDataFrame(rows, "node string, hour timestamp_ntz, kwh double, source string")
    areas = spark.createDataFrame([("a", 1), ("b", 1)], "node string, area int")
    stats = spark.createDataFrame([(1, 2020, 0.001), (None, 2020, 5.0)], "area int, year int, net_consumption_gwh double")
    got = {r.area: tuple(r[1:]) for r in hourly_series.area_report(hourly, areas, stats).collect()}
    assert got == {1: (2020, 2, 3, 2, 1, 5.0, 3.0, 0.001, 0.5), None: (2020, 1, 1, 0, 0, 7.0, 0.0, None, None)}
