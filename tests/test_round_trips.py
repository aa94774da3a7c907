"""Sources and sinks round-trip through fresh folders."""

import os
import tempfile
from datetime import datetime

from gridcheck.operators.clean import clean_readings
from gridcheck.operators.rollups import hourly_totals
from gridcheck.plans import readings
from gridcheck.session import read_table as read_landed
from gridcheck.session import use_wall_clock
from gridcheck.sources import tables


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_hourly_table_round_trips_as_csv_and_parquet(spark, sf001):
    use_wall_clock(spark)
    h = hourly_totals(clean_readings(read_landed(spark, sf001, "meter_readings")))
    schema = "ts timestamp_ntz, total_kwh double, year_month string"
    for fmt in ("csv", "parquet"):
        out = os.path.join(fresh(), "hourly")
        tables.write_table(h, out, fmt, partition_by=["year_month"] if fmt == "parquet" else ())
        back = tables.read_table(spark, out, schema, fmt)
        assert back.select(h.columns).exceptAll(h).count() == 0 and h.exceptAll(back.select(h.columns)).count() == 0


def test_report_round_trips_as_json_lines_and_array(spark, sf001):
    rep = readings.feed_report(spark, sf001)
    out = os.path.join(fresh(), "report")
    tables.write_report(rep, out)
    back = tables.read_report(spark, out)
    assert back.exceptAll(rep).count() == 0 and rep.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"max_kwh"' in text and '"rows":null' not in text
    # The same rows as one JSON array file.
    arr = os.path.join(fresh(), "report.json")
    with open(arr, "w") as fh:
        fh.write("[" + ",".join(line for line in text.splitlines() if line) + "]")
    assert tables.read_report(spark, arr, array_file=True).exceptAll(rep).count() == 0


def test_wide_statistics_file(spark):
    # Made-up statistics file with a blank first header and a repeated label.
    path = os.path.join(fresh(), "stats.csv")
    with open(path, "w") as fh:
        fh.write(',"Net consumption 2020","Net consumption 2020","Hydro production 2021",Unnamed: 4\n')
        fh.write('"Norway",1,3,..,9\n')
    wide = tables.wide_stats_by_year(spark, path)
    rows = {r.year: r for r in wide.collect()}
    assert rows[2020].net_consumption_gwh == 2.0 and rows[2021].hydro_production_gwh is None
    wide_df = spark.createDataFrame([("x", "1", "..", "4")], "`_c0` string, `Net consumption 2020` string, `Hydro production 2021` string, `Unnamed: 3` string")
    long = tables.split_metric_year(tables.melt_stats(wide_df))
    got = {(r.metric, r.year, r.gwh) for r in long.collect()}
    assert got == {("Net consumption", 2020, 1.0), ("Hydro production", 2021, None)}


def test_parquet_export_is_partitioned_by_month(spark, sf001):
    out = readings.flagged_readings_export(spark, sf001)
    files = out.inputFiles()
    assert files and all("year_month=" in f for f in files)
    assert out.count() == clean_readings(read_landed(spark, sf001, "meter_readings")).count()
    assert out.where("kwh is null and (is_spike or is_negative or in_zero_run or is_duplicate)").count() == 0


def test_timestamps_keep_wall_clock_in_csv(spark):
    use_wall_clock(spark)
    df = spark.createDataFrame([(datetime(2019, 3, 31, 2, 30),)], "ts timestamp_ntz")
    out = os.path.join(fresh(), "t")
    tables.write_table(df, out, "csv")
    assert tables.read_table(spark, out, "ts timestamp_ntz", "csv").first().ts == datetime(2019, 3, 31, 2, 30)
