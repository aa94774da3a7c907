"""Laws between jobs, restarts, and the distributed helpers against plain forms."""

import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcheck.functions import day_bucket
from gridcheck.operators import gaps, rollups, values, zeros
from gridcheck.operators.clean import clean_readings
from gridcheck.operators.ordering import seq_bucket, with_position, with_rank
from gridcheck.plans import  readings
from gridcheck.session import read_table, use_wall_clock
from gridcheck.streaming import readings_stream
from tests.oracle import compare


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[: len(key)]))


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_positions_equal_plain_window(spark, sf001):
    use_wall_clock(spark)
    r = read_table(spark, sf001, "meter_readings")
    got = with_position(r, ["node"], ["seq"], seq_bucket("seq", 64)).select("seq", "position")
    want = r.select("seq", (F.row_number().over(Window.partitionBy("node").orderBy("seq")) - 1).alias("position"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    c = clean_readings(r)
    got = with_position(c, ["node"], ["ts", "seq"], day_bucket("ts")).select("seq", "position")
    want = c.select("seq", (F.row_number().over(Window.partitionBy("node").orderBy("ts", "seq")) - 1).alias("position"))
    assert got.exceptAll(want).count() == 0


def test_global_rank_equals_row_number(spark, sf001):
    use_wall_clock(spark)
    r = read_table(spark, sf001, "meter_readings").repartition(7)
    got = with_rank(r, ["kwh", "seq"], "p").select("seq", "p")
    want = r.select("seq", F.row_number().over(Window.orderBy("kwh", "seq")).cast("int").alias("p"))
    assert got.exceptAll(want).count() == 0


def test_missing_count_equals_slot_rows(spark, sf001):
    use_wall_clock(spark)
    c = clean_readings(read_table(spark, sf001, "meter_readings"))
    per = gaps.missing_slots(c).groupBy("node").count()
    j = gaps.grid_summary(c).join(per, "node", "left").where(F.coalesce("count", F.lit(0)) != F.col("missing"))
    assert j.count() == 0


def test_zero_segments_match_zero_runs(spark, sf001):
    use_wall_clock(spark)
    c = clean_readings(read_table(spark, sf001, "meter_readings"))
    segs = zeros.zero_run_segments(c)
    assert segs.where("rows > 6").groupBy("node").count().exceptAll(
        zeros.zero_runs(segs).withColumnRenamed("runs", "count")
    ).count() == 0
    zero_rows = c.where("kwh = 0").count()
    assert segs.agg(F.sum("rows")).first()[0] == zero_rows


def test_result_survives_repartitioning(spark, sf001):
    use_wall_clock(spark)
    r = read_table(spark, sf001, "meter_readings")
    a = values.spike_summary(clean_readings(r))
    b = values.spike_summary(clean_readings(r.repartition(13, "seq")))
    assert rows_of(a, ["node"]) == rows_of(b, ["node"])


def test_sums_agree_across_grains(spark, sf001):
    use_wall_clock(spark)
    c = clean_readings(read_table(spark, sf001, "meter_readings"))
    h = rollups.hourly_totals(c)
    total = c.agg(F.sum("kwh")).first()[0]
    assert abs(h.agg(F.sum("total_kwh")).first()[0] - total) < 1e-6 * abs(total)
    assert abs(rollups.monthly_totals(h).agg(F.sum("total_kwh")).first()[0] - total) < 1e-6 * abs(total)
    assert abs(rollups.annual_totals(h).agg(F.sum("total_kwh")).first()[0] - total) < 1e-6 * abs(total)
    assert rollups.annual_totals(h).agg(F.sum("hourly_rows")).first()[0] == h.count()


def test_interpolation_matches_brute_force(spark, sf001):
    use_wall_clock(spark)
    pts = values.spike_points(clean_readings(read_table(spark, sf001, "meter_readings")))
    got = {r.seq: r.filled_kwh for r in values.spike_interpolation(pts).collect()}
    p = pts.toPandas()
    normal = p[p.kwh.notna() & ~p.is_spike]
    want = {}
    for _, s in p[p.is_spike].iterrows():
        n = normal[normal.node == s.node]
        before = n[n.ts < s.ts].sort_values(["ts", "seq"])
        after = n[n.ts > s.ts].sort_values(["ts", "seq"])
        if before.empty or after.empty:
            want[s.seq] = None
            continue
        a, b = before.iloc[-1], after.iloc[0]
        frac = (s.ts - a.ts) / (b.ts - a.ts)
        want[s.seq] = a.kwh + (b.kwh - a.kwh) * frac
    assert set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) < 1e-9 * max(1.0, abs(v))


def test_report_from_readings_is_stable_on_odd(spark, odd):
    rep = readings.feed_report(spark, odd)
    assert rep.count() == rep.select("node").distinct().count()
    assert rep.where("status = 'ERROR'").where("anomalies is not null or records is not null").count() == 0


def _landing(spark, base, parts=4):
    landing = scratch() + "/landing"
    read_table(spark, base, "meter_readings").repartitionByRange(parts, "seq").write.parquet(landing)
    return landing


def test_streams_equal_batch_results(spark, sf001):
    landing = _landing(spark, sf001)
    root = scratch()
    hourly = readings_stream.stream_hourly_totals(spark, landing, root + "/h")
    assert compare(hourly, sf001, rollups.READINGS_HOURLY_TOTALS_SQL) == []
    rep = readings_stream.stream_node_report(spark, landing, root + "/r")
    batch = readings.feed_report(spark, sf001)
    assert rep.exceptAll(batch).count() == 0 and batch.exceptAll(rep).count() == 0


def test_alerts_withdrawn_when_late_row_splits_run(spark):
    use_wall_clock(spark)
    base = scratch()
    landing = base + "/landing"
    schema = readings_stream.READINGS_SCHEMA
    t0 = datetime(2020, 1, 1)
    zeros_rows = [(i, "M", t0.replace(hour=i), 0.0, t0.replace(hour=i)) for i in range(8)]
    spark.createDataFrame(zeros_rows, schema).write.parquet(landing + "/a")
    root = base + "/alerts"
    first = readings_stream.stream_quality_alerts(spark, landing + "/*", root)
    assert [r.alert_type for r in first.collect()] == ["extended_zero"]
    late = [(100, "M", t0.replace(hour=3, minute=30), 5.0, datetime(2020, 2, 1)), (101, "M", t0.replace(hour=9), -1.0, datetime(2020, 2, 1))]
    spark.createDataFrame(late, schema).write.parquet(landing + "/b")
    after = readings_stream.stream_quality_alerts(spark, landing + "/*", root)
    assert sorted((r.alert_type, r.seq) for r in after.collect()) == [("negative_value", 101)]
