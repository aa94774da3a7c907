"""Hand-computed cases for every threshold and rule, on rows built here."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridcheck.functions import day_first_timestamp, decimal_comma_number, file_stem, iso_wall_clock
from gridcheck.operators import gaps, report, rollups, values, zeros
from gridcheck.operators.clean import clean_readings
from gridcheck.session import use_wall_clock

SCHEMA = "seq bigint, node string, ts timestamp_ntz, kwh double"


def readings(spark, rows, node="A"):
    """Rows of (time text or None, kwh) for one meter, seq in list order."""
    use_wall_clock(spark)
    data = [
        (i, node, datetime.fromisoformat(t) if t else None, k) for i, (t, k) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def hours(n, start="2020-01-01T00:00:00", value=1.0, step_h=1):
    base = datetime.fromisoformat(start)
    from datetime import timedelta

    return [((base + timedelta(hours=i * step_h)).isoformat(), value) for i in range(n)]


def one(df, col):
    rows = df.collect()
    return rows[0][col] if rows else None


# ---------------------------------------------------------------- grid gaps

def test_missing_counts_duplicates_once(spark):
    r = readings(spark, [("2020-01-01T00:00", 1.0), ("2020-01-01T01:00", 1.0), ("2020-01-01T01:00", 2.0), ("2020-01-01T04:00", 1.0)])
    g = gaps.grid_summary(clean_readings(r)).first()
    assert (g.expected, g.present, g.missing) == (5, 3, 2)


def test_missing_grid_anchored_at_first_reading(spark):
    r = readings(spark, [("2020-01-01T00:30", 1.0), ("2020-01-01T01:00", 1.0), ("2020-01-01T02:30", 1.0)])
    g = gaps.grid_summary(clean_readings(r)).first()
    assert (g.expected, g.missing) == (3, 1)
    slots = [x.slot for x in gaps.missing_slots(clean_readings(r)).collect()]
    assert slots == [datetime(2020, 1, 1, 1, 30)]


@pytest.mark.parametrize("start", ["2019-03-31T00:00:00", "2019-10-27T00:00:00"])
def test_no_daylight_saving_shift(spark, start):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    r = readings(spark, hours(6, start))
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    g = gaps.grid_summary(clean_readings(r)).first()
    assert (g.expected, g.missing) == (6, 0)
    assert gaps.missing_slots(clean_readings(r)).count() == 0


def test_null_kwh_counts_as_present(spark):
    r = readings(spark, [("2020-01-01T00:00", 1.0), ("2020-01-01T01:00", None), ("2020-01-01T02:00", float("nan"))])
    assert gaps.grid_summary(clean_readings(r)).first().missing == 0


def test_daily_series_on_hourly_grid(spark):
    r = readings(spark, hours(3, "2020-01-01T00:00:00", step_h=24))
    assert gaps.grid_summary(clean_readings(r)).first().missing == 46


# ---------------------------------------------------------------- negatives

def test_negative_positions_count_bad_timestamps(spark):
    r = readings(spark, [(None, 5.0), ("2020-01-01T00:00", 1.0), ("2020-01-01T01:00", -1.0), ("2020-01-01T02:00", -0.0)])
    positioned = values.source_positions(r)
    clean = positioned.where(F.col("ts").isNotNull())
    n = values.negative_values(clean).first()
    assert (n.negatives, n.rows) == (1, [2])


# ---------------------------------------------------------------- spikes

def test_ten_ones_and_a_hundred_is_a_spike(spark):
    r = readings(spark, hours(10) + [("2020-01-02T00:00", 100.0)])
    s = values.spike_summary(clean_readings(r)).first()
    assert s.spikes == 1 and s.max_kwh == 100.0 and s.first_times == ["2020-01-02 00:00"]


def test_nine_ones_and_a_hundred_is_not(spark):
    r = readings(spark, hours(9) + [("2020-01-02T00:00", 100.0)])
    assert values.spike_summary(clean_readings(r)).count() == 0


def test_low_outlier_is_two_sided_spike_but_not_upper(spark):
    r = readings(spark, hours(10, value=100.0) + [("2020-01-02T00:00", 1.0)])
    s = values.spike_summary(clean_readings(r)).first()
    assert s.spikes == 1 and s.max_kwh == 1.0
    assert values.upper_spikes(clean_readings(r)).count() == 0


@pytest.mark.parametrize("rows", [hours(5, value=3.0), hours(1), [("2020-01-01T00:00", None), ("2020-01-01T01:00", None)]])
def test_constant_single_or_null_series_has_no_spike(spark, rows):
    c = clean_readings(readings(spark, rows))
    assert values.spike_summary(c).count() == 0
    assert values.spike_points(c).where("is_spike").count() == 0
    assert values.with_zscore(c).where(F.col("zscore").isNotNull()).count() == 0


def test_first_five_spike_times_in_source_order(spark):
    # Spikes delivered out of time order: source order decides.
    rows = hours(200) + [(f"2020-02-0{d}T00:00", 500.0) for d in (7, 6, 5, 4, 3, 2, 1)]
    s = values.spike_summary(clean_readings(readings(spark, rows))).first()
    assert s.spikes == 7
    assert s.first_times == [f"2020-02-0{d} 00:00" for d in (7, 6, 5, 4, 3)]


def test_upper_spikes_first_ten_in_series_order(spark):
    rows = hours(400) + [(f"2020-03-{d:02d}T00:00", 900.0) for d in range(20, 8, -1)]
    u = values.upper_spikes(clean_readings(readings(spark, rows))).orderBy("rank").collect()
    assert [x["rank"] for x in u] == list(range(1, 11))
    assert u[0].ts == datetime(2020, 3, 9) and u[0].node_spikes == 12 and u[0].node_max == 900.0


# ---------------------------------------------------------------- zero runs

@pytest.mark.parametrize(
    "kwh,runs",
    [
        ([0.0] * 6, 0),
        ([0.0] * 7, 1),
        ([0.0] * 4 + [None] + [0.0] * 4, 0),
        ([1.0] + [0.0] * 7 + [2.0] + [0.0] * 8, 2),
        ([0.0] * 3 + [-0.0] * 4, 1),
    ],
)
def test_zero_runs(spark, kwh, runs):
    rows = [(t, k) for (t, _), k in zip(hours(len(kwh)), kwh)]
    segs = zeros.zero_run_segments(clean_readings(readings(spark, rows)))
    got = zeros.zero_runs(segs).collect()
    assert (got[0].runs if got else 0) == runs


def test_zero_run_ignores_time_gaps_and_counts_repeats(spark):
    rows = hours(6, value=0.0, step_h=24) + [(hours(1, "2020-01-06T00:00:00")[0][0], 0.0)]
    segs = zeros.zero_run_segments(clean_readings(readings(spark, rows))).first()
    assert segs.rows == 7 and segs.run_start == datetime(2020, 1, 1) and segs.run_end == datetime(2020, 1, 6)


def test_zero_run_split_across_many_days(spark):
    # A run of 60 zero hours crosses day buckets and must stay one run.
    rows = hours(5) + hours(60, "2020-01-01T05:00:00", value=0.0) + hours(3, "2020-01-03T17:00:00")
    seg = zeros.zero_run_segments(clean_readings(readings(spark, rows))).collect()
    assert len(seg) == 1 and seg[0].rows == 60 and seg[0].first_seq == 5


# ---------------------------------------------------------------- report

def _report(spark, rows):
    r = readings(spark, rows)
    positioned = values.source_positions(r)
    clean = positioned.where(F.col("ts").isNotNull()).select("seq", "node", "ts", "kwh", "position")
    return report.quality_report(r.select("node"), clean)


def test_report_orders_findings_and_bins_four_as_three(spark):
    rows = hours(12, value=1.0) + [("2020-01-01T20:00", -1.0)] + hours(8, "2020-01-02T00:00:00", value=0.0)
    rows += [("2020-01-03T00:00", 900.0)]
    rep = _report(spark, rows)
    types = [f.type for f in rep.first().anomalies]
    assert types == report.FINDING_TYPES
    assert rep.first().status == "ANOMALY"
    hist = {r.bin: r.nodes for r in report.anomaly_histogram(rep).collect()}
    assert hist == {0: 0, 1: 0, 2: 0, 3: 1}


def test_node_without_valid_time_is_error(spark):
    rep = _report(spark, [(None, 1.0), (None, 2.0)]).first()
    assert (rep.status, rep.error, rep.records, rep.anomalies) == ("ERROR", "no_valid_timestamp", None, None)


def test_clean_node_is_ok_with_empty_findings(spark):
    rep = _report(spark, hours(24)).first()
    assert rep.status == "OK" and rep.anomalies == [] and rep.records == 24


@pytest.mark.parametrize("missing,band", [(20, "green"), (21, "orange"), (100, "orange"), (101, "red")])
def test_missing_bands(spark, missing, band):
    rows = [("2020-01-01T00:00", 1.0), ((datetime(2020, 1, 1) + __import__("datetime").timedelta(hours=missing + 1)).isoformat(), 1.0)]
    card = report.quality_scorecard(_report(spark, rows)).first()
    assert card.missing == missing and card.missing_band == band


@pytest.mark.parametrize("hours_missing,days", [(12, 0), (36, 2), (60, 2)])
def test_missing_days_half_to_even(spark, hours_missing, days):
    rows = [("2020-01-01T00:00", 1.0), ((datetime(2020, 1, 1) + __import__("datetime").timedelta(hours=hours_missing + 1)).isoformat(), 1.0)]
    grid = gaps.grid_summary(clean_readings(readings(spark, rows)))
    assert report.missing_days_ranking(grid).first().missing_days == days


def test_type_counts_keep_all_types(spark):
    counts = {r.type: r.nodes for r in report.anomaly_type_counts(_report(spark, hours(24))).collect()}
    assert counts == {t: 0 for t in report.FINDING_TYPES}


def test_status_shares_exclude_error(spark):
    use_wall_clock(spark)
    a = readings(spark, hours(24), "A")
    b = readings(spark, [(None, 1.0)], "B")
    c = readings(spark, [("2020-01-01T00:00", 1.0), ("2020-01-01T05:00", 1.0)], "C")
    r = a.unionByName(b).unionByName(c)
    clean = values.source_positions(r).where(F.col("ts").isNotNull())
    rep = report.quality_report(r.select("node"), clean)
    s = report.status_summary(rep).first()
    assert (s.ok, s.anomaly, s.error, s.ok_pct, s.anomaly_pct) == (1, 1, 1, 50.0, 50.0)
    hourly = rollups.hourly_totals(clean_readings(r))
    k = report.fleet_kpis(rep, hourly).first()
    assert k.nodes == 3 and k.anomalous_pct == 33.0 and k.with_gaps == 1


def test_rankings_use_code_point_order(spark):
    use_wall_clock(spark)
    parts = [readings(spark, hours(3), n) for n in ["T7", "T10", "t1", "T1"]]
    r = parts[0]
    for p in parts[1:]:
        r = r.unionByName(p)
    clean = values.source_positions(r).where(F.col("ts").isNotNull())
    rep = report.quality_report(r.select("node"), clean)
    names = [x.node for x in report.node_names(rep).orderBy("position").collect()]
    assert names == ["T1", "T10", "T7", "t1"]


# ---------------------------------------------------------------- roll-ups

def test_hourly_total_of_null_only_time_is_zero(spark):
    r = readings(spark, [("2020-01-01T00:00", None), ("2020-01-01T00:00", float("nan"))])
    assert one(rollups.hourly_totals(clean_readings(r)), "total_kwh") == 0.0


def test_empty_month_is_zero(spark):
    r = readings(spark, [("2020-01-15T00:00", 5.0), ("2020-03-15T00:00", 7.0)])
    m = {x.month: x.total_kwh for x in rollups.monthly_totals(rollups.hourly_totals(clean_readings(r))).collect()}
    assert m == {"2020-01": 5.0, "2020-02": 0.0, "2020-03": 7.0}


def test_date_range_keeps_end_date_evening(spark):
    r = readings(spark, [("2020-12-31T23:00", 1.0), ("2021-01-01T00:00", 1.0), ("2019-12-31T23:00", 1.0)])
    h = rollups.filter_date_range(rollups.hourly_totals(clean_readings(r)), "2020-01-01", "2020-12-31")
    assert [x.ts for x in h.collect()] == [datetime(2020, 12, 31, 23)]


def test_calendar_completeness_ratios(spark):
    r = readings(spark, [("2020-01-01T00:00", 1.0), ("2020-01-01T05:00", 1.0), ("2020-01-03T00:00", 1.0)])
    c = rollups.calendar_completeness(rollups.hourly_totals(clean_readings(r))).first()
    assert (c.expected_days, c.missing_days, c.rows) == (3, 1, 3)
    assert (c.rows_per_day_pct, c.completeness_pct) == (100.0, 66.7)


# ---------------------------------------------------------------- statistics


# ---------------------------------------------------------------- parsing

@pytest.mark.parametrize(
    "text,expected",
    [
        ("01.03.2019 23:00", datetime(2019, 3, 1, 23)),
        ("1.3.2019 7:05", datetime(2019, 3, 1, 7, 5)),
        ("01.03.2019 23:00:59", datetime(2019, 3, 1, 23, 0, 59)),
        ("02.03.2019", datetime(2019, 3, 2)),
        ("29.02.2019 00:00", None),
        ("01.03.2019 24:00", None),
        ("2019-03-01T10:00", None),
        ("??.??.????", None),
        ("31.04.2020", None),
    ],
)
def test_day_first_timestamps(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert one(df.select(day_first_timestamp("s").alias("t")), "t") == expected


@pytest.mark.parametrize("text,expected", [("1,250", 1.25), ("-0,5", -0.5), ("n/a", None), ("", None), ("ERR", None), ("1,2,3", None)])
def test_decimal_comma(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert one(df.select(decimal_comma_number("s").alias("v")), "v") == expected


@pytest.mark.parametrize(
    "name,stem",
    [("K03V0.4M0012345.txt", "K03V0.4M0012345"), ("a b (2).txt", "a b (2)"), ("x.txt.bak", None), ("y.csv", None), ("Z.TXT", None)],
)
def test_file_stem(spark, name, stem):
    df = spark.createDataFrame([(name,)], "s string")
    assert one(df.select(file_stem("s").alias("v")), "v") == stem


@pytest.mark.parametrize(
    "text,expected",
    [("2020-05-01T12:00:00+01:00", datetime(2020, 5, 1, 12)), ("2020-05-01T12:00:00Z", datetime(2020, 5, 1, 12))],
)
def test_iso_wall_clock_drops_zone(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert one(df.select(iso_wall_clock("s").alias("v")), "v") == expected


def test_profile_dates(spark):
    r = readings(spark, [("2020-01-01T23:00", 1.234), ("2020-01-05T01:00", 2.345)])
    p = rollups.node_profile(clean_readings(r)).first()
    assert (p.first_date, p.last_date, p.records) == (date(2020, 1, 1), date(2020, 1, 5), 2)


def test_rolling_window_of_constants_has_zero_deviation(spark):
    # 0.1 does not sum exactly in binary, so only an exact check keeps std at 0.
    rows = hours(30, value=0.1) + [("2020-01-02T06:00", 7.0)]
    assert values.rolling_mean_spikes(clean_readings(readings(spark, rows))).count() == 0


def test_rolling_window_excludes_same_time_and_needs_24_rows(spark):
    base = hours(23, value=1.0) + [("2020-01-01T10:30", 2.0)]
    rows = base + [("2020-01-02T00:00", 50.0), ("2020-01-02T00:00", 1.0)]
    assert values.rolling_mean_spikes(clean_readings(readings(spark, rows))).count() == 1
    assert values.rolling_mean_spikes(clean_readings(readings(spark, hours(23) + [("2020-01-02T00:00", 50.0)]))).count() == 0


def test_rolling_window_reaches_into_previous_bucket(spark):
    # 168-hour buckets start on Thursdays from 1970-01-01; these weeks straddle one.
    import statistics as st
    from datetime import timedelta

    rows = hours(100, "2020-01-06T00:00:00", value=1.0) + hours(100, "2020-01-10T04:00:00", value=1.5)
    rows += [("2020-01-14T08:00", 40.0), ("2020-01-14T08:00", 1.2), ("2020-01-15T01:30", 0.7)]
    got = {r.seq: (r.rolling_mean, r.rolling_std) for r in values.rolling_mean_spikes(clean_readings(readings(spark, rows))).collect()}
    want = {}
    times = [datetime.fromisoformat(t) for t, _ in rows]
    for i, (t, k) in enumerate(zip(times, [k for _, k in rows])):
        w = [k2 for t2, k2 in zip(times, [k for _, k in rows]) if t - timedelta(hours=168) <= t2 < t]
        if len(w) >= 24 and len(set(w)) > 1:
            m, sd = st.mean(w), st.stdev(w)
            if abs(k - m) > 3 * sd:
                want[i] = (m, sd)
    assert set(got) == set(want) and 200 in got
    for i, (m, sd) in want.items():
        assert abs(got[i][0] - m) < 1e-9 and abs(got[i][1] - sd) < 1e-9
