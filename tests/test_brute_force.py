"""Queries without a SQL statement, checked against plain Python over the
same rows (collected here because the test tables are small)."""

import csv
import io
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridcheck.operators import report as rep_ops
from gridcheck.plans import  readings
from gridcheck.session import read_table
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def report_rows(spark, sf001):
    return [r.asDict(recursive=True) for r in readings.feed_report(spark, sf001).collect()]


def _finding(row, t):
    for f in row["anomalies"] or []:
        if f["type"] == t:
            return f
    return None


def _band(v, red, orange):
    return "red" if red is not None and v > red else ("orange" if v > orange else "green")


def test_report_matches_detector_queries(spark, sf001, report_rows):
    by = {r["node"]: r for r in report_rows}
    missing = {r.node: r.missing for r in readings.missing_timestamps(spark, sf001).collect()}
    spikes = {r.node: r for r in readings.spike_summary(spark, sf001).collect()}
    negatives = {r.node: r for r in readings.negative_values(spark, sf001).collect()}
    zeros = {r.node: r.runs for r in readings.zero_runs(spark, sf001).collect()}
    for node, r in by.items():
        if r["status"] == "ERROR":
            assert node not in missing
            continue
        f = _finding(r, "missing_timestamps")
        assert (f["count"] if f else 0) == missing.get(node, 0)
        f = _finding(r, "spikes")
        assert (f is None) == (node not in spikes)
        if f:
            assert (f["count"], f["max_kwh"], f["timestamps"]) == (spikes[node].spikes, spikes[node].max_kwh, spikes[node].first_times)
        f = _finding(r, "negative_values")
        assert (f is None) == (node not in negatives)
        if f:
            assert f["rows"] == negatives[node].rows
        f = _finding(r, "extended_zero_consumption")
        assert (f["runs"] if f else None) == zeros.get(node)
        assert r["status"] == ("ANOMALY" if r["anomalies"] else "OK")


def test_report_summaries(spark, sf001, report_rows):
    nodes = sorted(r["node"] for r in report_rows)
    card = {r.node: r for r in readings.quality_scorecard(spark, sf001).collect()}
    for r in report_rows:
        m = (_finding(r, "missing_timestamps") or {}).get("count") or 0
        s = (_finding(r, "spikes") or {}).get("count") or 0
        z = (_finding(r, "extended_zero_consumption") or {}).get("runs") or 0
        c = card[r["node"]]
        assert (c.missing, c.spikes, c.zero_runs, c.records) == (m, s, z, r["records"])
        assert (c.missing_band, c.spike_band, c.zero_band) == (_band(m, 100, 20), _band(s, 5, 0), _band(z, None, 0))
    counts = {r.type: r.nodes for r in readings.anomaly_type_counts(spark, sf001).collect()}
    for t in rep_ops.FINDING_TYPES:
        assert counts[t] == sum(1 for r in report_rows if _finding(r, t))
    hist = {r.bin: r.nodes for r in readings.anomaly_histogram(spark, sf001).collect()}
    want = Counter(min(len(r["anomalies"] or []), 3) for r in report_rows)
    assert hist == {b: want.get(b, 0) for b in range(4)}
    st = readings.status_summary(spark, sf001).first()
    status = Counter(r["status"] for r in report_rows)
    assert (st.ok, st.anomaly, st.error) == (status["OK"], status["ANOMALY"], status["ERROR"])
    assert st.findings == sum(len(r["anomalies"] or []) for r in report_rows)
    names = [r.node for r in readings.node_names(spark, sf001).orderBy("position").collect()]
    assert names == nodes
    mbn = [(r.node, r.missing, r.band) for r in readings.missing_by_node(spark, sf001).orderBy("position").collect()]
    want_mbn = sorted(((r["node"], (_finding(r, "missing_timestamps") or {}).get("count") or 0) for r in report_rows), key=lambda x: (x[1], x[0]))
    assert mbn == [(n, m, _band(m, 100, 20)) for n, m in want_mbn]
    days = [(r.node, r.missing_hours, r.missing_days) for r in readings.missing_days_ranking(spark, sf001).orderBy("position").collect()]
    gaps = sorted(((r["node"], _finding(r, "missing_timestamps")["count"]) for r in report_rows if _finding(r, "missing_timestamps")), key=lambda x: (-x[1], x[0]))
    assert days == [(n, h, round(h / 24)) for n, h in gaps]
    top = [(r.rank, r.node, r.max_kwh) for r in readings.top_spike_nodes(spark, sf001).collect()]
    spiky = sorted(((r["node"], _finding(r, "spikes")["max_kwh"]) for r in report_rows if _finding(r, "spikes")), key=lambda x: (-x[1], x[0]))[:3]
    assert sorted(top) == [(i + 1, n, m) for i, (n, m) in enumerate(spiky)]
    series = readings.top_spike_series(spark, sf001)
    assert {r.node for r in series.select("node").distinct().collect()} == {n for n, _ in spiky}


def test_fleet_kpis(spark, sf001, report_rows):
    k = readings.fleet_kpis(spark, sf001).first()
    cols, rows = duckdb_rows(sf001, "select sum(case when isnan(kwh) then 0 else coalesce(kwh, 0) end), min(ts)::date, max(ts)::date from meter_readings where ts is not null")
    total, lo, hi = rows[0]
    n = len(report_rows)
    anomalous = sum(1 for r in report_rows if r["status"] == "ANOMALY")
    assert (k.nodes, k.anomalous, k.first_date, k.last_date) == (n, anomalous, lo, hi)
    assert k.anomalous_pct == round(100 * anomalous / n)
    assert abs(k.total_gwh - round(total / 1e6, 2)) < 1e-9


def test_node_detail_is_the_meters_series(spark, sf001):
    d = readings.node_detail(spark, sf001).orderBy("position").collect()
    _, want = duckdb_rows(sf001, "select seq from meter_readings where ts is not null and node = 'K01V22.0F0001' order by ts, seq")
    assert [r.seq for r in d] == [w[0] for w in want]
    assert [r.position for r in d] == list(range(1, len(d) + 1))


def _parse_body(body):
    lines = re.split(r"\r?\n", body)
    if len(lines) < 2 or not lines[1].strip():
        return None
    header = next(csv.reader(io.StringIO(lines[0])))
    cells = next(csv.reader(io.StringIO(lines[1])))
    if not any(re.fullmatch(r"(.*) (\d{4})", h.strip()) for h in header):
        return None
    out = []
    for i, h in enumerate(header):
        h = h.strip()
        if not h or "unnamed" in h.lower():
            continue
        cell = cells[i].strip() if i < len(cells) else ""
        gwh = float(cell) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", cell) else None
        metric, _, year = h.rpartition(" ")
        out.append((i + 1, h, metric, int(year) if year.isdigit() else None, gwh))
    return out


def _graph(spark, base):
    buses = read_table(spark, base, "buses").collect()
    branches = read_table(spark, base, "branches").collect()
    vertices = {b.bus_i for b in buses if b.bus_i is not None}
    roots = {b.bus_i for b in buses if b.bus_type == 3}
    adj = defaultdict(set)
    for e in branches:
        if e.br_status == 1 and e.f_bus in vertices and e.t_bus in vertices and e.f_bus != e.t_bus:
            adj[e.f_bus].add(e.t_bus)
            adj[e.t_bus].add(e.f_bus)
    return vertices, roots, adj


def test_approximate_answers_within_their_bounds(spark, sf001):
    q = readings.approx_node_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(sf001, "select node, list(kwh order by kwh) from meter_readings where ts is not null and kwh is not null and not isnan(kwh) group by node")
    values = dict(rows)
    for r in q:
        v = values[r.node]
        n = len(v)
        assert r.rows == n
        for p, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = max(1, math.ceil((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert got in v[lo - 1 : hi]
    _, exact = duckdb_rows(sf001, "select ts::date, count(*), count(distinct node) from meter_readings where ts is not null group by 1")
    want = {d: (c, m) for d, c, m in exact}
    got = {r.date: (r.readings, r.meters) for r in readings.approx_daily_active_meters(spark, sf001).collect()}
    assert set(got) == set(want)
    for d, (c, m) in want.items():
        assert got[d][0] == c
        assert got[d][1] == m if m < 20 else abs(got[d][1] - m) <= 0.05 * m
