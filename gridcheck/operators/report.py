"""The per-meter quality report and the summaries built on it.

A report row holds the meter, its record count, a status (OK, ANOMALY or
ERROR) and the findings in the fixed order missing timestamps, negative values,
spikes, extended zero consumption. Spark has no union type, so every finding
is one struct whose fields a finding type does not carry are null; JSON output
omits those nulls, which gives each type its own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcheck.functions import HOUR_US
from gridcheck.operators import day_summary
from gridcheck.operators.gaps import grid_summary
from gridcheck.operators.ordering import by_meter_day, with_rank
from gridcheck.operators.values import negative_values, node_stats, spike_summary
from gridcheck.operators.zeros import zero_run_segments, zero_runs
from gridcheck.session import stored

FINDING_TYPES = ["missing_timestamps", "negative_values", "spikes", "extended_zero_consumption"]

FINDING_TYPE = (
    "struct<type:string,count:bigint,rows:array<bigint>,max_kwh:double,"
    "timestamps:array<string>,runs:bigint>"
)
REPORT_SCHEMA = (
    f"node string, records bigint, status string, anomalies array<{FINDING_TYPE}>, error string"
)


def _finding(type_: str, count=None, rows=None, max_kwh=None, timestamps=None, runs=None) -> Column:
    def v(c, t):
        return (c if c is not None else F.lit(None)).cast(t)

    return F.struct(
        F.lit(type_).alias("type"),
        v(count, "bigint").alias("count"),
        v(rows, "array<bigint>").alias("rows"),
        v(max_kwh, "double").alias("max_kwh"),
        v(timestamps, "array<string>").alias("timestamps"),
        v(runs, "bigint").alias("runs"),
    )


def quality_report(
    nodes: DataFrame,
    clean: DataFrame,
    negatives: DataFrame | None = None,
    step_us: int = HOUR_US,
    stats: DataFrame | None = None,
) -> DataFrame:
    """One report row per meter of ``nodes``.

    ``clean`` holds the meters' usable readings. ``negatives`` is the
    negative-value finding per meter (``node, negatives, rows``); when it is not
    given, ``clean`` must carry ``position``, the source row position of each
    reading. A meter without any usable reading is ``ERROR`` with the code
    ``no_valid_timestamp``. ``stats`` may give the meters' statistics, see
    :func:`~gridcheck.operators.values.node_stats`.

    The readings are hash-partitioned once by ``(meter, day)`` (unless ``clean``
    already is, see :func:`by_meter_day`); the grid count, the statistics and
    the zero-run windows all work on that partitioning, and each detector ends
    in a small one-row-per-meter table. Only those tables are joined.
    """
    if negatives is None:
        negatives = negative_values(clean)
    d = by_meter_day(clean)
    records = node_stats(d).select("node", "records")
    missing = grid_summary(d, step_us).where(F.col("missing") > 0).select("node", "missing")
    return _assembled(nodes, records, missing, negatives, spike_summary(d, stats=stats), zero_runs(zero_run_segments(d)))


def report_from_days(nodes: DataFrame, clean: DataFrame, days: DataFrame, negatives: DataFrame) -> DataFrame:
    """The same report from the day summaries of ``clean``, which should be stored.

    The readings are read again only for days that can hold a spike. Each detector's
    table is stored before they are put together, since a task that computes all of them
    needs memory for the sorts and groups of all of them.
    """
    stats = stored(day_summary.merged_stats(days), "meter_stats")
    candidates = stored(day_summary.spike_candidates(clean, days, stats).select("seq", "node", "ts", "kwh"), "spike_candidates")
    spikes = spike_summary(candidates, stats=stats.select("node", "mean_kwh", "std_kwh"))
    found = {
        "missing": day_summary.merged_missing(days),
        "negatives": negatives,
        "spikes": spikes,
        "zeros": day_summary.merged_zero_runs(days),
    }
    found = {name: stored(table, f"report_{name}") for name, table in found.items()}
    return _assembled(nodes, stats.select("node", "records"), **found)


def _assembled(
    nodes: DataFrame, records: DataFrame, missing: DataFrame, negatives: DataFrame, spikes: DataFrame, zeros: DataFrame
) -> DataFrame:
    """Report rows from one small table per detector, each with a row per meter at most.

    One grouping brings a meter's rows together, where joins would sort every table.
    """
    j = nodes.select("node", F.lit(True).alias("_asked")).distinct()
    for table in (records, missing, negatives, spikes, zeros):
        j = j.unionByName(table.where("node is not null"), allowMissingColumns=True)
    j = j.groupBy("node").agg(*[F.first(x, ignorenulls=True).alias(x) for x in j.columns if x != "node"]).where("_asked")
    found = F.array_compact(
        F.array(
            F.when(F.col("missing").isNotNull(), _finding("missing_timestamps", count=F.col("missing"))),
            F.when(
                F.col("negatives").isNotNull(),
                _finding("negative_values", count=F.col("negatives"), rows=F.col("rows")),
            ),
            F.when(
                F.col("spikes").isNotNull(),
                _finding(
                    "spikes", count=F.col("spikes"), max_kwh=F.col("max_kwh"), timestamps=F.col("first_times")
                ),
            ),
            F.when(F.col("runs").isNotNull(), _finding("extended_zero_consumption", runs=F.col("runs"))),
        )
    )
    error = F.col("records").isNull()
    return j.select(
        "node",
        F.col("records").cast("bigint").alias("records"),
        F.when(error, "ERROR").when(F.size(found) > 0, "ANOMALY").otherwise("OK").alias("status"),
        F.when(~error, found).alias("anomalies"),
        F.when(error, F.lit("no_valid_timestamp")).alias("error"),
    )


def finding(anomalies: Column | str, type_: str) -> Column:
    """The finding of ``type_`` in a report's list, or null."""
    col = F.col(anomalies) if isinstance(anomalies, str) else anomalies
    return F.get(F.filter(col, lambda f: f["type"] == type_), 0)


def has_finding(type_: str) -> Column:
    return F.coalesce(F.exists("anomalies", lambda f: f["type"] == type_), F.lit(False))


def report_findings(report: DataFrame) -> DataFrame:
    """One row per finding, with its 1-based place in the meter's list."""
    return report.select("node", F.posexplode("anomalies").alias("_p", "_f")).select(
        "node",
        (F.col("_p") + 1).cast("int").alias("position"),
        "_f.type",
        "_f.count",
        "_f.rows",
        "_f.max_kwh",
        "_f.timestamps",
        "_f.runs",
    )


def _band(value: Column, red: int | None, orange: int) -> Column:
    b = F.when(value > orange, "orange").otherwise("green")
    return F.when(value > red, "red").otherwise(b) if red is not None else b


def quality_scorecard(report: DataFrame) -> DataFrame:
    """Records, missing points, spikes and zero runs per meter with colour bands.

    Missing: red above 100, orange above 20. Spikes: red above 5, orange above 0.
    Zero runs: orange above 0. Anything else is green.
    """
    missing = F.coalesce(finding("anomalies", "missing_timestamps")["count"], F.lit(0)).cast("bigint")
    spikes = F.coalesce(finding("anomalies", "spikes")["count"], F.lit(0)).cast("bigint")
    zero = F.coalesce(finding("anomalies", "extended_zero_consumption")["runs"], F.lit(0)).cast("bigint")
    card = report.select("node", "records", missing.alias("missing"), spikes.alias("spikes"), zero.alias("zero_runs"))
    return card.select(
        "*",
        _band(F.col("missing"), 100, 20).alias("missing_band"),
        _band(F.col("spikes"), 5, 0).alias("spike_band"),
        _band(F.col("zero_runs"), None, 0).alias("zero_band"),
    )


def anomaly_type_counts(report: DataFrame) -> DataFrame:
    """Meters affected by each finding type; all four types, even at 0."""
    counts = report.agg(*[F.count_if(has_finding(t)).alias(t) for t in FINDING_TYPES])
    return counts.unpivot([], FINDING_TYPES, "type", "nodes").select(
        "type", F.col("nodes").cast("bigint").alias("nodes")
    )


def anomaly_histogram(report: DataFrame) -> DataFrame:
    """Meters by number of finding types; bins 0, 1, 2 and 3 (three or four)."""
    n = F.least(F.coalesce(F.size("anomalies"), F.lit(0)), F.lit(3))
    n = F.when(F.col("anomalies").isNull(), F.lit(0)).otherwise(n)
    counts = report.agg(*[F.count_if(n == b).alias(str(b)) for b in range(4)])
    return counts.unpivot([], [str(b) for b in range(4)], "bin", "nodes").select(
        F.col("bin").cast("int").alias("bin"), F.col("nodes").cast("bigint").alias("nodes")
    )


def status_summary(report: DataFrame) -> DataFrame:
    """OK, ANOMALY and ERROR counts, shares without ERROR, and all findings."""
    s = report.agg(
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") == "ANOMALY").alias("anomaly"),
        F.count_if(F.col("status") == "ERROR").alias("error"),
        F.coalesce(F.sum(F.coalesce(F.size("anomalies"), F.lit(0))), F.lit(0)).alias("findings"),
    )
    known = F.col("ok") + F.col("anomaly")
    return s.select(
        F.col("ok").cast("bigint").alias("ok"),
        F.col("anomaly").cast("bigint").alias("anomaly"),
        F.col("error").cast("bigint").alias("error"),
        F.bround(F.try_divide(100 * F.col("ok"), known).cast("double"), 0).alias("ok_pct"),
        F.bround(F.try_divide(100 * F.col("anomaly"), known).cast("double"), 0).alias("anomaly_pct"),
        F.col("findings").cast("bigint").alias("findings"),
    )


def fleet_kpis(report: DataFrame, hourly: DataFrame) -> DataFrame:
    """Headline figures; the anomalous share counts ERROR meters in its base."""
    r = report.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("status") == "OK").alias("clean"),
        F.count_if(F.col("status") == "ANOMALY").alias("anomalous"),
        F.count_if(has_finding("spikes")).alias("with_spikes"),
        F.count_if(has_finding("missing_timestamps")).alias("with_gaps"),
    )
    h = hourly.agg(
        F.bround(F.coalesce(F.sum("total_kwh"), F.lit(0.0)) / 1_000_000, 2).alias("total_gwh"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
    )
    return r.crossJoin(h).select(
        F.col("nodes").cast("bigint").alias("nodes"),
        F.col("clean").cast("bigint").alias("clean"),
        F.col("anomalous").cast("bigint").alias("anomalous"),
        F.bround(F.try_divide(100 * F.col("anomalous"), F.col("nodes")).cast("double"), 0).alias("anomalous_pct"),
        F.col("with_spikes").cast("bigint").alias("with_spikes"),
        F.col("with_gaps").cast("bigint").alias("with_gaps"),
        "total_gwh",
        "first_date",
        "last_date",
    )


def top_spike_nodes(spikes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` meters with the largest spike reading; ties by meter id.

    ``spikes`` is the spike summary, one row per meter with a spike.
    """
    top = spikes.select("node", "max_kwh", "spikes").orderBy(F.col("max_kwh").desc(), F.col("node")).limit(k)
    return with_rank(top, [F.col("max_kwh").desc(), F.col("node")], "rank").select(
        "rank", "node", "max_kwh", F.col("spikes").cast("bigint").alias("spikes")
    )


def missing_by_node(nodes: DataFrame, grid: DataFrame) -> DataFrame:
    """All meters by missing grid points, fewest first, with the missing band.

    ``grid`` is the grid summary of the meters that have usable readings.
    """
    m = nodes.select("node").distinct().join(grid.select("node", "missing"), "node", "left")
    m = m.select("node", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))
    m = m.withColumn("band", _band(F.col("missing"), 100, 20))
    return with_rank(m, ["missing", "node"], "position")


def missing_days_ranking(grid: DataFrame) -> DataFrame:
    """Meters with gaps by missing hours, most first, with whole days (half to even)."""
    m = grid.where(F.col("missing") > 0).select("node", F.col("missing").cast("bigint").alias("missing_hours"))
    m = m.withColumn("missing_days", F.bround(F.col("missing_hours") / 24.0, 0).cast("int"))
    return with_rank(m, [F.col("missing_hours").desc(), F.col("node")], "position")


def node_names(nodes: DataFrame) -> DataFrame:
    """Meter ids in code-point order, for selection lists."""
    return with_rank(nodes.select("node").distinct(), ["node"], "position")
