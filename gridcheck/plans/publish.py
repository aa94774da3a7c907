"""The whole run in one job: every published table, built and switched together.

Each run writes its tables to a new folder and then one commit record that names
it. Readers follow the newest record, so they see the tables of one finished run,
and a run that stops halfway leaves the earlier tables in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.operators import rollups
from gridcheck.plans.files import report_in_steps, scan_readings
from gridcheck.plans.incremental import CommitLog
from gridcheck.plans.integration import integrate_annual
from gridcheck.session import read_table, shared_dir, use_wall_clock
from gridcheck.sources import forecast, statistics
from gridcheck.sources import meter_files as mf

#: The published tables, and the column whose sum is reported for each.
OUTPUTS = {"readings": "kwh", "rejects": None, "report": None, "hourly": "total_kwh", "forecast": None, "annual": "total_kwh"}


def _log(spark: SparkSession, root: str | None) -> CommitLog:
    return CommitLog(spark, root or f"{shared_dir(spark)}/gridcheck/published")


def _if_landed(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The table, or None if nothing has landed for it yet."""
    try:
        return read_table(spark, base, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published(spark: SparkSession, output: str, root: str | None = None) -> DataFrame | None:
    """One table of the newest finished run below ``root``, or None before the first."""
    newest = _log(spark, root).last()
    return newest and spark.read.parquet(f"{newest['data']}/{output}")


def refresh_all_outputs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Builds all :data:`OUTPUTS` from the landed tables and publishes them below ``root``.

    Returns each output's number of rows, and the energy in those that hold any.
    The meter lines are parsed once for all outputs. Forecasts and statistics may
    be missing or unusable: then there are no forecast rows, and the annual table has
    no national figures.
    """
    use_wall_clock(spark)
    log = _log(spark, root)
    before = log.last()
    step = before["step"] + 1 if before else 0
    out = log.new_data_dir(step)

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    files = read_table(spark, base, "meter_files")
    parsed = written("work/parsed", mf.meter_lines(read_table(spark, base, "meter_lines"), files))
    checks = written("work/checks", mf.checks_of(parsed, files))
    written("readings", mf.strict_scan_of(parsed, checks))
    written("rejects", mf.rejects_of(parsed))
    written("report", report_in_steps(checks, scan_readings(parsed, checks), f"{out}/work"))
    hourly = written("hourly", rollups.hourly_totals(mf.lenient_scan_of(parsed, checks)))
    payloads, responses = (_if_landed(spark, base, name) for name in ("forecast_payloads", "stat_responses"))
    if payloads is None:
        payloads = spark.createDataFrame([], forecast.LANDED_SCHEMA)
    written("forecast", forecast.latest_forecast(forecast.flatten_forecast(payloads)))
    stats = None if responses is None else statistics.current_stats(responses)
    written("annual", integrate_annual(rollups.annual_totals(hourly), stats))
    log.commit(step, out, str(step))
    return _summary(spark, out)


def _summary(spark: SparkSession, out: str) -> DataFrame:
    """Rows and energy of every table of a run, as read back."""
    parts = []
    for name, kwh in OUTPUTS.items():
        total = F.coalesce(F.sum(kwh), F.lit(0.0)) if kwh else F.max(F.lit(None).cast("double"))
        counted = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"), total.alias("total_kwh"))
        parts.append(counted.select(F.lit(name).alias("output"), "rows", "total_kwh"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
