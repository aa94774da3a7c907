"""One small record per meter and day, from which the quality report is put together.

A record holds what the days of a meter can be merged from: counts and moments of
the energy, distinct times by their phase in the hour, and the runs of zeros at both
ends of the day. The report then needs the readings themselves only for days whose
extremes lie outside the meter's band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import HOUR_US, epoch_us
from gridcheck.operators.ordering import DAY, by_meter_day
from gridcheck.session import stored

_KEY = ["node", DAY]


def day_summaries(clean: DataFrame, step_us: int = HOUR_US, longer_than: int = 6, rows: int = 0) -> DataFrame:
    """Summarises every meter's readings of each day.

    ``phases`` lists the distinct times of the day by their offset within the grid
    step. ``lead`` and ``trail`` are the zeros before the first and after the last
    other reading, and ``inner_runs`` counts longer runs between them. On a day of
    zeros alone (``others`` is 0) both ends are the whole day. The readings are
    shuffled once, to as many tasks as about ``rows`` of them need.
    """
    rows = by_meter_day(clean, rows)
    order = Window.partitionBy(*_KEY).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.coalesce(F.col("kwh") == 0, F.lit(False))
    # Zeros between two other readings share the number of other readings before them.
    runs = rows.select(*_KEY, zero.alias("_zero"), F.sum((~zero).cast("long")).over(order).alias("_run"))
    runs = runs.groupBy(*_KEY, "_run").agg(F.count_if("_zero").alias("_zeros"))
    runs = runs.groupBy(*_KEY).agg(
        F.max("_run").alias("others"),
        F.sum(F.when(F.col("_run") == 0, F.col("_zeros"))).alias("lead"),
        F.max_by("_zeros", "_run").alias("trail"),
        F.count_if(F.col("_zeros") > longer_than).alias("_long"),
    )
    ends = F.when((F.col("others") > 0) & (F.col("lead") > longer_than), 1).otherwise(0)
    ends += F.when(F.col("trail") > longer_than, 1).otherwise(0)
    runs = runs.select(*_KEY, "others", F.coalesce("lead", F.lit(0)).alias("lead"), "trail", (F.col("_long") - ends).alias("inner_runs"))
    phases = rows.groupBy(*_KEY, F.pmod(epoch_us("ts"), F.lit(step_us)).alias("phase")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count_distinct("ts").alias("times")
    )
    phases = phases.groupBy(*_KEY).agg(F.collect_list(F.struct("phase", "first_ts", "last_ts", "times")).alias("phases"))
    values = rows.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("kwh").alias("n_kwh"),
        F.avg("kwh").alias("mean"),
        (F.var_pop("kwh") * F.count("kwh")).alias("squares"),
        F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"),
    )
    return values.join(phases, _KEY).join(runs, _KEY)


def merged_stats(days: DataFrame) -> DataFrame:
    """Per meter: records, and count, mean, sample deviation, minimum and maximum of its energy."""
    total = days.groupBy("node").agg(
        F.sum("records").alias("records"),
        F.sum("n_kwh").alias("n_kwh"),
        F.try_divide(F.sum(F.col("mean") * F.col("n_kwh")), F.sum("n_kwh")).alias("mean_kwh"),
        F.min("min_kwh").alias("min_kwh"),
        F.max("max_kwh").alias("max_kwh"),
    )
    # Each day's deviation from its own mean, plus that of its mean from the meter's.
    apart = F.col("squares") + F.col("n_kwh") * F.pow(F.col("mean") - F.col("mean_kwh"), 2)
    spread = days.select("node", "n_kwh", "mean", "squares").join(total.select("node", "mean_kwh"), "node")
    spread = spread.groupBy("node").agg(F.sum(apart).alias("_apart"))
    level = F.when(F.col("min_kwh") == F.col("max_kwh"), 0.0).otherwise(F.sqrt(F.col("_apart") / (F.col("n_kwh") - 1)))
    return total.join(spread, "node").withColumn("std_kwh", F.when(F.col("n_kwh") > 1, level)).drop("_apart")


def merged_missing(days: DataFrame, step_us: int = HOUR_US) -> DataFrame:
    """Meters with absent points on the grid that starts at their first reading, and how many."""
    phases = days.select("node", F.inline("phases")).groupBy("node", "phase").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("times").alias("times")
    )
    nodes = phases.groupBy("node").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.min_by("times", "first_ts").alias("present")
    )
    points = F.floor((epoch_us("last_ts") - epoch_us("first_ts")) / F.lit(step_us)) + 1
    return nodes.select("node", (points - F.col("present")).cast("long").alias("missing")).where("missing > 0")


def merged_zero_runs(days: DataFrame, longer_than: int = 6) -> DataFrame:
    """Meters with runs of more than ``longer_than`` zeros, also across midnight, and how many.

    The window holds one row per day of a meter.
    """
    before = Window.partitionBy("node").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    mixed = F.col("others") > 0
    days = days.select("node", "others", "lead", "trail", "inner_runs", F.sum(mixed.cast("long")).over(before).alias("_run"))
    # The end of a day joins the days of zeros after it and the beginning of the next other day.
    end = lambda run, zeros: F.struct(run.alias("run"), F.col(zeros).alias("zeros"))
    ends = F.when(mixed, F.array(end(F.col("_run") - 1, "lead"), end(F.col("_run"), "trail"))).otherwise(
        F.array(end(F.col("_run"), "trail"))
    )
    across = days.select("node", F.inline(ends)).groupBy("node", "run").agg(F.sum("zeros").alias("zeros"))
    counts = across.where(F.col("zeros") > longer_than).select("node", F.lit(1).cast("bigint").alias("runs"))
    counts = counts.unionByName(days.where("inner_runs > 0").select("node", F.col("inner_runs").cast("bigint").alias("runs")))
    return counts.groupBy("node").agg(F.sum("runs").alias("runs"))


def spike_candidates(clean: DataFrame, days: DataFrame, stats: DataFrame, z: float = 3.0) -> DataFrame:
    """The readings of days that reach outside their meter's band, found by the days' extremes."""
    stats = stats.where(F.col("std_kwh") > 0).select("node", "mean_kwh", "std_kwh")
    reach = F.greatest(F.col("max_kwh") - F.col("mean_kwh"), F.col("mean_kwh") - F.col("min_kwh"))
    # A little less than the band, so that rounding never hides a day.
    wide = days.join(stats, "node").where(reach > F.col("std_kwh") * (z * (1 - 1e-9))).select(*_KEY)
    # Stored, these few days have a known size, so that the readings need no shuffle to meet them.
    wide = stored(wide, "spike_days")
    return clean.withColumn(DAY, F.floor(epoch_us("ts") / F.lit(24 * HOUR_US)).cast("long")).join(wide, _KEY, "left_semi")
