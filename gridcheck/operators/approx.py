"""Approximate per-meter quantiles and daily distinct meter counts.

Both use Spark's mergeable sketches (a quantile summary and a theta sketch),
which are built per partition and merged, so a hot meter or a busy day never
needs its values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def node_quantiles(clean: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of kWh per meter.

    ``accuracy`` bounds the rank error at ``rows / accuracy``; the default keeps
    it a hundred times below one percent of the rows.
    """
    rows = clean.where(F.col("kwh").isNotNull())
    q = F.percentile_approx("kwh", list(quantiles), accuracy)
    g = rows.groupBy("node").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = ["p" + str(int(round(x * 100))) for x in quantiles]
    return g.select("node", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def daily_active_meters(clean: DataFrame, log_entries: int = 14) -> DataFrame:
    """Readings and distinct reporting meters per calendar day.

    The meters are counted by one theta sketch per day. It is exact while a day
    has fewer meters than the sketch has entries (two to the ``log_entries``),
    and within about one percent beyond that.
    """
    meters = F.theta_sketch_estimate(F.theta_sketch_agg("node", F.lit(log_entries)))
    return clean.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), meters.cast("bigint").alias("meters")
    )
