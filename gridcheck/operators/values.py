"""Value checks per meter: negative readings, z-scores and spikes.

Per-meter statistics come from one grouped aggregate (partial on the map side,
so a hot meter costs no more than its share of the scan) and are attached to
the rows with a join on the meter id. Adaptive execution broadcasts that
one-row-per-meter table when its measured size is small and otherwise splits
the hot meter's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import HOUR_US, day_bucket, epoch_us, format_minute, nan_to_null
from gridcheck.operators.ordering import seq_bucket, spread, with_position

_TS_ORDER = ["ts", "seq"]


def source_positions(readings: DataFrame) -> DataFrame:
    """Adds ``position``: the rank of ``seq`` among all rows of the meter.

    Rows without a valid time count too, so positions match the delivered feed.
    """
    return with_position(readings, ["node"], ["seq"], seq_bucket("seq"))


def negatives_by_source_order(readings: DataFrame) -> DataFrame:
    """Negative-value findings of a raw feed, positions counted over all its rows.

    Only ``(seq, node, flag)`` passes through the ranking shuffle.
    """
    flag = F.col("ts").isNotNull() & F.coalesce(nan_to_null("kwh") < 0, F.lit(False))
    # Only meters with a negative reading are ranked.
    readings = readings.join(readings.where(flag).select("node").distinct(), "node", "left_semi")
    positioned = source_positions(readings.select("seq", "node", flag.alias("_neg")))
    return negative_values(positioned.where(F.col("_neg")).withColumn("kwh", F.lit(-1.0)))


def negative_values(positioned_clean: DataFrame) -> DataFrame:
    """Meters with ``kwh < 0``: the count and the ascending source positions.

    ``-0.0`` and nulls are not negative. The position list is the finding itself,
    so it has one entry per negative row.
    """
    neg = positioned_clean.where(F.col("kwh") < 0)
    return neg.groupBy("node").agg(
        F.count(F.lit(1)).alias("negatives"),
        F.array_sort(F.collect_list(F.col("position").cast("long"))).alias("rows"),
    )


def negative_ranges(readings: DataFrame) -> DataFrame:
    """Per meter and ``range`` of ``seq``: its rows, and the places of its negative readings among them."""
    flag = F.col("ts").isNotNull() & F.coalesce(nan_to_null("kwh") < 0, F.lit(False))
    place = F.row_number().over(Window.partitionBy("node", "range").orderBy("seq")).cast("long") - 1
    placed = readings.select("node", "range", F.when(flag, place).alias("_place"))
    return placed.groupBy("node", "range").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("_place")).alias("places")
    )


def merged_negatives(ranges: DataFrame) -> DataFrame:
    """The findings of :func:`negatives_by_source_order` from :func:`negative_ranges`."""
    before = F.sum("rows").over(Window.partitionBy("node").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("node", "range", "places", F.coalesce(before, F.lit(0)).alias("_before"))
    places = ranges.where("range is not null").select("node", "_before", F.explode("places").alias("_place"))
    return negative_values(places.select("node", (F.col("_before") + F.col("_place")).alias("position"), F.lit(-1.0).alias("kwh")))


def node_stats(clean: DataFrame) -> DataFrame:
    """Per meter: rows, then mean, sample deviation, count and maximum over non-null kwh."""
    return clean.groupBy("node").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("kwh").alias("mean_kwh"),
        F.stddev_samp("kwh").alias("std_kwh"),
        F.count("kwh").alias("n_kwh"),
        F.max("kwh").alias("max_kwh"),
    )


def with_node_stats(clean: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Attaches :func:`node_stats` (or ``stats`` of the same form) to every reading."""
    return clean.join(node_stats(clean) if stats is None else stats, "node")


def with_zscore(clean: DataFrame) -> DataFrame:
    """Each reading standardised against its meter's whole series."""
    s = with_node_stats(clean)
    z = F.when(F.col("std_kwh") > 0, (F.col("kwh") - F.col("mean_kwh")) / F.col("std_kwh"))
    return s.withColumn("zscore", z)


def spike_points(clean: DataFrame, z: float = 3.0, stats: DataFrame | None = None) -> DataFrame:
    """Every reading with its meter's ``mean ± z·std`` band and a spike flag.

    The flag is false for null readings and for constant series.
    """
    s = with_node_stats(clean, stats)
    band = F.lit(z) * F.col("std_kwh")
    outside = (F.col("std_kwh") > 0) & (F.abs(F.col("kwh") - F.col("mean_kwh")) > band)
    return s.select(
        "seq",
        "node",
        "ts",
        "kwh",
        "mean_kwh",
        "std_kwh",
        (F.col("mean_kwh") - band).alias("lower"),
        (F.col("mean_kwh") + band).alias("upper"),
        F.coalesce(outside, F.lit(False)).alias("is_spike"),
    )


def spike_summary(clean: DataFrame, z: float = 3.0, samples: int = 5, stats: DataFrame | None = None) -> DataFrame:
    """Meters with two-sided spikes (``|kwh - mean| / std > z``).

    Returns the spike count, the largest spike reading (3 dp, half to even) and
    the times of the first ``samples`` spikes in source order. The first few are
    chosen with a group limit that Spark applies before the shuffle, so no
    meter's spike list is ever gathered. With ``stats`` given, ``clean`` may hold
    only some of the readings those stem from.
    """
    s = with_node_stats(clean, stats)
    spikes = s.where(
        (F.col("std_kwh") > 0)
        & (F.abs(F.col("kwh") - F.col("mean_kwh")) / F.col("std_kwh") > F.lit(z))
    )
    totals = spikes.groupBy("node").agg(
        F.count(F.lit(1)).alias("spikes"),
        F.bround(F.max("kwh"), 3).alias("max_kwh"),
    )
    first = (
        spikes.withColumn("_rn", F.row_number().over(Window.partitionBy("node").orderBy("seq")))
        .where(F.col("_rn") <= samples)
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("seq", format_minute("ts").alias("t")))).alias("_s"))
        .select("node", F.transform("_s", lambda x: x["t"]).alias("first_times"))
    )
    return totals.join(first, "node")


def upper_spikes(clean: DataFrame, z: float = 3.0, n: int = 10) -> DataFrame:
    """The first ``n`` one-sided spikes (``zscore > z``) per meter in series order."""
    s = with_zscore(clean).where(F.col("zscore") > F.lit(z))
    counts = s.groupBy("node").agg(F.count(F.lit(1)).alias("node_spikes"))
    ranked = (
        s.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy(*_TS_ORDER)))
        .where(F.col("rank") <= n)
    )
    return ranked.join(counts, "node").select(
        "node",
        F.col("rank").cast("int").alias("rank"),
        "seq",
        "ts",
        "kwh",
        "zscore",
        F.col("mean_kwh").alias("node_mean"),
        F.col("max_kwh").alias("node_max"),
        "node_spikes",
    )


def rolling_mean_spikes(
    clean: DataFrame, hours: int = 168, min_rows: int = 24, z: float = 3.0
) -> DataFrame:
    """Readings far from the mean of the meter's preceding ``hours``.

    The window of a reading at ``t`` is ``[t - hours, t)`` over the meter's
    non-null readings, so rows at the same time are excluded. Time is cut into
    buckets of ``hours``; a reading in bucket ``b`` at offset ``o`` sees the
    readings of bucket ``b`` with offset below ``o`` and those of bucket ``b-1``
    with offset ``o`` or more. Each reading therefore joins its own bucket and,
    as context, the next one, and both parts are running aggregates (one in
    rising, one in falling offset order) inside a window per
    ``(meter, bucket)``: linear in the rows, however dense the meter. The two
    parts are combined by their counts, means and variances, so readings outside
    the window do not affect its precision, and a window whose minimum equals its
    maximum has deviation exactly 0.
    """
    width = hours * HOUR_US
    us = epoch_us("ts")
    rows = clean.where(F.col("kwh").isNotNull()).select(
        "seq", "node", "ts", "kwh", F.floor(us / F.lit(width)).cast("long").alias("_b"), us.alias("_us")
    )
    offset = (F.col("_us") - F.col("_b") * F.lit(width)).alias("_off")
    own = rows.select("seq", "node", "ts", "kwh", offset, F.col("_b").alias("_bucket"), F.lit(True).alias("_own"))
    ctx = rows.select(
        "seq", "node", "ts", "kwh", offset, (F.col("_b") + 1).alias("_bucket"), F.lit(False).alias("_own")
    )
    part = Window.partitionBy("node", "_bucket")
    both = own.unionByName(ctx)
    rising = part.orderBy("_off").rangeBetween(Window.unboundedPreceding, -1)
    falling = part.orderBy(F.col("_off").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    mine = F.when(F.col("_own"), F.col("kwh"))
    prev = F.when(~F.col("_own"), F.col("kwh"))

    def parts(v, w, tag):
        return [
            F.count(v).over(w).alias(f"_n{tag}"),
            F.coalesce(F.avg(v).over(w), F.lit(0.0)).alias(f"_m{tag}"),
            F.coalesce(F.var_pop(v).over(w), F.lit(0.0)).alias(f"_v{tag}"),
            F.min(v).over(w).alias(f"_lo{tag}"),
            F.max(v).over(w).alias(f"_hi{tag}"),
        ]

    stats = both.select(
        "seq", "node", "ts", "kwh", "_own",
        *parts(mine, rising, "a"),
        *parts(prev, falling, "b"),
    ).where(F.col("_own"))
    n = F.col("_na") + F.col("_nb")
    apart = F.col("_mb") - F.col("_ma")
    squares = F.col("_na") * F.col("_va") + F.col("_nb") * F.col("_vb") + apart * apart * F.col("_na") * F.col("_nb") / n
    constant = F.least("_loa", "_lob") == F.greatest("_hia", "_hib")
    var = squares / (n - 1)
    out = stats.select(
        "seq", "node", "ts", "kwh", n.alias("_n"),
        ((F.col("_na") * F.col("_ma") + F.col("_nb") * F.col("_mb")) / n).alias("rolling_mean"),
        F.when(n >= 2, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(var))).alias("rolling_std"),
    )
    return out.where(
        (F.col("_n") >= min_rows)
        & (F.col("rolling_std") > 0)
        & (F.abs(F.col("kwh") - F.col("rolling_mean")) > F.lit(z) * F.col("rolling_std"))
    ).select("seq", "node", "ts", "kwh", "rolling_mean", "rolling_std")


def spike_interpolation(points: DataFrame, rows: int = 0) -> DataFrame:
    """Replacement values for spike rows, interpolated linearly in time.

    ``prev`` is the meter's normal reading with the largest time before the
    spike (ties: largest seq) and ``next`` the one with the smallest time after
    it (ties: smallest seq); normal means non-null and not a spike. Both are
    searched per ``(meter, day)`` and carried across days through a table of one
    row per ``(meter, day)``, so no window holds a whole meter. ``rows`` may tell how
    many points there are about; they are then dealt to as many tasks as they need.
    """
    base = points.where(F.col("kwh").isNotNull() | F.col("is_spike")).select(
        "seq", "node", "ts", "kwh", "is_spike", epoch_us("ts").alias("_us"), day_bucket("ts").alias("_d")
    )
    base = spread(base, ["node", "_d"], rows)
    # Largest (time, seq) before, and smallest (time, seq) after, among normal rows.
    prev_key = F.when(~F.col("is_spike"), F.struct("_us", "seq", "kwh"))
    next_key = F.when(~F.col("is_spike"), F.struct("_us", "seq", "kwh"))
    day = Window.partitionBy("node", "_d")
    before = day.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    after = day.orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    spikes = base.select(
        "seq", "node", "ts", "kwh", "is_spike", "_us", "_d",
        F.max(prev_key).over(before).alias("_p_in"),
        F.min(next_key).over(after).alias("_n_in"),
    ).where(F.col("is_spike"))
    days = base.groupBy("node", "_d").agg(
        F.max(prev_key).alias("_last"),
        F.min(next_key).alias("_first"),
    )
    carry = days.select(
        "node",
        "_d",
        F.max("_last").over(
            Window.partitionBy("node").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_p_out"),
        F.min("_first").over(
            Window.partitionBy("node").orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_n_out"),
    )
    joined = spikes.join(carry, ["node", "_d"])
    p = F.coalesce("_p_in", "_p_out")
    n = F.coalesce("_n_in", "_n_out")
    filled = p["kwh"] + (n["kwh"] - p["kwh"]) * (F.col("_us") - p["_us"]) / (n["_us"] - p["_us"])
    return joined.select("seq", "node", "ts", "kwh", filled.alias("filled_kwh"))


NEGATIVE_VALUES_SQL = """
with p as (select seq, node, ts, kwh, row_number() over (partition by node order by seq) - 1 as pos
           from meter_readings)
select node, count(*) as negatives, list_sort(list(pos)) as rows
from p where ts is not null and not isnan(kwh) and kwh < 0
group by node
"""

_CLEAN = "(select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh " \
         "from meter_readings where ts is not null)"

READINGS_ZSCORE_SQL = f"""
with c as {_CLEAN},
s as (select node, avg(kwh) as m, stddev_samp(kwh) as sd from c group by node)
select c.seq, c.node, c.ts, c.kwh, case when s.sd > 0 then (c.kwh - s.m) / s.sd end as zscore
from c join s on s.node = c.node
"""

SPIKE_POINTS_SQL = f"""
with c as {_CLEAN},
s as (select node, avg(kwh) as m, stddev_samp(kwh) as sd from c group by node)
select c.seq, c.node, c.ts, c.kwh, s.m as mean_kwh, s.sd as std_kwh,
       s.m - 3 * s.sd as lower, s.m + 3 * s.sd as upper,
       coalesce(s.sd > 0 and abs(c.kwh - s.m) > 3 * s.sd, false) as is_spike
from c join s on s.node = c.node
"""

SPIKE_SUMMARY_SQL = f"""
with c as {_CLEAN},
s as (select node, avg(kwh) as m, stddev_samp(kwh) as sd from c group by node),
k as (select c.*, row_number() over (partition by c.node order by c.seq) as rn
      from c join s on s.node = c.node
      where s.sd > 0 and abs(c.kwh - s.m) / s.sd > 3)
select node, count(*) as spikes, round_even(max(kwh), 3) as max_kwh,
       list(strftime(ts, '%Y-%m-%d %H:%M') order by seq) filter (where rn <= 5) as first_times
from k group by node
"""

UPPER_SPIKES_SQL = f"""
with c as {_CLEAN},
s as (select node, avg(kwh) as m, stddev_samp(kwh) as sd, max(kwh) as mx from c group by node),
z as (select c.*, (c.kwh - s.m) / s.sd as zscore, s.m as node_mean, s.mx as node_max
      from c join s on s.node = c.node where s.sd > 0),
u as (select *, row_number() over (partition by node order by ts, seq) as rank,
             count(*) over (partition by node) as node_spikes
      from z where zscore > 3)
select node, cast(rank as integer) as rank, seq, ts, kwh, zscore, node_mean, node_max, node_spikes
from u where rank <= 10
"""

ROLLING_MEAN_SPIKES_SQL = f"""
with c as (select * from {_CLEAN} where kwh is not null),
w as (select a.seq, a.node, a.ts, a.kwh, count(b.kwh) as n, avg(b.kwh) as rm, stddev_samp(b.kwh) as rs
      from c a join c b on b.node = a.node and b.ts >= a.ts - interval 168 hour and b.ts < a.ts
      group by a.seq, a.node, a.ts, a.kwh)
select seq, node, ts, kwh, rm as rolling_mean, rs as rolling_std from w
where n >= 24 and rs > 0 and abs(kwh - rm) > 3 * rs
"""
