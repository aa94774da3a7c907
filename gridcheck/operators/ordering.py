"""Order-dependent work per meter without a whole meter in one task.

A window partitioned by meter alone puts every reading of a meter into one task.
One feeder-head meter can deliver a large share of all rows, so such a window
would serialise a large part of the job. The helpers here split each meter's
series into ordered buckets (days of reading time, or ranges of ``seq``): the
row-level work runs in a window per ``(meter, bucket)``, and only a small table
with one row per ``(meter, bucket)`` is scanned in meter order to carry results
from one bucket into the next. A bucket must never decrease along the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import day_bucket
from gridcheck.session import shared_dir

_B = "_bucket"


DAY = "_b"


def with_day_bucket(df: DataFrame) -> DataFrame:
    """Adds the day bucket ``_b`` of ``ts`` unless the frame already carries it."""
    return df if DAY in df.columns else df.withColumn(DAY, day_bucket("ts"))


#: Readings that one task sorts and groups at a time; more of them go to more tasks.
ROWS_PER_TASK = 1 << 18


def spread(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Hash-partitions about ``rows`` rows by the columns ``by``, so that no task's memory grows with them.

    Few rows are left to Spark's own choice of partitions.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    enough = tasks > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *by) if enough else df.repartition(*by)


def by_meter_day(clean: DataFrame, rows: int = 0) -> DataFrame:
    """Readings hash-partitioned by ``(meter, day)``, the day kept as ``_b``.

    Grouping and windows keyed by meter and day (and finer) then need no
    further shuffle; a hot meter spreads over as many tasks as it has days.
    A frame that already carries ``_b`` is taken to be partitioned this way
    (for instance a kept copy shared by several detectors) and is returned as
    it is. ``rows`` may tell how many readings there are about, see :func:`spread`.
    """
    if DAY in clean.columns:
        return clean
    return spread(with_day_bucket(clean), ["node", DAY], rows)


def seq_bucket(seq: Column | str, width: int = 1 << 16) -> Column:
    """Ranges of ``width`` consecutive ``seq`` values; order-preserving."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(width)).cast("long")


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Adds the 0-based position of every row within its ``by`` group in ``order``.

    ``order`` must be total within a group (end it with a unique column) and
    ``bucket`` must not decrease along it. The position is the row's rank inside
    its ``(group, bucket)`` plus the rows of the group in earlier buckets.
    """
    by = list(by)
    d = df.withColumn(_B, bucket)
    counts = d.groupBy(*by, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(*by, _B).orderBy(*order)) - 1
    return (
        d.withColumn("_local", local)
        .join(offsets, [*by, _B])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop(_B, "_before", "_local")
    )


def with_series_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Position of each reading in its meter's series order (ts, then seq)."""
    return with_position(df, ["node"], ["ts", "seq"], day_bucket("ts"), name)


def with_next_distinct_ts(distinct: DataFrame, by: Sequence[str] = ("node",), also: Sequence[str] = ()) -> DataFrame:
    """For distinct ``(by, ts)`` rows, adds ``next_ts``: the group's following ts.

    For each column of ``also``, the following row's value is added in the same way.

    Inside a day the next value comes from a per-``(group, day)`` window; the last
    row of a day takes the first ts of the group's next non-empty day, found in a
    table of one row per ``(group, day)``.
    """
    by = list(by)
    d = with_next_in_day(distinct, by, also)
    following = d.join(_next_days(d, by, also), [*by, _B])
    last = F.col("next_ts").isNull()
    return following.withColumns(
        {f"next_{x}": F.when(last, F.col(f"_next_{x}")).otherwise(F.col(f"next_{x}")) for x in ("ts", *also)}
    ).drop(_B, *[f"_next_{x}" for x in ("ts", *also)])


def with_next_in_day(distinct: DataFrame, by: Sequence[str] = ("node",), also: Sequence[str] = ()) -> DataFrame:
    """The first half of :func:`with_next_distinct_ts`, for jobs that store it to use the rows again.

    The last row of a day has no following one yet. Rows that carry the day ``_b`` are
    taken to be partitioned by the group and it.
    """
    d = distinct.withColumnRenamed(DAY, _B) if DAY in distinct.columns else distinct.withColumn(_B, day_bucket("ts"))
    inner = Window.partitionBy(*by, _B).orderBy("ts")
    return d.select("*", *[F.lead(x).over(inner).alias(f"next_{x}") for x in ("ts", *also)])


def with_next_across_days(d: DataFrame, by: Sequence[str] = ("node",), also: Sequence[str] = ()) -> DataFrame:
    """The second half, from stored rows: only the last row of each day is shuffled, to meet the next day's first."""
    names = [f"next_{x}" for x in ("ts", *also)]
    known = d.where(F.col("next_ts").isNotNull()).dropna(subset=list(by))
    last = d.where(F.col("next_ts").isNull()).drop(*names).join(_next_days(d, by, also), [*by, _B])
    return known.unionByName(last.withColumnsRenamed({f"_{x}": x for x in names})).drop(_B)


def _next_days(d: DataFrame, by: Sequence[str], also: Sequence[str]) -> DataFrame:
    """Per group and day, the first row of the group's next day."""
    days = Window.partitionBy(*by).orderBy(_B)
    firsts = d.groupBy(*by, _B).agg(F.min("ts").alias("_ts"), *[F.min_by(x, "ts").alias(f"_{x}") for x in also])
    return firsts.select(*by, _B, *[F.lead(f"_{x}").over(days).alias(f"_next_{x}") for x in ("ts", *also)])


def with_rank(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Adds the 1-based rank of every row in a global ``order`` (which must be total).

    The rows are range-partitioned and sorted by Spark's global sort. Each row's
    rank is its index inside its sorted partition plus the row counts of all
    earlier partitions; that count table has one row per partition, so it is
    broadcast by construction. No single task sees more than one partition.

    The sorted rows are written to the checkpoint folder once. Counted and joined
    from two sorts they could be cut at different bounds, as Spark samples the
    bounds anew and columns that are not used may be missing from one of them.
    """
    mask = (1 << 33) - 1
    shared_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(mask))
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + F.col("_local") + 1).cast("int"))
        .drop("_mid", "_part", "_local", "_before")
    )


def with_running_count(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], bucket: Column, flag: str, name: str
) -> DataFrame:
    """Adds ``name``: the number of rows with ``flag`` true up to and including
    each row, within its ``by`` group in ``order``.

    Counted inside ``(group, bucket)`` windows and carried across buckets by a
    table of one row per ``(group, bucket)``, like :func:`with_position`.
    """
    by = list(by)
    d = df.withColumn(_B, bucket)
    f = F.col(flag).cast("long")
    counts = d.groupBy(*by, _B).agg(F.sum(f).alias("_n"))
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.sum(f).over(Window.partitionBy(*by, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        d.withColumn("_local", local)
        .join(offsets, [*by, _B])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop(_B, "_before", "_local")
    )
