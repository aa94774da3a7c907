"""Time arithmetic on ``timestamp_ntz`` wall-clock columns.

Readings are zone-less wall-clock times. Spark still routes some functions on
``timestamp_ntz`` (``date_format``, ``date_trunc``, ``timestampdiff``) through the
session zone, which moves 02:30 on a spring-forward day. Every job therefore runs
with the session zone pinned to UTC (see :func:`gridcheck.session.use_wall_clock`),
where wall clock and instant coincide, and these helpers rely on that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def from_epoch_us(us: Column) -> Column:
    """Inverse of :func:`epoch_us`, as ``timestamp_ntz``."""
    return F.timestamp_micros(us).cast("timestamp_ntz")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (epoch_us(later) - epoch_us(earlier)) / F.lit(float(HOUR_US))


def format_minute(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm")


def format_month(ts: Column | str) -> Column:
    """``yyyy-MM`` month label of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_bucket(ts: Column | str) -> Column:
    """Whole days since the epoch; a coarse, order-preserving bucket of a time."""
    return F.floor(epoch_us(ts) / F.lit(DAY_US)).cast("long")
