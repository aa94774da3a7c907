"""Column expressions shared by the sources and operators.

Everything here builds a built-in Spark ``Column``; nothing runs Python per row.
"""

from gridcheck.functions.parsing import (
    DAY_FIRST_FORMAT,
    NULL_MARKERS,
    decimal_comma_number,
    day_first_timestamp,
    file_stem,
    is_null_marker,
    is_plain_number,
    iso_wall_clock,
    nan_to_null,
    strip_cr,
    wall_clock_timestamp,
)
from gridcheck.functions.time import (
    DAY_US,
    HOUR_US,
    day_bucket,
    epoch_us,
    from_epoch_us,
    format_minute,
    format_month,
    hours_between,
)

__all__ = [
    "DAY_FIRST_FORMAT",
    "NULL_MARKERS",
    "decimal_comma_number",
    "day_first_timestamp",
    "file_stem",
    "is_null_marker",
    "is_plain_number",
    "iso_wall_clock",
    "nan_to_null",
    "strip_cr",
    "wall_clock_timestamp",
    "HOUR_US",
    "DAY_US",
    "day_bucket",
    "epoch_us",
    "from_epoch_us",
    "format_minute",
    "format_month",
    "hours_between",
]
