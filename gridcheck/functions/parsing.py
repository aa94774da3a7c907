"""Parsing of the text formats that meters and external services deliver.

All functions return built-in Spark expressions, so parsing stays inside
whole-stage code generation.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that meter files use for "no value" in the energy field.
NULL_MARKERS = ["", "n/a", "NA", "N/A", "NaN", "null"]

# Day-first meter timestamps: d.M.yyyy, d.M.yyyy H:mm or d.M.yyyy H:mm:ss, as a
# Spark datetime pattern with optional parts.
DAY_FIRST_FORMAT = "d.M.yyyy[ H:mm[:ss]]"

# A plain decimal number with optional sign, once the decimal comma is a point.
# It ends with \z, as $ would also accept a line break behind the number.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Trailing zone designator of an ISO 8601 time: Z or +hh:mm / -hh:mm.
ZONE_DESIGNATOR_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; Spark treats NaN as a value larger than any other."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def strip_cr(c: Column | str) -> Column:
    """Drops one trailing carriage return left by CRLF line ends."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def timestamp_shape(layout: str) -> str:
    """The regular expression of a datetime pattern made of numbers.

    One letter takes one or two digits, more letters take exactly that many. Parts
    in brackets are optional, and text in single quotes stands for itself.
    """

    def shape(part: re.Match) -> str:
        if part["field"]:
            return r"\d{1,2}" if len(part["field"]) == 1 else rf"\d{{{len(part['field'])}}}"
        return {"[": "(?:", "]": ")?"}.get(part[0]) or re.escape(part[0].strip("'"))

    return "^" + re.sub(r"(?P<field>([A-Za-z])\2*)|'[^']*'|.", shape, layout) + r"\z"


def wall_clock_timestamp(c: Column | str, layouts: Sequence[str] = (DAY_FIRST_FORMAT,)) -> Column:
    """Parses a time written in one of ``layouts`` to ``timestamp_ntz``; null when none fits.

    A regular expression checks the number of digits; Spark's strict datetime
    parser then rejects impossible dates such as 31.04. or hour 24. The parse runs
    in the session zone, which every job pins to UTC, so the wall clock is kept.
    """
    s = _col(c)
    parsed = [F.when(s.rlike(timestamp_shape(x)), F.try_to_timestamp(s, F.lit(x)).cast("timestamp_ntz")) for x in layouts]
    return F.coalesce(*parsed)


def day_first_timestamp(c: Column | str) -> Column:
    """Parses a time as meter files write it: day first, with or without a clock time."""
    return wall_clock_timestamp(c)


def is_null_marker(c: Column | str) -> Column:
    """True for an absent energy token or one of :data:`NULL_MARKERS`."""
    col = _col(c)
    return col.isNull() | col.isin(NULL_MARKERS)


def is_plain_number(c: Column | str) -> Column:
    """True when a decimal-comma token is a plain signed decimal number."""
    return F.translate(_col(c), ",", ".").rlike(PLAIN_NUMBER_PATTERN)


def decimal_comma_number(c: Column | str, plain: Column | None = None) -> Column:
    """Decimal-comma text to double; null for null markers and non-numbers.

    ``plain`` may pass an already computed :func:`is_plain_number` of ``c``.
    """
    col = _col(c)
    ok = is_plain_number(col) if plain is None else plain
    return F.when(ok, F.translate(col, ",", ".").try_cast("double"))


def file_stem(name: Column | str, suffix: str = ".txt") -> Column:
    """File name without ``suffix`` (case-sensitive); null for other files.

    Stems keep their dots, spaces and non-ASCII letters, so a meter id such as
    ``K03V0.4M0012345`` survives intact.
    """
    col = _col(name)
    return F.when(col.endswith(suffix), F.regexp_replace(col, re.escape(suffix) + "$", ""))


def iso_wall_clock(c: Column | str) -> Column:
    """ISO 8601 time to ``timestamp_ntz``: the zone designator is dropped and the
    wall clock kept, so ``2020-05-01T12:00:00+01:00`` gives 12:00."""
    return F.regexp_replace(_col(c), ZONE_DESIGNATOR_PATTERN, "").try_cast("timestamp_ntz")
