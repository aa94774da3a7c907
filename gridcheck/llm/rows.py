"""Carries a frame's own columns through an operator, whatever they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(frame: DataFrame) -> Column:
    """All columns of the frame as one, so that none can clash with an operator's."""
    return F.struct(*[F.col(f"`{name}`") for name in frame.columns]).alias("_row")


def with_results(frame: DataFrame, results: dict[str, Column]) -> list[Column]:
    """The frame's columns from ``_row``, then ``results``, which replace columns of the same name."""
    own = [results[name].alias(name) if name in results else F.col(f"_row.`{name}`") for name in frame.columns]
    return own + [value.alias(name) for name, value in results.items() if name not in frame.columns]


def stored(frame: DataFrame, path: str) -> DataFrame:
    """The frame written as Parquet to the new folder ``path`` and read back, so its size is known to the planner."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def hashed_sample(frame: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by the hash of their key; all rows if there are no more.

    A filter, so a task never sends on more rows than it holds of the sample.
    """
    total = frame.count()
    return frame if total <= size else frame.where(F.pmod(F.xxhash64(key), F.lit(2**31)) < int(size / total * 2**31))
