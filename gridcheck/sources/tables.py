"""Writing and re-reading job outputs, and landed wide statistics files.

Outputs are written to caller-supplied folders, partitioned when asked, never
as single files: Parquet between jobs, CSV with a header for people, JSON lines
for the nested report.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.operators.report import REPORT_SCHEMA
from gridcheck.sources.statistics import METRIC_COLUMNS, pivot_stats, stats_long

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Overwrites ``path`` with ``df`` as Parquet or as CSV with a header."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).option("timestampNTZFormat", TS_FORMAT).csv(path)
    else:
        w.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Reads a table written by :func:`write_table` with its declared schema."""
    if fmt == "csv":
        return (
            spark.read.schema(schema).option("header", True).option("timestampNTZFormat", TS_FORMAT)
            .option("mode", "FAILFAST").csv(path)
        )
    return spark.read.schema(schema).parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Writes the quality report as JSON lines; null finding fields are left out."""
    report.write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, array_file: bool = False) -> DataFrame:
    """Reads a quality report: JSON lines, or one JSON array per file."""
    return spark.read.schema(REPORT_SCHEMA).option("multiLine", array_file).json(path)


def read_wide_stats(spark: SparkSession, path: str) -> DataFrame:
    """Landed wide statistics CSV files as responses, one per file.

    Files are read whole and parsed like fetched responses, because Spark's CSV
    header handling renames repeated labels. ``response_id`` is a hash of the
    file path and ``fetched_at`` its modification time; ``area`` is national.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.lit(None).cast("int").alias("area"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def drop_unnamed(wide: DataFrame) -> DataFrame:
    """Drops columns whose name is blank, contains ``unnamed`` (any case) or is
    Spark's name for a blank header (``_c0``)."""
    keep = [c for c in wide.columns if c.strip() and "unnamed" not in c.lower() and not re.fullmatch(r"_c\d+", c)]
    return wide.select(*[F.col(f"`{c}`") for c in keep])


def melt_stats(wide: DataFrame) -> DataFrame:
    """One row per cell of a wide statistics DataFrame (one column per
    ``"<metric> <year>"``): ``label`` (the column name) and ``gwh`` (a number or null)."""
    cols = drop_unnamed(wide).columns
    cast = wide.select(*[F.trim(F.col(f"`{c}`")).try_cast("double").alias(c) for c in cols])
    return cast.unpivot([], cols, "label", "gwh")


def split_metric_year(long: DataFrame) -> DataFrame:
    """Splits ``label`` at its last space into ``metric`` and ``year``."""
    return long.select(
        "label",
        F.regexp_extract("label", r"^(.*) [^ ]*$", 1).alias("metric"),
        F.substring_index("label", " ", -1).try_cast("int").alias("year"),
        "gwh",
    )


def wide_stats_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Landed wide statistics as one row per year with one column per metric."""
    wide = pivot_stats(stats_long(read_wide_stats(spark, path)))
    return wide.select("year", *sorted(METRIC_COLUMNS.values()))
