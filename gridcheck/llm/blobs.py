"""Binary files written and read by Spark, on any storage that Spark can reach.

Spark's text writer puts out a value's bytes as they are, followed by a line
separator. With the separator as part of the file format, it writes any binary
layout in parallel, with Spark's own commit of task output: a lost executor or a
repeated task leaves no half-written file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(frame: DataFrame, path: str, end: str, by: str | None = None) -> None:
    """Writes column ``blob`` row after row, each followed by ``end``, one byte per character.

    One file per task, or with ``by`` one per task and value of that column, in
    folders ``<by>=<value>``.
    """
    blob = F.col("blob").cast("string").alias("value")
    rows = frame.select(*([by] if by else []), blob).write.option("lineSep", end).option("encoding", "ISO-8859-1")
    (rows.partitionBy(by) if by else rows).text(path)


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path``, ``length`` and ``content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
    return files.load(path).where("length > 0").select("path", "length", "content")
