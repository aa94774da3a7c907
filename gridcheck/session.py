"""Session settings and table access shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Shuffled bytes that one task takes; windows and sorts need many times as much memory.
TASK_BYTES = "8m"

#: Bytes of its files that one task reads; it can hold a group or a sorted copy of each of their rows.
SCAN_BYTES = "16m"


def use_wall_clock(spark: SparkSession) -> None:
    """Pins the session to UTC so ``timestamp_ntz`` values keep their wall clock.

    In a zone with daylight saving, Spark's date formatting and truncation of
    zone-less times pass through that zone and shift the spring-forward hour.
    Adaptive execution is switched on so that joins against per-meter summaries
    are broadcast only when their measured size allows it, and skewed partitions
    of a hot meter are split at run time. Shuffles are cut finely and joined to tasks
    of about :data:`TASK_BYTES`, and files are read in parts of :data:`SCAN_BYTES`, so
    larger tables get more tasks, not larger ones.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1024")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their durable outputs and state below it, never to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/gridcheck/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` below :func:`shared_dir` and reads it back, for frames that are used more than once."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
