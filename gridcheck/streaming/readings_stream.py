"""Live versions of the totals, the quality report and the alerts.

Readings arrive as Parquet files in a landing folder and are read with
``readStream``. Each job keeps its Spark checkpoint and its output tables in
one folder below the shared checkpoint folder; a restart with the same folder
resumes where the last committed micro-batch ended.

* Totals per reading time are stored as a table, to which each micro-batch adds its
  own sums. A reading counts however late it arrives, and no task holds running sums
  in memory between batches.
* The report and the zero-run alerts depend on a meter's whole series, so each
  micro-batch appends its rows to a stored readings table and replaces the report
  rows and alerts of the meters that received rows. The report is put together from
  stored summaries; the alerts are recomputed from the meters' rows.

Every micro-batch writes fresh folders and then a commit record carrying its
batch id; a replayed batch whose id is already committed is skipped, so
output is exactly-once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.functions import day_bucket
from gridcheck.operators import clean as clean_ops
from gridcheck.operators import day_summary, report, silence, values, zeros
from gridcheck.operators.ordering import DAY, seq_bucket
from gridcheck.plans.incremental import CommitLog
from gridcheck.session import use_wall_clock

READINGS_SCHEMA = "seq bigint, node string, ts timestamp_ntz, kwh double, received_at timestamp_ntz"
ALERT_SCHEMA = "alert_type string, seq bigint, node string, ts timestamp_ntz"


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream, a few files per micro-batch."""
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _run(stream: DataFrame, root: str, handler) -> None:
    q = (
        stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _committed(log: CommitLog, batch_id: int) -> bool:
    return log.at(batch_id) is not None


def _latest_table(spark: SparkSession, log: CommitLog, schema: str) -> DataFrame:
    last = log.last()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(last["data"])


HOURLY_SCHEMA = "ts timestamp_ntz, total_kwh double, year_month string"


def stream_hourly_totals(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Keeps the all-meter totals per reading time current as files land."""
    use_wall_clock(spark)
    log = CommitLog(spark, f"{root}/hourly")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _committed(log, batch_id):
            return
        month = F.date_format("ts", "yyyy-MM").alias("year_month")
        new = clean_ops.clean_readings(batch).select("ts", F.coalesce("kwh", F.lit(0.0)).alias("total_kwh"), month)
        table = _latest_table(spark, log, HOURLY_SCHEMA).unionByName(new)
        out = log.new_data_dir(batch_id)
        table.groupBy("ts", "year_month").agg(F.sum("total_kwh").alias("total_kwh")).write.parquet(out)
        log.commit(batch_id, out, str(batch_id))

    _run(read_landing(spark, landing, files_per_trigger), root, merge)
    return _latest_table(spark, log, HOURLY_SCHEMA)


class _NodeRecompute:
    """Stores landed readings and hands the meters of each batch to a recompute.

    Rows go to one folder partitioned by a hash bucket of the meter id and by
    the write attempt; a commit record names the attempt of each micro-batch.
    A micro-batch reads back only the buckets of the meters it changed, and
    only committed attempts, so a replayed batch is never stored twice.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.log = CommitLog(spark, f"{root}/readings")
        self.data = f"{root}/readings/rows"
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.lit(self.buckets)).cast("int")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's rows once."""
        if not _committed(self.log, batch_id):
            attempt = uuid.uuid4().hex
            rows = batch.withColumn("_nb", self._bucket()).withColumn("_attempt", F.lit(attempt))
            rows.write.mode("append").partitionBy("_nb", "_attempt").parquet(self.data)
            self.log.commit(batch_id, attempt, str(batch_id))

    def rows(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows, on request only those of batches before one or of some hash buckets."""
        attempts = sorted({r["data"] for r in self._one_per_batch() if before is None or r["step"] < before})
        stored = self.spark.read.schema(READINGS_SCHEMA + ", _nb int, _attempt string").parquet(self.data)
        stored = stored.where(F.col("_attempt").isin(attempts))
        if buckets is not None:
            stored = stored.where(F.col("_nb").isin(buckets))
        return stored.drop("_nb", "_attempt")

    def of_meters(self, batch: DataFrame) -> DataFrame:
        """All stored rows of the batch's meters."""
        # At most `buckets` values, one per touched hash bucket.
        touched = [r[0] for r in batch.select(self._bucket().alias("_nb")).distinct().collect()]
        return self.rows(buckets=touched).join(batch.select("node").distinct(), "node", "left_semi")

    def _one_per_batch(self) -> list[dict]:
        seen: dict[str, dict] = {}
        for r in self.log.records():
            seen.setdefault(r["batch"], r)
        return list(seen.values())


class _Summary:
    """A stored summary of the readings, of which a batch replaces only the records of its own ``key`` values.

    ``make`` summarises raw readings that carry ``key``, whose values mostly belong to
    one batch. Earlier readings are taken again only for those that do not.
    """

    def __init__(self, store: _NodeRecompute, root: str, key: tuple[str, Column], make: Callable[[DataFrame], DataFrame]):
        self.store, self.make = store, make
        self.log = CommitLog(store.spark, root)
        self.key = ["node", key[0]]
        self.bucket = key

    def table(self) -> DataFrame:
        return self.store.spark.read.parquet(self.log.last()["data"])

    def update(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The summary of all readings up to this batch, which the store must hold."""
        if _committed(self.log, batch_id):
            return self.table()
        out = self.log.new_data_dir(batch_id)
        if self.log.last() is None:
            self.make(self.store.rows().withColumn(*self.bucket)).write.parquet(out)
        else:
            known, rows = self.table(), batch.withColumn(*self.bucket)
            touched = rows.select(*self.key).distinct()
            # Few as a rule. Read back from a file their size is known, so Spark need not shuffle the earlier rows.
            known.select(*self.key).join(touched, self.key, "left_semi").write.parquet(f"{out}-again")
            again = self.store.spark.read.parquet(f"{out}-again")
            earlier = self.store.rows(before=batch_id).withColumn(*self.bucket).join(again, self.key, "left_semi")
            fresh = self.make(earlier.unionByName(rows))
            known.join(again, self.key, "left_anti").unionByName(fresh).write.parquet(out)
        self.log.commit(batch_id, out, str(batch_id))
        return self.table()


def stream_node_report(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Keeps the per-meter quality report current, replacing the rows of changed meters.

    Two stored summaries carry what the report needs, one by day and one by range of
    ``seq``, so a batch summarises its own readings and doesn't go through a meter's
    whole history.
    """
    use_wall_clock(spark)
    store = _NodeRecompute(spark, root)
    log = CommitLog(spark, f"{root}/report")
    days = _Summary(store, f"{root}/days", (DAY, day_bucket("ts")), lambda rows: day_summary.day_summaries(clean_ops.clean_readings(rows)))
    ranges = _Summary(store, f"{root}/ranges", ("range", seq_bucket("seq")), values.negative_ranges)
    schema = report.REPORT_SCHEMA

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _committed(log, batch_id):
            return
        store.append(batch, batch_id)
        out = log.new_data_dir(batch_id)
        batch.select("node").where("node is not null").distinct().write.parquet(f"{out}-nodes")
        nodes = spark.read.parquet(f"{out}-nodes")
        own = lambda rows: rows.join(nodes, "node", "left_semi")
        fresh = report.report_from_days(
            nodes,
            clean_ops.clean_readings(store.rows()),
            own(days.update(batch, batch_id)),
            values.merged_negatives(own(ranges.update(batch, batch_id))),
        )
        stored = _latest_table(spark, log, schema)
        stored.join(nodes, "node", "left_anti").unionByName(fresh).write.parquet(out)
        log.commit(batch_id, out, str(batch_id))

    _run(read_landing(spark, landing, files_per_trigger), root, merge)
    return _latest_table(spark, log, schema)


def stream_quality_alerts(
    spark: SparkSession, landing: str, root: str, longer_than: int = 6, files_per_trigger: int = 1
) -> DataFrame:
    """Raises negative-value and extended-zero alerts from the live feed.

    A zero-run alert is recomputed with its meter whenever rows for the meter
    arrive, so a run split by a late row loses its alert.
    """
    use_wall_clock(spark)
    store = _NodeRecompute(spark, root)
    log = CommitLog(spark, f"{root}/alerts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _committed(log, batch_id):
            return
        store.append(batch, batch_id)
        rows = store.of_meters(batch)
        clean = clean_ops.clean_readings(rows)
        negatives = clean.where(F.col("kwh") < 0).select(
            F.lit("negative_value").alias("alert_type"), "seq", "node", "ts"
        )
        runs = zeros.zero_run_segments(clean).where(F.col("rows") > longer_than).select(
            F.lit("extended_zero").alias("alert_type"), F.col("first_seq").alias("seq"), "node",
            F.col("run_start").alias("ts"),
        )
        fresh = negatives.unionByName(runs)
        stored = _latest_table(spark, log, ALERT_SCHEMA)
        table = stored.join(batch.select("node").distinct(), "node", "left_anti").unionByName(fresh)
        out = log.new_data_dir(batch_id)
        table.write.parquet(out)
        log.commit(batch_id, out, str(batch_id))

    _run(read_landing(spark, landing, files_per_trigger), root, merge)
    return _latest_table(spark, log, ALERT_SCHEMA)


def stream_silent_meters(
    spark: SparkSession, landing: str, root: str, cadence: DataFrame, files_per_trigger: int = 1
) -> DataFrame:
    """Raises an alert while a meter is silent for longer than usual, and closes it when the meter reports again.

    ``cadence`` gives each meter's usual spacing; the limits drawn from it are stored
    at the first start and stay the same after restarts. Each micro-batch merges its
    signs of life into the stored spans, which have one row per meter and silence, and
    publishes the alerts as of the newest arrival. Readings themselves aren't kept.
    """
    use_wall_clock(spark)
    known, log = CommitLog(spark, f"{root}/limits"), CommitLog(spark, f"{root}/silences")
    if known.last() is None:
        path = known.new_data_dir(0)
        silence.silence_limits(cadence).write.parquet(path)
        known.commit(0, path, "limits")
    limits = spark.read.parquet(known.last()["data"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _committed(log, batch_id):
            return
        spans, last = silence.signs_of_life(batch, limits), log.last()
        if last is not None:
            spans = silence.merged_spans(spans.unionByName(spark.read.parquet(f"{last['data']}/spans")))
        out = log.new_data_dir(batch_id)
        spans.write.parquet(f"{out}/spans")
        silence.silences(spark.read.parquet(f"{out}/spans")).write.parquet(f"{out}/alerts")
        log.commit(batch_id, out, str(batch_id))

    _run(read_landing(spark, landing, files_per_trigger), root, merge)
    last = log.last()
    if last is None:
        return silence.silences(spark.createDataFrame([], silence.SPAN_SCHEMA))
    return spark.read.parquet(f"{last['data']}/alerts")
