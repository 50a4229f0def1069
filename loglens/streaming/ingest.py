"""Incremental upload ingest and the live dashboard.

Upload ingest: uploaded files arrive as Parquet files of raw lines (each upload
whole inside one arriving file). Every micro-batch runs the batch ingest of
``sources.uploads`` on its lines and appends, under ``batch_id=N`` folders, the
facts per file, the canonical rows, the four canonical logs and the quarantined
files. A repeated batch is skipped, so a restart loses no file and loads none twice.

Live dashboard: the four logs arrive as files; every batch appends its rows to
per-log stores and then rewrites the dashboard snapshot over the stores (the
lookback bounds what each refresh reads).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans import snapshot
from loglens.sources.tables import AUTH, DNS, FIREWALL, MALWARE, SCHEMAS, UPLOADS, Logs
from loglens.sources.uploads import CANONICAL_SCHEMA, CATEGORIES, Uploads, category_table
from loglens.streaming.common import (
    StreamRun,
    batch_committed,
    log_stream,
    read_batches,
    run_until_drained,
    table_glob,
    write_batch,
)


def start_log_ingest(spark: SparkSession, source: str, run: StreamRun, max_files_per_trigger: int | None = None) -> None:
    rows_out, quarantine_out = run.out("rows"), run.out("quarantine")

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, rows_out, batch_id):
            return
        batch.persist()
        canonical = None
        try:
            batch.count()  # reads the files once, before several stages ask for the lines at a time
            up = Uploads(batch)
            # a fresh folder per attempt
            up.store_files(f"{run.out('files')}/batch_id={batch_id}/attempt-{uuid.uuid4().hex[:8]}")
            write_batch(up.rejected, quarantine_out, batch_id)
            canonical = up.canonical.persist()
            canonical.count()  # parses the lines once for the five writes below, which no longer need them
            batch.unpersist()
            for category in CATEGORIES:
                write_batch(category_table(canonical, category), run.out(category), batch_id)
            # written last: its commit marks the whole batch as loaded
            write_batch(canonical, rows_out, batch_id)
        finally:
            batch.unpersist()
            if canonical is not None:
                canonical.unpersist()

    stream = log_stream(spark, source, UPLOADS, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(load)
    run_until_drained(writer)


def read_log_ingest(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Every loaded line, as the batch union of upload files returns it."""
    return read_batches(spark, run.out("rows"), CANONICAL_SCHEMA).drop("batch_id")


def stream_log_ingest(spark: SparkSession, log_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_log_ingest")
    start_log_ingest(spark, table_glob(log_dir, UPLOADS), run)
    return read_log_ingest(spark, run)


# live dashboard

LOG_KEYS = {"fw": FIREWALL, "auth": AUTH, "dns": DNS, "mal": MALWARE}


def start_dashboard(spark: SparkSession, sources: dict[str, str], run: StreamRun,
                    minutes: int | None = snapshot.DEFAULT_LOOKBACK_MINUTES,
                    max_files_per_trigger: int | None = None) -> None:
    """One stream over all four logs (each row tagged with its log); each batch
    appends to the stores, then refreshes every panel into ``snapshots/batch_id=N``."""
    tagged = [
        log_stream(spark, sources[k], name, max_files_per_trigger)
        .select(F.lit(k).alias("log"), F.struct("*").alias(k))
        for k, name in LOG_KEYS.items()
    ]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        for k in LOG_KEYS:
            write_batch(batch.filter(F.col("log") == k).select(f"{k}.*"), run.out(f"store/{k}"), batch_id)
        if not batch_committed(spark, run.out("snapshots"), batch_id):
            stores = {k: read_batches(spark, run.out(f"store/{k}"), SCHEMAS[name]).drop("batch_id")
                      for k, name in LOG_KEYS.items()}
            logs = Logs(stores["fw"], stores["auth"], stores["dns"], stores["mal"])
            # a fresh panel folder per attempt; the headline commit publishes it
            panels = f"{run.out('panels')}/batch_id={batch_id}/attempt-{uuid.uuid4().hex[:8]}"
            headline = snapshot.write_snapshot(logs, minutes, panels)
            write_batch(headline.withColumn("panels", F.lit(panels)), run.out("snapshots"), batch_id)

    writer = stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(refresh)
    run_until_drained(writer)


HEADLINE_SCHEMA = ("score INT, level STRING, total_events BIGINT, blocked BIGINT, failed_logins BIGINT, "
                   "fail_pct DOUBLE, malware_hits BIGINT, suspicious_dns BIGINT, panels STRING")


def read_dashboard(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The headline row of the latest refresh, with the folder holding its panels."""
    rows = read_batches(spark, run.out("snapshots"), HEADLINE_SCHEMA)
    latest = rows.agg(F.max("batch_id")).scalar()
    return rows.filter(F.col("batch_id") == latest).drop("batch_id")


def stream_security_snapshot(spark: SparkSession, log_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_security_snapshot")
    start_dashboard(spark, {k: table_glob(log_dir, name) for k, name in LOG_KEYS.items()}, run)
    return read_dashboard(spark, run)
