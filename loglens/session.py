"""Session helpers: building a session for the command line, and the shared work
folder where jobs write their outputs, checkpoints and lineage cuts."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def build_session(
    app_name: str = "loglens", master: str | None = None, work_dir: str | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for: AQE on (coalescing,
    skew-join splitting), UTC session zone, no web UI.

    ``work_dir`` is the folder for job outputs and checkpoints. On a cluster it
    must be on storage that every executor reaches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if work_dir:
        builder = builder.config(CHECKPOINT_CONF, work_dir)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else a folder inside
    the session's warehouse, which driver and executors share as well."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(WAREHOUSE_CONF).rstrip("/") + "/loglens-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``; runs sort by time."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime(now // 10**9))
    return f"{work_root(spark)}/{job}/run-{stamp}-{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"
