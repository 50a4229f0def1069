"""One stored event table over all four logs, laid out by source and day.

Re-sent copies are dropped and missing event times repaired, so that later jobs read a day
of one log without scanning the others. One shuffle serves both: rows go to their source,
day and file, where copies, which are equal rows, meet. Days are cut into files of bounded
size and files are dealt to tasks by their rows, so a task stays small however large a day is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.windowing import ntz_literal
from loglens.session import new_run_dir, work_root
from loglens.sources.published import publish
from loglens.sources.tables import ID_COLUMNS, MALWARE, SOURCE_NAMES, Logs, read_logs

UNSET_CLOCK = dt.datetime(1970, 1, 1)
ROWS_PER_FILE = 1_000_000
EVENT_STORE = "event_store/current"


def stacked_events(logs: Logs) -> DataFrame:
    """The rows of all logs with all their columns, plus ``source``, ``event_time``,
    ``repaired`` and ``day``. The event time is ``ts``, or the time of receipt where ``ts`` is
    missing or the sensor's clock was never set. Alerts have no time of receipt."""
    parts = []
    for name, df in logs.tables().items():
        unset = F.lit(False) if name == MALWARE else F.col("ts").isNull() | (F.col("ts") == ntz_literal(UNSET_CLOCK))
        time = F.col("ts") if name == MALWARE else F.when(unset, F.col("received")).otherwise(F.col("ts"))
        parts.append(df.withColumnRenamed(ID_COLUMNS[name], "log_id").withColumns(
            {"source": F.lit(SOURCE_NAMES[name]), "event_time": time, "repaired": unset}))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return events.withColumn("day", F.to_date("event_time"))


def deal_events(events: DataFrame, received: DataFrame) -> DataFrame:
    """Adds ``_file``, which part of its source and day a row belongs to, and moves each such
    file to one task. ``received`` has the number of rows per source and day. A task gets the
    files that start within its share of all rows, counted in their order, so fewer than
    ``2 * ROWS_PER_FILE`` rows if copies are few. Only the small table is broadcast."""
    total = received.agg(F.sum("received")).first()[0] or 0
    share = min(ROWS_PER_FILE, total // events.sparkSession.sparkContext.defaultParallelism + 1)
    before = F.sum("received").over(Window.orderBy("source", "day")) - F.col("received")
    files = received.select(F.col("source").alias("_source"), F.col("day").alias("_day"), F.col("received").alias("_rows"),
                            before.alias("_before"), F.ceil(F.col("received") / ROWS_PER_FILE).alias("_files"))
    same_day = (F.col("source") == F.col("_source")) & F.col("day").eqNullSafe(F.col("_day"))
    start = F.col("_before") + F.expr("_file * _rows div _files")
    return (
        events.join(F.broadcast(files), same_day)
        .withColumn("_file", F.pmod(F.xxhash64("log_id"), F.col("_files")))
        .withColumn("_task", F.floor(start / share).cast("int"))
        .drop("_source", "_day", "_rows", "_before", "_files")
        .repartitionById(total // share + 1, "_task")
    )


def write_events(events: DataFrame, received: DataFrame, path: str) -> None:
    """Writes ``events`` without copies, by source and day."""
    copy = F.row_number().over(Window.partitionBy("source", "day", "_file", "_task", "log_id").orderBy("log_id"))
    (deal_events(events, received)
     .withColumn("_copy", copy).filter("_copy = 1").drop("_copy", "_file", "_task")
     .write.mode("errorifexists").partitionBy("source", "day").parquet(path))


def read_events(spark: SparkSession, place: str | None = None) -> DataFrame:
    """The stored events, by default those that ``build_event_store`` last published."""
    return spark.read.parquet(place or f"{work_root(spark)}/{EVENT_STORE}")


def build_event_store(spark: SparkSession, log_dir: str, place: str | None = None) -> DataFrame:
    """Writes the event table and publishes it at ``place``, where it replaces the one of an
    earlier run. Returns per source and day: the events kept, the copies left out and the
    events whose time was repaired."""
    run_dir = new_run_dir(spark, "event_store")
    events = stacked_events(read_logs(spark, log_dir))
    events.groupBy("source", "day").agg(F.count(F.lit(1)).alias("received")).write.parquet(f"{run_dir}/received")
    received = spark.read.parquet(f"{run_dir}/received")
    write_events(events, received, f"{run_dir}/events")
    kept = spark.read.parquet(f"{run_dir}/events").groupBy(F.col("source").alias("s"), F.col("day").cast("date").alias("d")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("repaired").alias("repaired"))
    joined = received.join(kept, (F.col("source") == F.col("s")) & F.col("day").eqNullSafe(F.col("d")))
    joined.select(
        "source", "day", "events", (F.col("received") - F.col("events")).alias("copies"), "repaired",
    ).write.parquet(f"{run_dir}/summary")
    publish(spark, f"{run_dir}/events", place or f"{work_root(spark)}/{EVENT_STORE}")
    return spark.read.parquet(f"{run_dir}/summary")


BUILD_EVENT_STORE_SQL = r"""
WITH e AS (
  SELECT 'firewall' AS source, log_id, ts, received FROM fw_log
  UNION ALL SELECT 'auth', log_id, ts, received FROM auth_log
  UNION ALL SELECT 'dns', log_id, ts, received FROM dns_log
  UNION ALL SELECT 'malware', alert_id, ts, NULL FROM malware_alert),
r AS (SELECT *, source <> 'malware' AND (ts IS NULL OR ts = TIMESTAMP '1970-01-01') AS repaired FROM e)
SELECT source, CAST(CASE WHEN repaired THEN received ELSE ts END AS DATE) AS day,
       count(DISTINCT log_id) AS events, count(*) - count(DISTINCT log_id) AS copies,
       count(DISTINCT log_id) FILTER (WHERE repaired) AS repaired
FROM r GROUP BY 1, 2
"""
