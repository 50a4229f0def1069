"""Time scope of an analysis: the lookback filter, the overall time span, the
lookback choices the data supports, and row counts before and after the lookback.

Each table anchors its lookback at its own newest event. That maximum is
computed first (one aggregation over the time column, a single value back) and
the filter then compares with a literal, so the Parquet reader receives it as a
pushed filter and skips row groups whose times lie entirely before the cutoff.
There is no join, and nothing is broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.formats import lookback_label
from loglens.functions.times import ntz_micros
from loglens.sources.tables import SOURCE_NAMES, Logs

LOOKBACK_STEPS = 15
FULL = "Full"


def ntz_literal(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no time zone is involved."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def newest_time(df: DataFrame) -> dt.datetime | None:
    """The table's newest event time (None when it has none)."""
    return df.agg(F.max("ts")).first()[0]


def lookback_cutoff(df: DataFrame, minutes: int) -> Column:
    """``max(ts) - minutes`` of ``df`` itself, as a literal."""
    newest = newest_time(df)
    return ntz_literal(None if newest is None else newest - dt.timedelta(minutes=int(minutes)))


def last_window(df: DataFrame, minutes: int | None) -> DataFrame:
    """Rows with ``ts >= max(ts) - minutes``; null times drop out. ``None`` (Full)
    returns every row, null times included."""
    if minutes is None:
        return df
    return df.filter(F.col("ts") >= lookback_cutoff(df, minutes))


def last_window_logs(logs: Logs, minutes: int | None) -> Logs:
    """The lookback applied to each table with its own anchor."""
    return logs.map(lambda _name, df: last_window(df, minutes))


def last_window_ids(logs: Logs, minutes: int | None) -> DataFrame:
    """The kept rows of all four tables as (source, id); copies stay separate rows."""
    parts = [
        last_window(df, minutes).select(F.lit(SOURCE_NAMES[name]).alias("source"),
                                        F.col("alert_id" if name == "malware_alert" else "log_id").alias("id"))
        for name, df in logs.tables().items()
    ]
    return reduce(DataFrame.unionByName, parts)


def source_counts(logs: Logs, minutes: int | None) -> DataFrame:
    """Per source: all rows and rows inside the lookback; one aggregation per table."""
    parts = []
    for name, df in logs.tables().items():
        in_window = (F.count(F.lit(1)) if minutes is None
                     else F.count_if(F.col("ts") >= lookback_cutoff(df, minutes)))
        parts.append(df.agg(F.lit(SOURCE_NAMES[name]).alias("source"),
                            F.count(F.lit(1)).alias("loaded"), in_window.alias("in_window")))
    return reduce(DataFrame.unionByName, parts)


def time_bounds(logs: Logs) -> DataFrame:
    """One row: earliest and latest event time over all four logs and the span in
    fractional minutes, at least 1. Each table is reduced to its own min/max first."""
    per_table = reduce(
        DataFrame.unionByName,
        [df.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")) for df in logs.tables().values()],
    )
    bounds = per_table.agg(F.min("lo").alias("min_ts"), F.max("hi").alias("max_ts"))
    span = (ntz_micros(F.col("max_ts")) - ntz_micros(F.col("min_ts"))) / F.lit(60_000_000.0)
    return bounds.withColumn("total_minutes", F.coalesce(F.greatest(F.lit(1.0), span), F.lit(1.0)))


def lookback_windows(logs: Logs, steps: int = LOOKBACK_STEPS) -> DataFrame:
    """The lookbacks the data supports: ``floor(i * T / steps)`` minutes for
    i = 1 .. steps-1 (zeros and repeats skipped), labelled like ``Last 1d 2h 5m``,
    then ``Full`` with null minutes. Columns: label, minutes, ordinal."""
    return lookback_windows_from_bounds(time_bounds(logs), steps)


def lookback_windows_from_bounds(bounds: DataFrame, steps: int = LOOKBACK_STEPS) -> DataFrame:
    spark: SparkSession = bounds.sparkSession
    has_time = F.col("min_ts").isNotNull()
    candidates = (
        bounds.filter(has_time)
        .select("total_minutes", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("i"))
        .select("i", F.floor(F.col("i") * F.col("total_minutes") / F.lit(float(steps))).cast("bigint").alias("minutes"))
        .filter(F.col("minutes") > 0)
        .groupBy("minutes")
        .agg(F.min("i").alias("i"))
    )
    # at most steps-1 rows: the window below ranks a tiny table
    ranked = candidates.select(
        lookback_label(F.col("minutes")).alias("label"),
        "minutes",
        F.row_number().over(Window.orderBy("i")).cast("int").alias("ordinal"),
    )
    full = spark.range(1).select(
        F.lit(FULL).alias("label"), F.lit(None).cast("bigint").alias("minutes"),
        (F.lit(1) + F.coalesce(ranked.agg(F.count(F.lit(1))).scalar(), F.lit(0))).cast("int").alias("ordinal"),
    )
    return ranked.unionByName(full)


LAST_WINDOW_FILTER_SQL = r"""
SELECT 'firewall' AS source, log_id AS id FROM fw_log
 WHERE ts >= (SELECT max(ts) FROM fw_log) - INTERVAL 1440 MINUTE
UNION ALL SELECT 'auth', log_id FROM auth_log
 WHERE ts >= (SELECT max(ts) FROM auth_log) - INTERVAL 1440 MINUTE
UNION ALL SELECT 'dns', log_id FROM dns_log
 WHERE ts >= (SELECT max(ts) FROM dns_log) - INTERVAL 1440 MINUTE
UNION ALL SELECT 'malware', alert_id FROM malware_alert
 WHERE ts >= (SELECT max(ts) FROM malware_alert) - INTERVAL 1440 MINUTE
"""

SOURCE_COUNTS_SQL = r"""
SELECT 'firewall' AS source, CAST(count(*) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM fw_log) - INTERVAL 1440 MINUTE) AS BIGINT) AS in_window
FROM fw_log
UNION ALL SELECT 'auth', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM auth_log) - INTERVAL 1440 MINUTE) AS BIGINT) FROM auth_log
UNION ALL SELECT 'dns', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM dns_log) - INTERVAL 1440 MINUTE) AS BIGINT) FROM dns_log
UNION ALL SELECT 'malware', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM malware_alert) - INTERVAL 1440 MINUTE) AS BIGINT)
FROM malware_alert
"""

TIME_BOUNDS_SQL = r"""
WITH t AS (SELECT ts FROM fw_log UNION ALL SELECT ts FROM auth_log
           UNION ALL SELECT ts FROM dns_log UNION ALL SELECT ts FROM malware_alert)
SELECT min(ts) AS min_ts, max(ts) AS max_ts,
       coalesce(greatest(1.0, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0), 1.0)::DOUBLE
         AS total_minutes
FROM t
"""

LOOKBACK_WINDOWS_SQL = r"""
WITH t AS (SELECT ts FROM fw_log UNION ALL SELECT ts FROM auth_log
           UNION ALL SELECT ts FROM dns_log UNION ALL SELECT ts FROM malware_alert),
b AS (SELECT min(ts) AS mn,
             coalesce(greatest(1.0, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0), 1.0)::DOUBLE AS span
      FROM t),
c AS (SELECT r.i, CAST(floor(r.i * span / 15.0) AS BIGINT) AS minutes FROM b, range(1, 15) AS r(i)
      WHERE mn IS NOT NULL),
d AS (SELECT minutes, min(i) AS i FROM c WHERE minutes > 0 GROUP BY minutes),
l AS (SELECT 'Last ' || concat_ws(' ',
               CASE WHEN minutes // 1440 > 0 THEN (minutes // 1440) || 'd' END,
               CASE WHEN (minutes % 1440) // 60 > 0 THEN ((minutes % 1440) // 60) || 'h' END,
               CASE WHEN minutes % 60 > 0 OR minutes < 60 THEN (minutes % 60) || 'm' END) AS label,
             minutes, CAST(row_number() OVER (ORDER BY i) AS INTEGER) AS ordinal
      FROM d)
SELECT label, minutes, ordinal FROM l
UNION ALL SELECT 'Full', NULL::BIGINT, CAST((SELECT count(*) FROM l) + 1 AS INTEGER)
"""
