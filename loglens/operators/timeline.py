"""Event counts in fixed time buckets.

Buckets are aligned to 1970-01-01 00:00:00, closed at the start and labelled by
it. Dense series emit every bucket between a source's first and last one with 0
for empty buckets: each occupied bucket is followed by the empty ones up to the next
occupied one, so a log is read once and nothing is joined. One stray 1970 timestamp
stretches the range over decades (millions of buckets), so long gaps are cut into
chunks of 4096 buckets, spread over tasks and filled there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.times import ntz_micros
from loglens.sources.tables import Logs

CHUNK = 4096


def epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ; independent of the session time zone."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


TIMELINE_SOURCES = (("Firewall", "fw"), ("Auth", "auth"), ("DNS", "dns"))


def bucket_index(ts: Column, minutes: int) -> Column:
    """Whole buckets of ``minutes`` since the epoch (floor, so earlier times are negative)."""
    return F.floor(ntz_micros(ts) / F.lit(minutes * 60_000_000)).cast("bigint")


def bucket_start(index: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", index * F.lit(minutes), epoch())


def bucket_counts(df: DataFrame, minutes: int, keys: list[str] | None = None) -> DataFrame:
    """Sparse counts per bucket index (and ``keys``) of rows with a time."""
    keys = keys or []
    return (
        df.filter(F.col("ts").isNotNull())
        .groupBy(*keys, bucket_index(F.col("ts"), minutes).alias("idx"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def dense_counts(df: DataFrame, minutes: int, key: str = "source") -> DataFrame:
    """Dense counts per ``key`` and bucket: every bucket from that key's first to its
    last, empty ones with 0. Input: ``key`` and ``ts``. Output: key, bucket, events."""
    # a row per occupied bucket reaches this window
    following = F.lead("idx").over(Window.partitionBy(key).orderBy("idx"))
    counts = bucket_counts(df, minutes, [key]).withColumn("last", F.coalesce(following - 1, F.col("idx")))
    # An explicit partition count: adaptive execution would otherwise coalesce the
    # few small chunk rows into one task, which would then generate every bucket.
    spread = max(8, 2 * df.sparkSession.sparkContext.defaultParallelism)
    chunks = (
        counts.withColumn("start", F.explode(F.sequence("idx", "last", F.lit(CHUNK).cast("bigint"))))
        .repartition(spread, key, "start")
    )
    filled = chunks.withColumn(
        "at", F.explode(F.sequence("start", F.least(F.col("last"), F.col("start") + (CHUNK - 1)))))
    return filled.select(
        key, bucket_start(F.col("at"), minutes).alias("bucket"),
        F.when(F.col("at") == F.col("idx"), F.col("events")).otherwise(0).cast("bigint").alias("events"))


def stacked_sources(logs: Logs) -> DataFrame:
    """Firewall, auth and DNS times stacked with a source label; malware is not part of it."""
    return reduce(
        DataFrame.unionByName,
        [getattr(logs, attr).select(F.lit(label).alias("source"), "ts") for label, attr in TIMELINE_SOURCES],
    )


def event_timeline(logs: Logs, minutes: int = 5) -> DataFrame:
    """Dense per-source counts for firewall, auth and DNS."""
    return dense_counts(stacked_sources(logs), minutes)


def volume(df: DataFrame, minutes: int, name: str) -> DataFrame:
    """Dense counts of one log: bucket and ``name``."""
    one = df.select(F.lit("all").alias("source"), "ts")
    return dense_counts(one, minutes).select("bucket", F.col("events").alias(name))


def firewall_volume(fw: DataFrame, minutes: int = 10) -> DataFrame:
    return volume(fw, minutes, "events")


def dns_volume(dns: DataFrame, minutes: int = 10) -> DataFrame:
    return volume(dns, minutes, "queries")


AUTH_SERIES = (("Success", r"(?i)success"), ("Failed Login", r"(?i)failed login"))


def auth_volume(auth: DataFrame, minutes: int = 15) -> DataFrame:
    """Sparse counts per bucket and raw action text, each assigned to the series
    whose name it contains ignoring case (both, one or none). Actions are not summed
    within a series. Output: bucket, series, action, events."""
    counts = (
        auth.filter(F.col("ts").isNotNull() & F.col("action").isNotNull())
        .groupBy(bucket_index(F.col("ts"), minutes).alias("idx"), "action")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    series = F.filter(
        F.array(*[F.when(F.col("action").rlike(p), F.lit(name)) for name, p in AUTH_SERIES]),
        lambda s: s.isNotNull(),
    )
    return counts.select(
        bucket_start(F.col("idx"), minutes).alias("bucket"),
        F.explode(series).alias("series"),
        "action",
        "events",
    )


def _dense_sql(table: str, minutes: int, name: str) -> str:
    step = minutes * 60_000_000
    return f"""
WITH c AS (SELECT CAST(floor(epoch_us(ts) / {step}) AS BIGINT) AS idx, count(*) AS n
           FROM {table} WHERE ts IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(idx) FROM c), (SELECT max(idx) FROM c) + 1)) AS idx)
SELECT make_timestamp(g.idx * {step}) ::TIMESTAMP AS bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS {name}
FROM g LEFT JOIN c USING (idx)
"""


FIREWALL_VOLUME_SQL = _dense_sql("fw_log", 10, "events")
DNS_VOLUME_SQL = _dense_sql("dns_log", 10, "queries")

EVENT_TIMELINE_SQL = r"""
WITH s AS (SELECT 'Firewall' AS source, ts FROM fw_log UNION ALL SELECT 'Auth', ts FROM auth_log
           UNION ALL SELECT 'DNS', ts FROM dns_log),
c AS (SELECT source, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS idx, count(*) AS n
      FROM s WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT source, min(idx) AS lo, max(idx) AS hi FROM c GROUP BY source),
g AS (SELECT source, unnest(range(lo, hi + 1)) AS idx FROM r)
SELECT g.source, make_timestamp(g.idx * 300000000)::TIMESTAMP AS bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS events
FROM g LEFT JOIN c USING (source, idx)
"""

AUTH_VOLUME_SQL = r"""
WITH c AS (SELECT CAST(floor(epoch_us(ts) / 900000000) AS BIGINT) AS idx, action, count(*) AS n
           FROM auth_log WHERE ts IS NOT NULL AND action IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(idx * 900000000)::TIMESTAMP AS bucket, 'Success' AS series, action, CAST(n AS BIGINT) AS events
FROM c WHERE regexp_matches(action, 'success', 'i')
UNION ALL
SELECT make_timestamp(idx * 900000000)::TIMESTAMP, 'Failed Login', action, CAST(n AS BIGINT)
FROM c WHERE regexp_matches(action, 'failed login', 'i')
"""
