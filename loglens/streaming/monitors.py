"""Live monitors over arriving log files.

Each job has two halves: ``start_*`` runs the stream against a ``StreamRun``
(checkpoint + output folder; reuse it to resume after a stop) and ``read_*``
returns the current result from what the stream has written. The ``(spark,
log_dir)`` functions at the bottom run a job over a log folder until its input
is drained and return the result.

- timeline: five-minute counts per source, a keyed streaming aggregate in update
  mode; no watermark, so late records still count;
- threat score: one streaming aggregate per (source, address), complete mode,
  scored after every batch;
- brute-force alerts: failures per address as a streaming aggregate; an address is
  written to the alert table once, when its failures reach the threshold, and its
  total is kept up to date in a second table;
- suspicious DNS: a filter appended to a Parquet alert table (exactly once via
  the file sink's log);
- moving window: every batch's rows persisted, plus the newest time seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    has_suspicious_tld,
    is_blocked,
    is_blocklisted,
    is_external,
    is_failure_broad,
    is_suspicious_domain,
)
from loglens.operators import scoring
from loglens.operators.timeline import TIMELINE_SOURCES, bucket_index, bucket_start
from loglens.sources.tables import AUTH, DNS, DNS_SCHEMA, FIREWALL, MALWARE
from loglens.streaming.common import (
    StreamRun,
    batch_dir,
    log_stream,
    read_batches,
    run_until_drained,
    table_glob,
    write_batch,
)

TABLE_OF = {"fw": FIREWALL, "auth": AUTH, "dns": DNS}


# live timeline

def start_timeline(spark: SparkSession, sources: dict[str, str], run: StreamRun, minutes: int = 5,
                   max_files_per_trigger: int | None = None) -> None:
    """``sources`` maps fw/auth/dns to their file locations."""
    streams = [
        log_stream(spark, sources[attr], TABLE_OF[attr], max_files_per_trigger).select(F.lit(label).alias("source"), "ts")
        for label, attr in TIMELINE_SOURCES
    ]
    counts = (
        reduce(DataFrame.unionByName, streams)
        .filter(F.col("ts").isNotNull())
        .groupBy("source", bucket_index(F.col("ts"), minutes).alias("idx"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    out = run.out("timeline")
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)))
    run_until_drained(writer)


def read_timeline(spark: SparkSession, run: StreamRun, minutes: int = 5) -> DataFrame:
    """source, bucket, events: each bucket's latest count."""
    updates = read_batches(spark, run.out("timeline"), "source STRING, idx BIGINT, events BIGINT")
    return updates.groupBy("source", "idx").agg(F.max_by("events", "batch_id").alias("events")).select(
        "source", bucket_start(F.col("idx"), minutes).alias("bucket"), "events")


# live threat score

COUNTER_SCHEMA = "source STRING, key STRING, rows BIGINT, flag_a BIGINT, flag_b BIGINT"


def counter_rows(fw: DataFrame, auth: DataFrame, dns: DataFrame, mal: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every log row as (source, key, rows, flag_a, flag_b): the key is the
    address where the score needs per-address counts (external firewall
    sources, authentication sources), else null."""
    one = F.lit(1).cast("bigint")

    def flag(c):
        return F.when(c, one).otherwise(F.lit(0).cast("bigint"))

    parts = [
        fw.select(F.lit("fw").alias("source"), F.when(is_external("src_ip", rules), F.col("src_ip")).alias("key"),
                  one.alias("rows"), flag(is_blocked("action", rules)).alias("flag_a"), F.lit(0).cast("bigint").alias("flag_b")),
        auth.select(F.lit("auth").alias("source"), F.col("src_ip").alias("key"), one.alias("rows"),
                    flag(is_failure_broad("action", rules)).alias("flag_a"), F.lit(0).cast("bigint").alias("flag_b")),
        dns.select(F.lit("dns").alias("source"), F.lit(None).cast("string").alias("key"), one.alias("rows"),
                   flag(is_blocklisted("domain", rules)).alias("flag_a"), flag(has_suspicious_tld("domain", rules)).alias("flag_b")),
        mal.select(F.lit("mal").alias("source"), F.lit(None).cast("string").alias("key"), one.alias("rows"),
                   F.lit(0).cast("bigint").alias("flag_a"), F.lit(0).cast("bigint").alias("flag_b")),
    ]
    return reduce(DataFrame.unionByName, parts)


def score_from_counters(state: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The score and headline figures from per-(source, key) counters."""
    def total(source, col):
        return F.sum(F.when(F.col("source") == source, F.col(col)).otherwise(0))

    metrics = state.agg(
        F.lit(0).alias(scoring.STAGE),
        total("fw", "rows").alias("fw_rows"), total("fw", "flag_a").alias("blocked"),
        F.count_if((F.col("source") == "fw") & F.col("key").isNotNull()).alias("external_ips"),
        total("auth", "rows").alias("auth_rows"), total("auth", "flag_a").alias("failed_logins"),
        F.count_if((F.col("source") == "auth") & F.col("key").isNotNull()
                   & (F.col("flag_a") >= rules.min_failures)).alias("brute_force_ips"),
        total("dns", "rows").alias("dns_rows"), total("dns", "flag_a").alias("blocklist_hits"),
        total("dns", "flag_b").alias("tld_hits"), total("mal", "rows").alias("malware_rows"),
    ).select(scoring.STAGE, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in scoring.METRICS])
    frame = scoring.with_score(metrics, True, rules)
    return frame.select(
        "score", "level",
        (F.col("fw_rows") + F.col("auth_rows") + F.col("dns_rows") + F.col("malware_rows")).alias("total_events"),
        "blocked", "failed_logins", "fail_pct", F.col("malware_rows").alias("malware_hits"), "suspicious_dns",
        "brute_force_ips", "external_ips",
    )


def start_threat_score(spark: SparkSession, sources: dict[str, str], run: StreamRun,
                       max_files_per_trigger: int | None = None) -> None:
    """``sources`` maps fw/auth/dns/mal to their file locations. After every batch
    the current score row is written as that batch's output."""
    names = {"fw": FIREWALL, "auth": AUTH, "dns": DNS, "mal": MALWARE}
    s = {k: log_stream(spark, sources[k], names[k], max_files_per_trigger) for k in names}
    counters = (counter_rows(s["fw"], s["auth"], s["dns"], s["mal"])
                .groupBy("source", "key")
                .agg(F.sum("rows").alias("rows"), F.sum("flag_a").alias("flag_a"), F.sum("flag_b").alias("flag_b")))
    out = run.out("score")

    def publish(state: DataFrame, batch_id: int) -> None:
        write_batch(score_from_counters(state), out, batch_id)

    writer = (counters.writeStream.outputMode("complete").option("checkpointLocation", run.checkpoint)
              .foreachBatch(publish))
    run_until_drained(writer)


SCORE_ROW_SCHEMA = ("score INT, level STRING, total_events BIGINT, blocked BIGINT, failed_logins BIGINT, "
                    "fail_pct DOUBLE, malware_hits BIGINT, suspicious_dns BIGINT, brute_force_ips BIGINT, "
                    "external_ips BIGINT")


def read_threat_score(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The row published by the latest batch."""
    rows = read_batches(spark, run.out("score"), SCORE_ROW_SCHEMA)
    latest = rows.agg(F.max("batch_id")).scalar()
    return rows.filter(F.col("batch_id") == latest).drop("batch_id")


# brute-force alerts

ALERT_SCHEMA = "src_ip STRING, failures BIGINT"


def start_brute_force_alerts(spark: SparkSession, source: str, run: StreamRun, rules: Rules = DEFAULT_RULES,
                             max_files_per_trigger: int | None = None) -> None:
    """Failures per address are counted before the shuffle and kept in checkpointed
    state. Each batch writes the totals of the addresses it touched that have reached the
    threshold, and alerts those among them that no earlier batch alerted."""
    failures = (log_stream(spark, source, AUTH, max_files_per_trigger)
                .filter(F.col("src_ip").isNotNull() & is_failure_broad("action", rules))
                .groupBy("src_ip").agg(F.count(F.lit(1)).alias("failures")))
    alerts, totals = run.out("alerts"), run.out("totals")

    def publish(touched: DataFrame, batch_id: int) -> None:
        write_batch(touched.filter(F.col("failures") >= rules.min_failures), totals, batch_id)
        reached = spark.read.schema(ALERT_SCHEMA).parquet(batch_dir(totals, batch_id))
        earlier = read_batches(spark, alerts, ALERT_SCHEMA).filter(F.col("batch_id") < batch_id)
        write_batch(reached.join(earlier.select("src_ip"), "src_ip", "left_anti"), alerts, batch_id)

    run_until_drained(failures.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint)
                      .foreachBatch(publish))


def read_brute_force_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """src_ip, failures: every alerted address with its latest failure total."""
    events = read_batches(spark, run.out("totals"), ALERT_SCHEMA)
    return events.groupBy("src_ip").agg(F.max("failures").alias("failures"))


def read_alert_batches(spark: SparkSession, run: StreamRun) -> DataFrame:
    """src_ip, failures, batch_id: the alert table. Each address stands in it once, with the
    batch that raised its alert and its total then."""
    return read_batches(spark, run.out("alerts"), ALERT_SCHEMA)


# suspicious DNS alert table

def start_suspicious_dns(spark: SparkSession, source: str, run: StreamRun, rules: Rules = DEFAULT_RULES,
                         max_files_per_trigger: int | None = None) -> None:
    hits = log_stream(spark, source, DNS, max_files_per_trigger).filter(is_suspicious_domain("domain", rules))
    writer = (hits.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", run.checkpoint).option("path", run.out("alerts")))
    run_until_drained(writer)


def read_suspicious_dns(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(DNS_SCHEMA).parquet(run.out("alerts"))


# moving lookback window

def start_last_window(spark: SparkSession, source: str, run: StreamRun, max_files_per_trigger: int | None = None) -> None:
    """Persists every batch's (log_id, ts) and the newest time seen so far."""
    rows_out, newest_out = run.out("rows"), run.out("newest")

    def persist(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows_out, batch_id)
        before = read_batches(spark, newest_out, "newest TIMESTAMP_NTZ").filter(F.col("batch_id") < batch_id)
        seen = batch.agg(F.max("ts").alias("newest")).unionByName(before.select("newest"))
        write_batch(seen.agg(F.max("newest").alias("newest")), newest_out, batch_id)

    stream = log_stream(spark, source, FIREWALL, max_files_per_trigger).select("log_id", "ts")
    writer = stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(persist)
    run_until_drained(writer)


def read_last_window(spark: SparkSession, run: StreamRun, minutes: int) -> DataFrame:
    """log_id, ts of the rows read so far within ``minutes`` of the newest time seen."""
    newest = read_batches(spark, run.out("newest"), "newest TIMESTAMP_NTZ").agg(F.max("newest")).scalar()
    rows = read_batches(spark, run.out("rows"), "log_id BIGINT, ts TIMESTAMP_NTZ")
    cutoff = newest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)))
    return rows.filter(F.col("ts") >= cutoff).select("log_id", "ts")


# jobs over a log folder

def _sources(log_dir: str, keys: dict[str, str]) -> dict[str, str]:
    return {k: table_glob(log_dir, name) for k, name in keys.items()}


def stream_event_timeline(spark: SparkSession, log_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_event_timeline")
    start_timeline(spark, _sources(log_dir, TABLE_OF), run)
    return read_timeline(spark, run)


def stream_threat_score(spark: SparkSession, log_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_threat_score")
    start_threat_score(spark, _sources(log_dir, {"fw": FIREWALL, "auth": AUTH, "dns": DNS, "mal": MALWARE}), run)
    return read_threat_score(spark, run)


def stream_brute_force_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_brute_force_alerts")
    start_brute_force_alerts(spark, table_glob(log_dir, AUTH), run)
    return read_brute_force_alerts(spark, run)


def stream_suspicious_dns(spark: SparkSession, log_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_suspicious_dns")
    start_suspicious_dns(spark, table_glob(log_dir, DNS), run)
    return read_suspicious_dns(spark, run)


def stream_last_window(spark: SparkSession, log_dir: str, minutes: int = 60) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_last_window")
    start_last_window(spark, table_glob(log_dir, FIREWALL), run)
    return read_last_window(spark, run, minutes)


# DuckDB statements for the final result of each stream once its input is drained.
STREAM_EVENT_TIMELINE_SQL = r"""
WITH s AS (SELECT 'Firewall' AS source, ts FROM fw_log UNION ALL SELECT 'Auth', ts FROM auth_log
           UNION ALL SELECT 'DNS', ts FROM dns_log)
SELECT source, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000)::TIMESTAMP AS bucket,
       CAST(count(*) AS BIGINT) AS events
FROM s WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_BRUTE_FORCE_ALERTS_SQL = r"""
SELECT src_ip, CAST(count(*) AS BIGINT) AS failures FROM auth_log
WHERE src_ip IS NOT NULL AND regexp_matches(action, 'fail|denied', 'i')
GROUP BY src_ip HAVING count(*) >= 5
"""

STREAM_SUSPICIOUS_DNS_SQL = r"""
SELECT * FROM dns_log
WHERE domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz', 'trojan-download.pw', 'botnet-cmd.cn')
   OR regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i')
"""

STREAM_LAST_WINDOW_SQL = r"""
SELECT log_id, ts FROM fw_log WHERE ts >= (SELECT max(ts) FROM fw_log) - INTERVAL 60 MINUTE
"""
