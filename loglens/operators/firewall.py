"""Firewall analytics: address scope, external sources, verdicts, ports and targets.

All counts are over every row, re-sent copies included. Group-bys use Spark's
partial (map-side) aggregation, so one hot scanner address collapses to one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.rules import DEFAULT_RULES, Rules, is_blocked, is_external, is_internal, port_label

FIREWALL_COLUMNS = ["log_id", "ts", "received", "sensor", "src_ip", "src_port", "dst_ip", "dst_port",
                    "protocol", "action", "bytes"]


def tag_ip_scope(fw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every record with ``is_internal`` for its source address (null counts as internal)."""
    return fw.select("log_id", "src_ip", is_internal("src_ip", rules).alias("is_internal"))


def external_ips(fw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct external source addresses, whatever the verdict."""
    return fw.select("src_ip").filter(is_external("src_ip", rules)).distinct()


def blocked_connections(fw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: records whose verdict blocks, denies, drops or rejects."""
    return fw.agg(F.count_if(is_blocked("action", rules)).alias("blocked"))


def firewall_by_source(fw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Events per source address, with its scope."""
    return (
        fw.filter(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("external", is_external("src_ip", rules))
    )


def firewall_by_port(fw: DataFrame) -> DataFrame:
    """Events per destination port, labelled with the well-known service name."""
    return (
        fw.filter(F.col("dst_port").isNotNull())
        .groupBy(F.col("dst_port").alias("port"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("port", port_label("port").alias("label"), "events")
    )


def top_targets(fw: DataFrame, n: int = 15, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` busiest destinations, ties by address, typed internal or external.
    ``orderBy().limit()`` plans as a per-task top-n merged once (TakeOrderedAndProject)."""
    return (
        fw.filter(F.col("dst_ip").isNotNull())
        .groupBy(F.col("dst_ip").alias("destination"))
        .agg(F.count(F.lit(1)).alias("connections"))
        .orderBy(F.desc("connections"), F.asc("destination"))
        .limit(n)
        .withColumn(
            "host_type",
            F.when(is_internal("destination", rules), "Internal Host").otherwise("External Server"),
        )
    )


def external_activity(fw: DataFrame, n: int = 100, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` newest records from external sources (null times last, ties by
    newest id), with every column."""
    return (
        fw.filter(is_external("src_ip", rules))
        .orderBy(F.desc_nulls_last("ts"), F.desc("log_id"))
        .limit(n)
    )


# DuckDB statements over the raw tables that state what the queries above return.
EXTERNAL_IPS_SQL = r"""
SELECT DISTINCT src_ip FROM fw_log
WHERE src_ip IS NOT NULL AND NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')
"""

TAG_IP_SCOPE_SQL = r"""
SELECT log_id, src_ip,
       src_ip IS NULL OR regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.') AS is_internal
FROM fw_log
"""

BLOCKED_CONNECTIONS_SQL = r"""
SELECT CAST(count(*) FILTER (WHERE regexp_matches(action, 'block|deny|drop|reject', 'i')) AS BIGINT) AS blocked
FROM fw_log
"""

FIREWALL_BY_SOURCE_SQL = r"""
SELECT src_ip, CAST(count(*) AS BIGINT) AS events,
       NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.') AS external
FROM fw_log WHERE src_ip IS NOT NULL GROUP BY src_ip
"""

FIREWALL_BY_PORT_SQL = r"""
SELECT dst_port AS port,
       CAST(dst_port AS VARCHAR) || ' (' || CASE dst_port WHEN 443 THEN 'HTTPS' WHEN 22 THEN 'SSH'
         WHEN 80 THEN 'HTTP' WHEN 3389 THEN 'RDP' WHEN 21 THEN 'FTP' WHEN 53 THEN 'DNS'
         WHEN 25 THEN 'SMTP' ELSE 'other' END || ')' AS label,
       CAST(count(*) AS BIGINT) AS events
FROM fw_log WHERE dst_port IS NOT NULL GROUP BY dst_port
"""

TOP_TARGETS_SQL = r"""
SELECT dst_ip AS destination, CAST(count(*) AS BIGINT) AS connections,
       CASE WHEN regexp_matches(dst_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')
            THEN 'Internal Host' ELSE 'External Server' END AS host_type
FROM fw_log WHERE dst_ip IS NOT NULL GROUP BY dst_ip
ORDER BY connections DESC, destination ASC LIMIT 15
"""

EXTERNAL_ACTIVITY_SQL = r"""
SELECT * FROM fw_log
WHERE src_ip IS NOT NULL AND NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')
ORDER BY ts DESC NULLS LAST, log_id DESC LIMIT 100
"""
