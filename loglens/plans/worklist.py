"""From detections to work: every address to block, password to reset, domain to sinkhole
and host to isolate, as one list per action for the system that carries it out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.rules import DEFAULT_RULES, Rules, is_external, is_failure_broad, is_suspicious_domain
from loglens.session import new_run_dir
from loglens.sources.tables import Logs, read_logs

SCHEMA = "action STRING, target STRING, evidence BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"


def targets(rows: DataFrame, action: str, column: str) -> DataFrame:
    """One row per non-null value of ``column``, with the number and time range of its rows."""
    return (
        rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("target"))
        .agg(F.count(F.lit(1)).alias("evidence"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .select(F.lit(action).alias("action"), "target", "evidence", "first_seen", "last_seen")
    )


def work_lists(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All actions with their targets, in full."""
    failed = is_failure_broad("action", rules)
    failures = logs.auth.filter(failed)
    block = targets(failures, "Block IP", "src_ip").filter(F.col("evidence") >= rules.min_failures)
    attacks = failures.join(block.select(F.col("target").alias("src_ip")), "src_ip", "left_semi")
    failed_at = F.when(failed, F.col("ts"))
    spray = (
        logs.auth.agg(F.count_if(failed).alias("evidence"), F.count(F.lit(1)).alias("attempts"),
                      F.min(failed_at).alias("first_seen"), F.max(failed_at).alias("last_seen"))
        .filter(F.try_divide(F.col("evidence") * 100.0, F.col("attempts")) > rules.spray_threshold)
        .select(F.lit("Force Global MFA").alias("action"), F.lit("all accounts").alias("target"),
                "evidence", "first_seen", "last_seen")
    )
    return reduce(DataFrame.unionByName, [
        block,
        targets(attacks, "Reset PW", "user_name"),
        spray,
        targets(logs.fw.filter(is_external("src_ip", rules)), "Update FW Rules", "src_ip"),
        targets(logs.dns.filter(is_suspicious_domain("domain", rules)), "Sinkhole Domain", "domain"),
        targets(logs.mal, "Isolate Host", "hostname"),
    ])


def response_worklist(spark: SparkSession, log_dir: str) -> DataFrame:
    """Writes one list per action (a folder ``action=...`` each) and returns them all."""
    path = f"{new_run_dir(spark, 'response_worklist')}/lists"
    work_lists(read_logs(spark, log_dir)).write.partitionBy("action").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path).select("action", "target", "evidence", "first_seen", "last_seen")


RESPONSE_WORKLIST_SQL = r"""
WITH f AS (SELECT * FROM auth_log WHERE regexp_matches(lower(action), 'fail|denied')),
b AS (SELECT src_ip FROM f WHERE src_ip IS NOT NULL GROUP BY src_ip HAVING count(*) >= 5),
rows AS (
  SELECT 'Block IP' AS action, src_ip AS target, ts FROM f WHERE src_ip IN (FROM b)
  UNION ALL SELECT 'Reset PW', user_name, ts FROM f WHERE src_ip IN (FROM b)
  UNION ALL SELECT 'Force Global MFA', 'all accounts', ts FROM f
            WHERE (SELECT count(*) FROM f) * 100.0 / (SELECT count(*) FROM auth_log) > 35
  UNION ALL SELECT 'Update FW Rules', src_ip, ts FROM fw_log
            WHERE NOT regexp_matches(src_ip, '^(10\.|127\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)')
  UNION ALL SELECT 'Sinkhole Domain', domain, ts FROM dns_log
            WHERE domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz', 'trojan-download.pw', 'botnet-cmd.cn')
               OR regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i')
  UNION ALL SELECT 'Isolate Host', hostname, ts FROM malware_alert)
SELECT action, target, count(*) AS evidence, min(ts) AS first_seen, max(ts) AS last_seen
FROM rows WHERE target IS NOT NULL GROUP BY action, target
"""
