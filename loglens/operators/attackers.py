"""Attacker ranking: firewall hits per source address joined to its login failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.rules import DEFAULT_RULES, Rules, is_external, is_failure_narrow


def top_attackers(fw: DataFrame, auth: DataFrame, n: int = 15, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` addresses with most firewall hits (ties by address), with their
    narrow login failures (0 when none), scope and tier.

    Both sides are aggregated to one row per address before the join, so the join
    moves one row per distinct address, however hot an address is. The top ``n``
    is taken before the join: the ranking only depends on firewall hits, so the
    join touches ``n`` rows on the left.
    """
    hits = (
        fw.filter(F.col("src_ip").isNotNull())
        .groupBy(F.col("src_ip").alias("ip"))
        .agg(F.count(F.lit(1)).alias("firewall_hits"))
        .orderBy(F.desc("firewall_hits"), F.asc("ip"))
        .limit(n)
    )
    fails = (
        auth.filter(F.col("src_ip").isNotNull() & is_failure_narrow("action", rules))
        .groupBy(F.col("src_ip").alias("ip"))
        .agg(F.count(F.lit(1)).alias("auth_fails"))
    )
    joined = hits.join(fails, "ip", "left").select(
        "ip", "firewall_hits", F.coalesce(F.col("auth_fails"), F.lit(0)).cast("bigint").alias("auth_fails"),
        is_external("ip", rules).alias("external"),
    )
    tier = (
        F.when(F.col("external") & (F.col("auth_fails") > 5), "CRITICAL")
        .when(F.col("external"), "HIGH")
        .when(F.col("auth_fails") > 10, "MEDIUM")
        .otherwise("LOW")
    )
    return joined.withColumn("threat", tier).orderBy(F.desc("firewall_hits"), F.asc("ip"))


TOP_ATTACKERS_SQL = r"""
WITH hits AS (SELECT src_ip AS ip, count(*) AS firewall_hits FROM fw_log WHERE src_ip IS NOT NULL GROUP BY 1
              ORDER BY firewall_hits DESC, ip LIMIT 15),
fails AS (SELECT src_ip AS ip, count(*) AS auth_fails FROM auth_log
          WHERE src_ip IS NOT NULL AND regexp_matches(action, 'fail', 'i') GROUP BY 1),
j AS (SELECT ip, CAST(firewall_hits AS BIGINT) AS firewall_hits, CAST(coalesce(auth_fails, 0) AS BIGINT) AS auth_fails,
             NOT regexp_matches(ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.') AS external
      FROM hits LEFT JOIN fails USING (ip))
SELECT ip, firewall_hits, auth_fails, external,
       CASE WHEN external AND auth_fails > 5 THEN 'CRITICAL' WHEN external THEN 'HIGH'
            WHEN auth_fails > 10 THEN 'MEDIUM' ELSE 'LOW' END AS threat
FROM j ORDER BY firewall_hits DESC, ip
"""
