"""DNS analytics: suspicious queries, domain rankings, clients and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.rules import DEFAULT_RULES, Rules, has_suspicious_tld, is_blocklisted, is_suspicious_domain


def suspicious_dns_events(dns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every query to a blocklisted name or under a suspicious top-level domain."""
    return dns.filter(is_suspicious_domain("domain", rules))


def suspicious_dns_hits(dns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: blocklist hits, suspicious-TLD hits and ``hits``, the larger of the
    two (not their union, so it can be below the rows of ``suspicious_dns_events``)."""
    return dns.agg(
        F.count_if(is_blocklisted("domain", rules)).alias("blocklist_hits"),
        F.count_if(has_suspicious_tld("domain", rules)).alias("tld_hits"),
    ).withColumn("hits", F.greatest("blocklist_hits", "tld_hits"))


def dns_by_client(dns: DataFrame) -> DataFrame:
    """Queries per client address."""
    return (
        dns.filter(F.col("src_ip").isNotNull())
        .groupBy(F.col("src_ip").alias("client_ip"))
        .agg(F.count(F.lit(1)).alias("queries"))
    )


def dns_rcode_by_client(dns: DataFrame) -> DataFrame:
    """How many of each client's queries had no such name or failed at the server. Malware
    that tries generated domain names gets many such answers."""
    counted = (
        dns.filter(F.col("src_ip").isNotNull())
        .groupBy(F.col("src_ip").alias("client_ip"))
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.count_if(F.upper("rcode") == "NXDOMAIN").alias("nxdomain"),
            F.count_if(F.upper("rcode") == "SERVFAIL").alias("servfail"),
        )
    )
    return counted.select("*", *[
        (F.col(c) * 100.0 / F.col("queries")).alias(f"{c}_pct") for c in ("nxdomain", "servfail")
    ])


def top_domains(dns: DataFrame, n: int = 15, short_tlds: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` most queried domains (ties by name), all of them, each flagged if
    suspicious. The flag is computed after aggregation, on ``n`` names only."""
    return (
        dns.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("queries"))
        .orderBy(F.desc("queries"), F.asc("domain"))
        .limit(n)
        .withColumn("suspicious", is_suspicious_domain("domain", rules, short=short_tlds))
    )


def top_domains_flagged(dns: DataFrame, n: int = 15, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top domains flagged by the blocklist or the eight suspicious TLDs."""
    return top_domains(dns, n, short_tlds=False, rules=rules)


def top_queried_domains(dns: DataFrame, n: int = 15, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top domains flagged by the blocklist or the five-TLD list of the DNS panel."""
    return top_domains(dns, n, short_tlds=True, rules=rules)


def check_pattern(spark, pattern: str) -> None:
    """Compile ``pattern`` with the JVM's regex engine (the one ``rlike`` uses) and
    raise ``ValueError`` with the reason if it is invalid."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.util.regex.Pattern.compile(pattern)
    except Exception as exc:  # py4j wraps PatternSyntaxException
        message = str(exc).splitlines()
        detail = next((m for m in message if "PatternSyntaxException" in m), message[0] if message else "")
        raise ValueError(f"invalid search pattern {pattern!r}: {detail}") from None


def search_dns(dns: DataFrame, pattern: str = "", n: int = 300) -> DataFrame:
    """The ``n`` newest queries whose domain matches ``pattern`` anywhere, ignoring
    case (null times last, ties by newest id). An empty pattern matches every row."""
    rows = dns
    if pattern:
        check_pattern(dns.sparkSession, "(?i)" + pattern)
        rows = dns.filter(F.col("domain").rlike("(?i)" + pattern))
    return rows.orderBy(F.desc_nulls_last("ts"), F.desc("log_id")).limit(n)


_SUSPICIOUS = r"""(domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz', 'trojan-download.pw', 'botnet-cmd.cn')
     OR regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i'))"""

SUSPICIOUS_DNS_EVENTS_SQL = "SELECT * FROM dns_log WHERE " + _SUSPICIOUS

SUSPICIOUS_DNS_HITS_SQL = r"""
SELECT CAST(count(*) FILTER (WHERE domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz',
                                               'trojan-download.pw', 'botnet-cmd.cn')) AS BIGINT) AS blocklist_hits,
       CAST(count(*) FILTER (WHERE regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i')) AS BIGINT) AS tld_hits,
       greatest(blocklist_hits, tld_hits) AS hits
FROM dns_log
"""

DNS_BY_CLIENT_SQL = r"""
SELECT src_ip AS client_ip, CAST(count(*) AS BIGINT) AS queries FROM dns_log
WHERE src_ip IS NOT NULL GROUP BY src_ip
"""

TOP_DOMAINS_FLAGGED_SQL = r"""
SELECT domain, CAST(count(*) AS BIGINT) AS queries,
       coalesce(domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz', 'trojan-download.pw', 'botnet-cmd.cn')
                OR regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i'), false) AS suspicious
FROM dns_log WHERE domain IS NOT NULL GROUP BY domain
ORDER BY queries DESC, domain ASC LIMIT 15
"""

TOP_QUERIED_DOMAINS_SQL = r"""
SELECT domain, CAST(count(*) AS BIGINT) AS queries,
       coalesce(domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz', 'trojan-download.pw', 'botnet-cmd.cn')
                OR regexp_matches(domain, '\.(ru|cn|xyz|pw|tk)$', 'i'), false) AS suspicious
FROM dns_log WHERE domain IS NOT NULL GROUP BY domain
ORDER BY queries DESC, domain ASC LIMIT 15
"""

SEARCH_DNS_SQL = r"""
SELECT * FROM dns_log WHERE regexp_matches(domain, 'c2|phish', 'i')
ORDER BY ts DESC NULLS LAST, log_id DESC LIMIT 300
"""
