"""Investigations that look at how events follow each other: bursts of failed logins,
scans, logins that succeed after a burst, domains never asked for before, and a profile
per source address.

Spans slide freely over time. One address can own a third of a log, so no window holds all
rows of an address: time is cut into slots as wide as the span, and a row goes to its own
slot and to the neighbouring slot from which a span can reach it.
"""

from __future__ import annotations

import datetime as dt
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    is_blocked,
    is_external,
    is_failure_broad,
    is_suspicious_domain,
)
from loglens.functions.times import ntz_micros
from loglens.operators.windowing import newest_time, ntz_literal
from loglens.sources.tables import Logs

MINUTE = 60_000_000
UNSET_CLOCK = dt.datetime(1970, 1, 1)


def has_time() -> Column:
    """False for unreadable times and for sensors whose clock was never set."""
    return F.col("ts").isNotNull() & (F.col("ts") != ntz_literal(UNSET_CLOCK))


def in_slots(df: DataFrame, width: int, neighbour: int, copied: Column | None = None) -> DataFrame:
    """Adds ``slot`` and ``own``. Each row (or those that ``copied`` selects) also appears
    in the slot ``neighbour`` away, where ``own`` is false."""
    slot = F.floor(F.col("us") / width)
    both = F.array(slot, slot + neighbour)
    slots = both if copied is None else F.when(copied, both).otherwise(F.array(slot))
    return df.withColumn("slot", F.explode(slots)).withColumn("own", F.col("slot") == slot)


def failed_login_bursts(
    auth: DataFrame, minutes: int = 10, min_failures: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Source addresses with at least ``min_failures`` failures, the most within any
    ``minutes`` and when that span first begins. Re-sent records count once."""
    width = minutes * MINUTE
    times = (
        auth.filter(is_failure_broad("action", rules) & F.col("src_ip").isNotNull() & has_time())
        .select("log_id", "src_ip", "ts").dropDuplicates(["log_id"])
        .groupBy("src_ip", "ts").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("us", ntz_micros(F.col("ts")))
    )
    span = Window.partitionBy("src_ip", "slot").orderBy("us").rangeBetween(0, width)
    counted = in_slots(times, width, -1).withColumn("within", F.sum("n").over(span)).filter("own")
    return (
        counted.groupBy("src_ip").agg(
            F.sum("n").alias("failures"),
            F.count_distinct(F.to_date("ts")).alias("days"),
            F.min(F.struct((-F.col("within")).alias("less"), F.col("ts").alias("ts"))).alias("peak"),
        )
        .filter(F.col("failures") >= min_failures)
        .select("src_ip", "failures", "days", (-F.col("peak.less")).alias("peak_failures"),
                F.col("peak.ts").alias("peak_start"), (-F.col("peak.less") >= min_failures).alias("burst"))
    )


def peak_distinct(fw: DataFrame, value: str, width: int) -> DataFrame:
    """src_ip, peak: the most distinct values of a column in any span of ``width``.

    A value counts from the moment it occurs until ``width`` later, or until it occurs
    again. So the distinct values at any moment are a running sum of starts and ends,
    taken within slots first and then over the slots of an address.
    """
    seen = (
        fw.filter(F.col("src_ip").isNotNull() & F.col(value).isNotNull() & has_time())
        .select("src_ip", F.col(value).alias("value"), ntz_micros(F.col("ts")).alias("us")).distinct()
    )
    again = F.lead("us").over(Window.partitionBy("src_ip", "value", "slot").orderBy("us"))
    starts = in_slots(seen, width, -1).withColumn("again", again).filter("own")
    end = F.least(F.col("us") + width + 1, F.col("again"))  # least() skips nulls
    changes = (
        starts.select("src_ip", F.explode(F.array(
            F.struct(F.col("us").alias("us"), F.lit(1).alias("change")),
            F.struct(end.alias("us"), F.lit(-1).alias("change")))).alias("x"))
        .groupBy("src_ip", F.col("x.us").alias("us")).agg(F.sum("x.change").alias("change"))
        .withColumn("slot", F.floor(F.col("us") / width))
    )
    running = F.sum("change").over(Window.partitionBy("src_ip", "slot").orderBy("us"))
    slots = changes.withColumn("running", running).groupBy("src_ip", "slot").agg(
        F.sum("change").alias("change"), F.max("running").alias("highest"))
    before = F.sum("change").over(
        Window.partitionBy("src_ip").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    return (
        slots.withColumn("top", F.col("highest") + F.coalesce(before, F.lit(0)))
        .groupBy("src_ip").agg(F.max("top").alias("peak"))
    )


def port_scan_sources(fw: DataFrame, minutes: int = 60, min_ports: int = 15, min_hosts: int = 25) -> DataFrame:
    """Addresses that reach many distinct ports or hosts within ``minutes``."""
    ports = peak_distinct(fw, "dst_port", minutes * MINUTE).withColumnRenamed("peak", "peak_ports")
    hosts = peak_distinct(fw, "dst_ip", minutes * MINUTE).withColumnRenamed("peak", "peak_hosts")
    return ports.join(hosts, "src_ip", "full").na.fill(0, ["peak_ports", "peak_hosts"]).filter(
        (F.col("peak_ports") >= min_ports) | (F.col("peak_hosts") >= min_hosts))


def compromised_logins(
    auth: DataFrame, minutes: int = 60, min_failures: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Successful logins with at least ``min_failures`` failures from the same address in
    the ``minutes`` before, on any account. Re-sent records count once."""
    width = minutes * MINUTE
    action = F.lower("action")
    failed = is_failure_broad("action", rules)
    succeeded = ~failed & action.contains("success") & ~action.contains("unsuccess")
    records = (
        auth.filter(F.col("src_ip").isNotNull() & has_time() & (failed | succeeded))
        .select("log_id", "ts", "src_ip", "user_name", "action").dropDuplicates(["log_id"])
        .withColumn("failed", failed).withColumn("us", ntz_micros(F.col("ts")))
    )
    earlier = Window.partitionBy("src_ip", "slot").orderBy("us").rangeBetween(-width, -1)
    return (
        in_slots(records, width, 1, copied=F.col("failed"))
        .withColumn("prior_failures", F.count_if("failed").over(earlier))
        .filter(~F.col("failed") & (F.col("prior_failures") >= min_failures))
        .select("log_id", "ts", "src_ip", "user_name", "action", "prior_failures")
    )


PROFILE_COUNTS = (
    "firewall_events", "blocked", "logins", "failed_logins", "accounts", "dns_queries", "suspicious_queries",
)


def address_profiles(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per source address of the firewall, authentication and DNS logs. Each log
    is counted per address first, so only sums meet in the end."""
    rows = F.count(F.lit(1))
    figures = [
        (logs.fw, {"firewall_events": rows, "blocked": F.count_if(is_blocked("action", rules))}),
        (logs.auth, {"logins": rows, "failed_logins": F.count_if(is_failure_broad("action", rules)),
                     "accounts": F.count_distinct("user_name")}),
        (logs.dns, {"dns_queries": rows, "suspicious_queries": F.count_if(is_suspicious_domain("domain", rules))}),
    ]
    timed = F.when(has_time(), F.col("ts"))
    parts = [
        log.filter(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(
            F.min(timed).alias("first_seen"), F.max(timed).alias("last_seen"),
            *[value.alias(name) for name, value in found.items()])
        for log, found in figures
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.groupBy("src_ip").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in PROFILE_COUNTS],
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    ).select("src_ip", is_external("src_ip", rules).alias("external"), *PROFILE_COUNTS, "first_seen", "last_seen")


def new_domains(dns: DataFrame, minutes: int = 1440) -> DataFrame:
    """Domains first asked for within ``minutes`` of the newest query. Letter case and one
    final dot make no difference."""
    timed = dns.filter(F.col("domain").isNotNull() & has_time())
    newest = newest_time(timed)
    since = ntz_literal(None if newest is None else newest - dt.timedelta(minutes=minutes))
    lowered = F.translate("domain", string.ascii_uppercase, string.ascii_lowercase)
    return (
        timed.select(F.regexp_replace(lowered, r"\.\z", "").alias("domain"), "ts", "src_ip")
        .groupBy("domain").agg(F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("queries"),
                               F.count_distinct("src_ip").alias("clients"))
        .filter(F.col("first_seen") >= since)
    )


# DuckDB statements of the same reports, with plain self-joins.
_TIMED_SQL = "ts IS NOT NULL AND ts <> TIMESTAMP '1970-01-01' AND src_ip IS NOT NULL"

FAILED_LOGIN_BURSTS_SQL = f"""
WITH f AS (SELECT DISTINCT log_id, src_ip, ts FROM auth_log
           WHERE regexp_matches(lower(action), 'fail|denied') AND {_TIMED_SQL}),
s AS (SELECT a.src_ip, a.ts, count(DISTINCT b.log_id) AS n FROM f a JOIN f b
      ON a.src_ip = b.src_ip AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 10 MINUTE GROUP BY ALL),
p AS (SELECT src_ip, max(n) AS peak FROM s GROUP BY src_ip),
t AS (SELECT src_ip, count(*) AS failures, count(DISTINCT ts::DATE) AS days FROM f GROUP BY src_ip)
SELECT src_ip, failures, days, peak AS peak_failures,
       (SELECT min(ts) FROM s WHERE s.src_ip = t.src_ip AND s.n = p.peak) AS peak_start, peak >= 5 AS burst
FROM t JOIN p USING (src_ip) WHERE failures >= 5
"""

PORT_SCAN_SOURCES_SQL = f"""
WITH f AS (SELECT DISTINCT src_ip, ts, dst_port, dst_ip FROM fw_log WHERE {_TIMED_SQL}),
e AS (SELECT DISTINCT src_ip, ts FROM f),
s AS (SELECT e.src_ip, e.ts, count(DISTINCT dst_port) AS ports, count(DISTINCT dst_ip) AS hosts FROM e JOIN f
      ON e.src_ip = f.src_ip AND f.ts BETWEEN e.ts AND e.ts + INTERVAL 60 MINUTE GROUP BY ALL)
SELECT src_ip, max(ports) AS peak_ports, max(hosts) AS peak_hosts FROM s GROUP BY src_ip
HAVING max(ports) >= 15 OR max(hosts) >= 25
"""

COMPROMISED_LOGINS_SQL = f"""
WITH r AS (SELECT DISTINCT log_id, ts, src_ip, user_name, action,
                  regexp_matches(lower(action), 'fail|denied') AS failed FROM auth_log WHERE {_TIMED_SQL})
SELECT s.log_id, s.ts, s.src_ip, s.user_name, s.action, count(*) AS prior_failures FROM r s JOIN r f
ON f.failed AND f.src_ip = s.src_ip AND f.ts < s.ts AND f.ts >= s.ts - INTERVAL 60 MINUTE
WHERE NOT s.failed AND contains(lower(s.action), 'success') AND NOT contains(lower(s.action), 'unsuccess')
GROUP BY ALL HAVING count(*) >= 5
"""

NEW_DOMAINS_SQL = r"""
WITH q AS (SELECT regexp_replace(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 '\.$', '') AS domain, ts, src_ip
           FROM dns_log WHERE domain IS NOT NULL AND ts IS NOT NULL AND ts <> TIMESTAMP '1970-01-01')
SELECT domain, min(ts) AS first_seen, count(*) AS queries, count(DISTINCT src_ip) AS clients FROM q
GROUP BY domain HAVING min(ts) >= (SELECT max(ts) FROM q) - INTERVAL 1440 MINUTE
"""
