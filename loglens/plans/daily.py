"""The security report of every day, stored by day.

Each day is scored from its own rows. A run may cover some days only, for instance those
for which late records came in; their stored figures are replaced and other days stay. The
change from the day before is worked out when the report is read, so it is right for the
following day as well.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    has_suspicious_tld,
    is_blocked,
    is_blocklisted,
    is_external,
    is_failure_broad,
)
from loglens.operators import scoring
from loglens.operators.investigation import has_time
from loglens.operators.windowing import ntz_literal
from loglens.session import new_run_dir, work_root
from loglens.sources.published import publish_partitions
from loglens.sources.tables import Logs, read_logs

DAILY_REPORT = "daily_security_report/current"
FIGURES_SCHEMA = (
    "total_events BIGINT, blocked BIGINT, failed_logins BIGINT, fail_pct DOUBLE, malware_hits BIGINT, "
    "suspicious_dns BIGINT, brute_force_ips BIGINT, external_ips BIGINT, score INT, level STRING, day DATE"
)


def day_metrics(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``day`` and the inputs of the score, from each day's rows alone. Firewall and login
    rows are first counted per address and day, so a busy address is a few rows."""
    day = F.to_date("ts").alias("day")
    timed = logs.map(lambda _name, df: df.filter(has_time()))
    rows = F.count(F.lit(1))
    fw = timed.fw.groupBy(day, "src_ip").agg(rows.alias("n"), F.count_if(is_blocked("action", rules)).alias("stopped"))
    auth = timed.auth.groupBy(day, "src_ip").agg(rows.alias("n"), F.count_if(is_failure_broad("action", rules)).alias("failed"))
    brute = F.col("src_ip").isNotNull() & (F.col("failed") >= rules.min_failures)
    parts = [
        fw.groupBy("day").agg(F.sum("n").alias("fw_rows"), F.sum("stopped").alias("blocked"),
                              F.count_if(is_external("src_ip", rules)).alias("external_ips")),
        auth.groupBy("day").agg(F.sum("n").alias("auth_rows"), F.sum("failed").alias("failed_logins"),
                                F.count_if(brute).alias("brute_force_ips")),
        timed.dns.groupBy(day).agg(rows.alias("dns_rows"), F.count_if(is_blocklisted("domain", rules)).alias("blocklist_hits"),
                                   F.count_if(has_suspicious_tld("domain", rules)).alias("tld_hits")),
        timed.mal.groupBy(day).agg(rows.alias("malware_rows")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in scoring.METRICS])


def day_figures(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per day with rows in any log: headline figures, score and level."""
    scored = scoring.with_score(day_metrics(logs, rules), True, rules)
    total = F.col("fw_rows") + F.col("auth_rows") + F.col("dns_rows") + F.col("malware_rows")
    return scored.select(
        total.alias("total_events"), "blocked", "failed_logins", "fail_pct", F.col("malware_rows").alias("malware_hits"),
        "suspicious_dns", "brute_force_ips", "external_ips", "score", "level", "day",
    )


def with_change(figures: DataFrame) -> DataFrame:
    """Adds ``score_change``, the score minus that of the latest earlier day. The window
    holds one row per day."""
    before = F.lag("score").over(Window.orderBy("day"))
    return figures.select("day", *[c for c in figures.columns if c != "day"], (F.col("score") - before).alias("score_change"))


def between(logs: Logs, first: dt.date | None, last: dt.date | None) -> Logs:
    """The rows of the days from ``first`` to ``last``; the scans receive both bounds."""
    def limit(_name: str, df: DataFrame) -> DataFrame:
        if first is not None:
            df = df.filter(F.col("ts") >= ntz_literal(dt.datetime.combine(first, dt.time())))
        if last is not None:
            df = df.filter(F.col("ts") < ntz_literal(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())))
        return df

    return logs.map(limit)


def store_days(logs: Logs, run_dir: str, place: str) -> DataFrame:
    """Computes the days of ``logs`` and puts them in place of those stored. Returns them
    from the run's own copy, which later runs leave alone."""
    spark = logs.fw.sparkSession
    day_figures(logs).coalesce(1).write.parquet(f"{run_dir}/figures")
    figures = spark.read.schema(FIGURES_SCHEMA).parquet(f"{run_dir}/figures")
    figures.repartition(1).write.partitionBy("day").parquet(f"{run_dir}/days")
    publish_partitions(spark, f"{run_dir}/days", place)
    return figures


def read_daily_report(spark: SparkSession, place: str | None = None) -> DataFrame:
    """The stored report of all days, by default the one ``daily_security_report`` keeps."""
    return with_change(spark.read.schema(FIGURES_SCHEMA).parquet(place or f"{work_root(spark)}/{DAILY_REPORT}"))


def daily_security_report(
    spark: SparkSession, log_dir: str, first: dt.date | None = None, last: dt.date | None = None, place: str | None = None
) -> DataFrame:
    """Computes, stores and returns the report of all days, or of those from ``first`` to
    ``last``. Rows without a usable time belong to no day."""
    logs = between(read_logs(spark, log_dir), first, last)
    run_dir = new_run_dir(spark, "daily_security_report")
    return with_change(store_days(logs, run_dir, place or f"{work_root(spark)}/{DAILY_REPORT}"))


DAILY_SECURITY_REPORT_SQL = r"""
WITH f AS (SELECT ts::DATE AS day, src_ip, regexp_matches(action, 'block|deny|drop|reject', 'i') AS stopped FROM fw_log
           WHERE ts <> TIMESTAMP '1970-01-01'),
a AS (SELECT ts::DATE AS day, src_ip, coalesce(regexp_matches(action, 'fail|denied', 'i'), false) AS failed FROM auth_log
      WHERE ts <> TIMESTAMP '1970-01-01'),
q AS (SELECT ts::DATE AS day, domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz', 'trojan-download.pw',
             'botnet-cmd.cn') AS listed, regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i') AS ending
      FROM dns_log WHERE ts <> TIMESTAMP '1970-01-01'),
m AS (SELECT ts::DATE AS day FROM malware_alert WHERE ts <> TIMESTAMP '1970-01-01'),
d AS (SELECT day FROM f UNION SELECT day FROM a UNION SELECT day FROM q UNION SELECT day FROM m),
n AS (
  SELECT day,
    (SELECT count(*) FROM f WHERE f.day = d.day) AS fw, (SELECT count(*) FROM a WHERE a.day = d.day) AS logins,
    (SELECT count(*) FROM q WHERE q.day = d.day) AS queries, (SELECT count(*) FROM m WHERE m.day = d.day) AS malware_hits,
    (SELECT count(*) FROM f WHERE f.day = d.day AND stopped) AS blocked,
    (SELECT count(*) FROM a WHERE a.day = d.day AND failed) AS failed_logins,
    greatest((SELECT count(*) FROM q WHERE q.day = d.day AND listed),
             (SELECT count(*) FROM q WHERE q.day = d.day AND ending)) AS suspicious_dns,
    (SELECT count(*) FROM (SELECT src_ip FROM a WHERE a.day = d.day AND failed AND src_ip IS NOT NULL
                           GROUP BY src_ip HAVING count(*) >= 5)) AS brute_force_ips,
    (SELECT count(DISTINCT src_ip) FROM f WHERE f.day = d.day
       AND NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')) AS external_ips
  FROM d),
p AS (SELECT *, CASE WHEN logins = 0 THEN 0.0 ELSE failed_logins::DOUBLE / logins * 100.0 END AS fail_pct FROM n),
s AS (SELECT *, CAST(least(100, least(30, external_ips * 10) + least(35, brute_force_ips * 15)
        + CASE WHEN fail_pct > 35 THEN 20 ELSE 0 END + least(25, suspicious_dns * 10) + least(40, malware_hits * 20)) AS INTEGER)
        AS score FROM p)
SELECT day, fw + logins + queries + malware_hits AS total_events, blocked, failed_logins, fail_pct, malware_hits, suspicious_dns,
       brute_force_ips, external_ips, score,
       CASE WHEN score >= 70 THEN 'CRITICAL' WHEN score >= 40 THEN 'HIGH' WHEN score >= 15 THEN 'ELEVATED' ELSE 'NORMAL' END AS level,
       score - lag(score) OVER (ORDER BY day) AS score_change
FROM s
"""
