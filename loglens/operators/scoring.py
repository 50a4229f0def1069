"""Threat score, its factors, the attack signals and the headline figures.

Everything the score needs is a count, so one engine serves the plain score, the
score per lookback and the score during a replay. Each input row carries a
``stage`` (the first stage that includes it; null = never) and a ``weight`` (how
many identical rows it stands for). Per table, a single aggregation groups by
stage; cumulative sums over the few stages give each stage's figures. The two
per-address figures are reduced per address first (partial aggregation absorbs
hot addresses) and then counted per stage:

- external addresses: each address enters at the first stage it appears in;
- brute-force addresses: each address enters at the stage where its running
  failure count reaches the threshold.

The plain score is the one-stage case. Results are a few rows per stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.formats import count_text, one_decimal
from loglens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    has_suspicious_tld,
    is_blocked,
    is_blocklisted,
    is_external,
    is_failure_broad,
)
from loglens.operators.auth import brute_force_ips
from loglens.operators.firewall import external_ips
from loglens.operators.malware import threat_names
from loglens.sources.tables import Logs

STAGE = "stage"
WEIGHT = "weight"
NO_SIGNALS = "No active threat signals"

# Score rules: factor name -> (cap, points per unit). The password-spray rule
# scores its cap once the failure rate is above the threshold.
FACTOR_POINTS = {
    "external_ips": (30, 10),
    "brute_force": (35, 15),
    "password_spray": (20, 20),
    "suspicious_dns": (25, 10),
    "malware": (40, 20),
}


def single_stage(logs: Logs) -> Logs:
    """Every row in stage 0 with weight 1: the plain, unstaged analysis."""
    return logs.map(lambda _n, df: df.withColumn(STAGE, F.lit(0)).withColumn(WEIGHT, F.lit(1).cast("bigint")))


def _w(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col(WEIGHT)).otherwise(F.lit(0)))


METRICS = ("fw_rows", "blocked", "external_ips", "auth_rows", "failed_logins", "brute_force_ips",
           "dns_rows", "blocklist_hits", "tld_hits", "malware_rows")


def _long(per_stage: DataFrame, cols: list[str]) -> DataFrame:
    """(stage, metric, value) rows from a per-stage aggregate."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in cols])
    return per_stage.select(STAGE, F.inline(pairs))


def stage_metrics(logs: Logs, n_stages: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per stage 0..n_stages-1 with the cumulative score inputs:
    fw_rows, blocked, external_ips, auth_rows, failed_logins, brute_force_ips,
    dns_rows, blocklist_hits, tld_hits, malware_rows.

    Every part reduces its table to a few (stage, metric, value) rows; one union,
    one pivoting aggregation and one running sum over at most ``n_stages`` rows
    finish the job, so the plan has no joins between the parts."""
    spark: SparkSession = logs.fw.sparkSession
    staged = logs.map(lambda _n, df: df.filter(F.col(STAGE).isNotNull()))

    fw = staged.fw.groupBy(STAGE).agg(_w(F.lit(True)).alias("fw_rows"), _w(is_blocked("action", rules)).alias("blocked"))
    auth = staged.auth.groupBy(STAGE).agg(
        _w(F.lit(True)).alias("auth_rows"), _w(is_failure_broad("action", rules)).alias("failed_logins"))
    dns = staged.dns.groupBy(STAGE).agg(
        _w(F.lit(True)).alias("dns_rows"),
        _w(is_blocklisted("domain", rules)).alias("blocklist_hits"),
        _w(has_suspicious_tld("domain", rules)).alias("tld_hits"),
    )
    mal = staged.mal.groupBy(STAGE).agg(_w(F.lit(True)).alias("malware_rows"))

    # each external address counts from the first stage it appears in
    ext = (
        staged.fw.filter(is_external("src_ip", rules) & (F.col(WEIGHT) > 0))
        .groupBy("src_ip").agg(F.min(STAGE).alias(STAGE))
        .groupBy(STAGE).agg(F.count(F.lit(1)).alias("external_ips"))
    )
    per_ip_stage = (
        staged.auth.filter(F.col("src_ip").isNotNull() & is_failure_broad("action", rules))
        .groupBy("src_ip", STAGE).agg(F.sum(WEIGHT).alias("n"))
    )
    # each brute-force address counts from the stage where its running failure
    # count reaches the threshold (an address has at most n_stages rows here)
    crossing = F.aggregate(
        F.array_sort(F.collect_list(F.struct(STAGE, "n"))),
        F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(None).cast("int").alias("at")),
        lambda acc, x: F.struct(
            (acc["total"] + x["n"]).alias("total"),
            F.coalesce(acc["at"], F.when(acc["total"] + x["n"] >= rules.min_failures, x[STAGE])).alias("at"),
        ),
    )["at"]
    brute = (
        per_ip_stage.groupBy("src_ip").agg(crossing.alias(STAGE))
        .filter(F.col(STAGE).isNotNull())
        .groupBy(STAGE).agg(F.count(F.lit(1)).alias("brute_force_ips"))
    )

    zeros = spark.range(n_stages).select(
        F.col("id").cast("int").alias(STAGE),
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.lit(0).cast("bigint").alias("value"))
                           for c in METRICS])))
    parts = [
        zeros,
        _long(fw, ["fw_rows", "blocked"]),
        _long(ext, ["external_ips"]),
        _long(auth, ["auth_rows", "failed_logins"]),
        _long(brute, ["brute_force_ips"]),
        _long(dns, ["dns_rows", "blocklist_hits", "tld_hits"]),
        _long(mal, ["malware_rows"]),
    ]
    per_stage = reduce(DataFrame.unionByName, parts).groupBy(STAGE).pivot("metric", list(METRICS)).sum("value")
    if n_stages == 1:
        return per_stage.select(STAGE, *[F.col(c).cast("bigint").alias(c) for c in METRICS])
    # running sums over the stages: at most n_stages rows reach this window
    w = Window.orderBy(STAGE).rowsBetween(Window.unboundedPreceding, 0)
    return per_stage.select(STAGE, *[F.sum(c).over(w).cast("bigint").alias(c) for c in METRICS])


def with_score(metrics: DataFrame, ip_rules: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds fail_pct, suspicious_dns, the fired ``factors`` (array of ordinal,
    factor, points, description), score, level and summary to stage metrics.
    ``ip_rules=False`` switches off the two address-based rules."""
    m = metrics.withColumn(
        "fail_pct",
        F.coalesce(F.try_divide(F.col("failed_logins").cast("double"), F.col("auth_rows")) * F.lit(100.0), F.lit(0.0)),
    ).withColumn("suspicious_dns", F.greatest("blocklist_hits", "tld_hits"))

    e, b, p = F.col("external_ips"), F.col("brute_force_ips"), F.col("fail_pct")
    s, mw = F.col("suspicious_dns"), F.col("malware_rows")

    def pts(n: Column, factor_name: str) -> Column:
        cap, per = FACTOR_POINTS[factor_name]
        return F.least(F.lit(cap), n * F.lit(per)).cast("int")

    def factor(ordinal, name, fires, points, description):
        return F.when(fires, F.struct(F.lit(ordinal).alias("ordinal"), F.lit(name).alias("factor"),
                                      points.alias("points"), description.alias("description")))

    p1, p2, p4, p5 = pts(e, "external_ips"), pts(b, "brute_force"), pts(s, "suspicious_dns"), pts(mw, "malware")
    p3 = FACTOR_POINTS["password_spray"][0]
    factors = F.filter(F.array(
        factor(1, "external_ips", F.lit(ip_rules) & (e > 0), p1,
               F.concat(F.lit("External IPs on firewall (+"), p1.cast("string"), F.lit(")"))),
        factor(2, "brute_force", F.lit(ip_rules) & (b > 0), p2,
               F.concat(F.lit("Brute-force IPs ("), count_text(b), F.lit(") (+"), p2.cast("string"), F.lit(")"))),
        factor(3, "password_spray", p > F.lit(rules.spray_threshold), F.lit(p3),
               F.concat(F.lit("High Auth Failure Rate ("), one_decimal(p), F.lit(f"%) (+{p3})"))),
        factor(4, "suspicious_dns", s > 0, p4,
               F.concat(F.lit("Suspicious DNS queries ("), count_text(s), F.lit(") (+"), p4.cast("string"), F.lit(")"))),
        factor(5, "malware", mw > 0, p5,
               F.concat(F.lit("Malware alerts ("), count_text(mw), F.lit(") (+"), p5.cast("string"), F.lit(")"))),
    ), lambda x: x.isNotNull())

    total = F.aggregate(factors, F.lit(0), lambda acc, x: acc + x["points"])
    score = F.least(F.lit(100), total).cast("int")
    return (
        m.withColumn("factors", factors)
        .withColumn("score", score)
        .withColumn("level", level(F.col("score")))
        .withColumn("summary", F.when(F.size("factors") > 0,
                                      F.array_join(F.transform("factors", lambda x: x["description"]), " | "))
                    .otherwise(F.lit(NO_SIGNALS)))
    )


def level(score: Column) -> Column:
    return (F.when(score >= 70, "CRITICAL").when(score >= 40, "HIGH")
            .when(score >= 15, "ELEVATED").otherwise("NORMAL"))


def score_frame(logs: Logs, ip_rules: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The one-row metrics and score of an unstaged analysis."""
    return with_score(stage_metrics(single_stage(logs), 1, rules), ip_rules, rules)


def threat_factors(logs: Logs, ip_rules: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per scoring rule that fires: ordinal, factor, points, description."""
    return score_frame(logs, ip_rules, rules).select(F.inline("factors"))


def threat_score(logs: Logs, ip_rules: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: score (0-100), level and summary."""
    return score_frame(logs, ip_rules, rules).select("score", "level", "summary")


KPI_COLUMNS = ["total_events", "blocked", "failed_logins", "fail_pct", "malware_hits", "suspicious_dns"]


def kpi_columns(frame: DataFrame) -> DataFrame:
    """Headline figures and their colour bands from a score frame."""
    return frame.select(
        (F.col("fw_rows") + F.col("auth_rows") + F.col("dns_rows") + F.col("malware_rows")).alias("total_events"),
        "blocked", "failed_logins", "fail_pct",
        F.col("malware_rows").alias("malware_hits"),
        "suspicious_dns",
        F.when(F.col("blocked") > 0, "amber").otherwise("green").alias("blocked_band"),
        F.when(F.col("fail_pct") > 30, "red").when(F.col("fail_pct") > 10, "amber").otherwise("green").alias("login_band"),
        F.when(F.col("malware_rows") > 0, "red").otherwise("green").alias("malware_band"),
        F.when(F.col("suspicious_dns") > 0, "red").otherwise("green").alias("dns_band"),
    )


def kpi_summary(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row of headline figures with colour bands."""
    return kpi_columns(score_frame(logs, True, rules))


def headline(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: score, level and the six headline figures."""
    frame = score_frame(logs, True, rules)
    return frame.select("score", "level", (F.col("fw_rows") + F.col("auth_rows") + F.col("dns_rows")
                                           + F.col("malware_rows")).alias("total_events"),
                        "blocked", "failed_logins", "fail_pct", F.col("malware_rows").alias("malware_hits"),
                        "suspicious_dns")


def _sample(df: DataFrame, col: str, n: int = 5) -> Column:
    """The ``n`` smallest values of ``col`` joined by ", " as a scalar subquery;
    ``orderBy().limit()`` keeps a top-n per task, so nothing large moves."""
    top = df.select(col).orderBy(col).limit(n)
    return top.agg(F.array_join(F.array_sort(F.collect_list(col)), ", ")).scalar()


def attack_signals(logs: Logs, rules: Rules = DEFAULT_RULES, names_from: DataFrame | None = None) -> DataFrame:
    """Up to five findings with indicator, severity, log source and recommended
    action. ``names_from`` is the alert table the malware names come from (by
    default ``logs.mal``; the dashboard passes all alerts)."""
    frame = score_frame(logs, True, rules)
    names = threat_names(names_from if names_from is not None else logs.mal)
    names_text = names.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "threat"))),
                                 lambda x: F.coalesce(x["threat"], F.lit("nan"))), ", ")
    ).scalar()

    def signal(ordinal, fires, name, indicator, severity, source, action):
        return F.when(fires, F.struct(
            F.lit(ordinal).alias("ordinal"), F.lit(name).alias("signal"), indicator.alias("indicator"),
            F.lit(severity).alias("severity"), F.lit(source).alias("source"), F.lit(action).alias("action")))

    b, e, p = F.col("brute_force_ips"), F.col("external_ips"), F.col("fail_pct")
    s, m = F.col("suspicious_dns"), F.col("malware_rows")
    signals = F.array(
        signal(1, b > 0, "Brute Force Login Attempts", _sample(brute_force_ips(logs.auth, rules), "src_ip"),
               "CRITICAL", "Auth Logs", "Block IP, Reset PW"),
        signal(2, p > F.lit(rules.spray_threshold), "Distributed Auth Failures (Password Spray)",
               F.concat(F.lit("Global failure rate at "), one_decimal(p), F.lit("%")),
               "HIGH", "Auth Logs", "Force Global MFA"),
        signal(3, e > 0, "External IPs on Firewall", _sample(external_ips(logs.fw, rules), "src_ip"),
               "HIGH", "Firewall", "Update FW Rules"),
        signal(4, s > 0, "Suspicious DNS Queries",
               F.concat(count_text(s), F.lit(" queries to malicious/suspicious domains")),
               "ELEVATED", "DNS", "Sinkhole Domain"),
        signal(5, m > 0, "Malware Detected", names_text, "CRITICAL", "Malware AV", "Isolate Host"),
    )
    # explode + filter rather than a higher-order filter: the indicators are scalar
    # subqueries, which Spark does not allow inside lambda functions
    return (frame.select(F.explode(signals).alias("s")).filter(F.col("s").isNotNull())
            .select("s.*").withColumn("ordinal", F.col("ordinal").cast("int")))


# DuckDB statements stating the score family over the raw tables.
_SCORE_INPUTS_SQL = r"""
WITH inputs AS (
  SELECT
    (SELECT count(DISTINCT src_ip) FROM fw_log WHERE src_ip IS NOT NULL
       AND NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')) AS e,
    (SELECT count(*) FROM (SELECT src_ip FROM auth_log
       WHERE src_ip IS NOT NULL AND regexp_matches(action, 'fail|denied', 'i')
       GROUP BY src_ip HAVING count(*) >= 5)) AS b,
    (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE
       count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i'))::DOUBLE / count(*) * 100.0 END
     FROM auth_log) AS p,
    (SELECT greatest(
       count(*) FILTER (WHERE domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz',
                                         'trojan-download.pw', 'botnet-cmd.cn')),
       count(*) FILTER (WHERE regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i'))) FROM dns_log) AS s,
    (SELECT count(*) FROM malware_alert) AS m
),
factors AS (
  SELECT 1 AS ordinal, 'external_ips' AS factor, least(30, 10 * e)::INTEGER AS points,
         'External IPs on firewall (+' || least(30, 10 * e) || ')' AS description FROM inputs WHERE {ip} AND e > 0
  UNION ALL SELECT 2, 'brute_force', least(35, 15 * b)::INTEGER,
         'Brute-force IPs (' || b || ') (+' || least(35, 15 * b) || ')' FROM inputs WHERE {ip} AND b > 0
  UNION ALL SELECT 3, 'password_spray', 20, 'High Auth Failure Rate (' || printf('%.1f', p) || '%) (+20)'
         FROM inputs WHERE p > 35
  UNION ALL SELECT 4, 'suspicious_dns', least(25, 10 * s)::INTEGER,
         'Suspicious DNS queries (' || s || ') (+' || least(25, 10 * s) || ')' FROM inputs WHERE s > 0
  UNION ALL SELECT 5, 'malware', least(40, 20 * m)::INTEGER,
         'Malware alerts (' || m || ') (+' || least(40, 20 * m) || ')' FROM inputs WHERE m > 0
),
score AS (
  SELECT least(100, coalesce(sum(points), 0))::INTEGER AS score,
         coalesce(string_agg(description, ' | ' ORDER BY ordinal), 'No active threat signals') AS summary
  FROM factors
)
"""

_LEVEL_SQL = ("CASE WHEN score >= 70 THEN 'CRITICAL' WHEN score >= 40 THEN 'HIGH' "
              "WHEN score >= 15 THEN 'ELEVATED' ELSE 'NORMAL' END")

THREAT_FACTORS_SQL = _SCORE_INPUTS_SQL.format(ip="true") + "SELECT * FROM factors"
THREAT_SCORE_SQL = _SCORE_INPUTS_SQL.format(ip="true") + f"SELECT score, {_LEVEL_SQL} AS level, summary FROM score"
THREAT_SCORE_AS_SHIPPED_SQL = (_SCORE_INPUTS_SQL.format(ip="false")
                               + f"SELECT score, {_LEVEL_SQL} AS level, summary FROM score")

KPI_SUMMARY_SQL = _SCORE_INPUTS_SQL.format(ip="true") + r"""
, k AS (SELECT
    (SELECT count(*) FROM fw_log) + (SELECT count(*) FROM auth_log) + (SELECT count(*) FROM dns_log)
      + (SELECT count(*) FROM malware_alert) AS total_events,
    (SELECT count(*) FILTER (WHERE regexp_matches(action, 'block|deny|drop|reject', 'i')) FROM fw_log) AS blocked,
    (SELECT count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i')) FROM auth_log) AS failed_logins,
    p AS fail_pct, m AS malware_hits, s AS suspicious_dns FROM inputs)
SELECT total_events::BIGINT AS total_events, blocked::BIGINT AS blocked, failed_logins::BIGINT AS failed_logins,
       fail_pct::DOUBLE AS fail_pct, malware_hits::BIGINT AS malware_hits, suspicious_dns::BIGINT AS suspicious_dns,
       CASE WHEN blocked > 0 THEN 'amber' ELSE 'green' END AS blocked_band,
       CASE WHEN fail_pct > 30 THEN 'red' WHEN fail_pct > 10 THEN 'amber' ELSE 'green' END AS login_band,
       CASE WHEN malware_hits > 0 THEN 'red' ELSE 'green' END AS malware_band,
       CASE WHEN suspicious_dns > 0 THEN 'red' ELSE 'green' END AS dns_band
FROM k
"""

ATTACK_SIGNALS_SQL = _SCORE_INPUTS_SQL.format(ip="true") + r"""
, brute AS (SELECT src_ip FROM auth_log WHERE src_ip IS NOT NULL AND regexp_matches(action, 'fail|denied', 'i')
            GROUP BY src_ip HAVING count(*) >= 5 ORDER BY src_ip LIMIT 5),
ext AS (SELECT DISTINCT src_ip FROM fw_log WHERE src_ip IS NOT NULL
          AND NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.') ORDER BY src_ip LIMIT 5),
names AS (SELECT threat, row_number() OVER (ORDER BY first_ts ASC NULLS LAST, threat ASC NULLS LAST) AS rk
          FROM (SELECT threat, min(ts) AS first_ts FROM malware_alert GROUP BY threat) QUALIFY rk <= 3)
SELECT 1::INTEGER AS ordinal, 'Brute Force Login Attempts' AS signal,
       (SELECT string_agg(src_ip, ', ' ORDER BY src_ip) FROM brute) AS indicator,
       'CRITICAL' AS severity, 'Auth Logs' AS source, 'Block IP, Reset PW' AS action FROM inputs WHERE b > 0
UNION ALL SELECT 2, 'Distributed Auth Failures (Password Spray)', 'Global failure rate at ' || printf('%.1f', p) || '%',
       'HIGH', 'Auth Logs', 'Force Global MFA' FROM inputs WHERE p > 35
UNION ALL SELECT 3, 'External IPs on Firewall', (SELECT string_agg(src_ip, ', ' ORDER BY src_ip) FROM ext),
       'HIGH', 'Firewall', 'Update FW Rules' FROM inputs WHERE e > 0
UNION ALL SELECT 4, 'Suspicious DNS Queries', s || ' queries to malicious/suspicious domains',
       'ELEVATED', 'DNS', 'Sinkhole Domain' FROM inputs WHERE s > 0
UNION ALL SELECT 5, 'Malware Detected', (SELECT string_agg(coalesce(threat, 'nan'), ', ' ORDER BY rk) FROM names),
       'CRITICAL', 'Malware AV', 'Isolate Host' FROM inputs WHERE m > 0
"""

STREAM_THREAT_SCORE_SQL = _SCORE_INPUTS_SQL.format(ip="true") + r"""
SELECT score.score,
       CASE WHEN score.score >= 70 THEN 'CRITICAL' WHEN score.score >= 40 THEN 'HIGH'
            WHEN score.score >= 15 THEN 'ELEVATED' ELSE 'NORMAL' END AS level,
       ((SELECT count(*) FROM fw_log) + (SELECT count(*) FROM auth_log) + (SELECT count(*) FROM dns_log)
         + (SELECT count(*) FROM malware_alert))::BIGINT AS total_events,
       (SELECT count(*) FILTER (WHERE regexp_matches(action, 'block|deny|drop|reject', 'i')) FROM fw_log)::BIGINT
         AS blocked,
       (SELECT count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i')) FROM auth_log)::BIGINT
         AS failed_logins,
       inputs.p::DOUBLE AS fail_pct, inputs.m::BIGINT AS malware_hits, inputs.s::BIGINT AS suspicious_dns,
       inputs.b::BIGINT AS brute_force_ips, inputs.e::BIGINT AS external_ips
FROM score, inputs
"""
