"""Authentication analytics: failures, failure rate, brute force and password spray.

Two failure rules exist on purpose: the broad one (``fail`` or ``denied``) drives
the failure rate, brute-force detection and the score; the narrow one (``fail``)
drives attacker ranking, brute-force candidates and failures per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.formats import percent_text
from loglens.functions.rules import (
    DEFAULT_RULES,
    OUTCOME_FAILED_LOGIN,
    OUTCOME_SUCCESS,
    Rules,
    is_failure_broad,
    is_failure_narrow,
)


def failed_auth_events(auth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attempts failing either rule, with a flag per rule."""
    return (
        auth.select(
            "log_id", "ts", "src_ip", "user_name", "action",
            is_failure_broad("action", rules).alias("broad"),
            is_failure_narrow("action", rules).alias("narrow"),
        )
        .filter(F.col("broad") | F.col("narrow"))
    )


def auth_failure_rate(auth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: broad failures, all attempts (null actions included) and the
    percentage, 0 for an empty log."""
    agg = auth.agg(
        F.count_if(is_failure_broad("action", rules)).alias("failed_logins"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.withColumn(
        "fail_pct",
        F.coalesce(F.try_divide(F.col("failed_logins").cast("double"), F.col("total")) * F.lit(100.0), F.lit(0.0)),
    )


def password_spray(auth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: the failure rate and whether it is strictly above the spray threshold.
    There is no minimum volume."""
    return auth_failure_rate(auth, rules).select(
        "fail_pct", (F.col("fail_pct") > F.lit(rules.spray_threshold)).alias("detected")
    )


def brute_force_ips(auth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Addresses with at least ``min_failures`` broad failures, internal ones included."""
    return (
        auth.filter(F.col("src_ip").isNotNull() & is_failure_broad("action", rules))
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("failures"))
        .filter(F.col("failures") >= rules.min_failures)
    )


def failures_by_user(auth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Narrow failures per account name, names taken exactly as typed."""
    return (
        auth.filter(F.col("user_name").isNotNull() & is_failure_narrow("action", rules))
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def auth_outcomes_by_ip(auth: DataFrame) -> DataFrame:
    """Per address with any non-null action: attempts logged exactly as ``Success``
    and exactly as ``Failed Login``. A conditional count replaces a pivot, so the
    two columns exist even when a value never occurs."""
    return (
        auth.filter(F.col("src_ip").isNotNull() & F.col("action").isNotNull())
        .groupBy("src_ip")
        .agg(
            F.count_if(F.col("action") == OUTCOME_SUCCESS).alias("success"),
            F.count_if(F.col("action") == OUTCOME_FAILED_LOGIN).alias("failed_login"),
        )
    )


def brute_force_candidates(auth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Addresses with ``min_failures`` or more narrow failures, with all their
    attempts, the rate as text (``83.3%``) and a tier. One aggregation computes both
    counts, instead of joining failures back to totals."""
    per_ip = (
        auth.filter(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(
            F.count_if(is_failure_narrow("action", rules)).alias("failures"),
            F.count(F.lit(1)).alias("total_auth"),
        )
        .filter(F.col("failures") >= rules.min_failures)
    )
    return per_ip.select(
        "src_ip",
        "failures",
        "total_auth",
        percent_text(F.col("failures").cast("double") / F.col("total_auth") * F.lit(100.0)).alias("failure_rate"),
        F.when(F.col("failures") >= 20, "CRITICAL")
        .when(F.col("failures") >= 10, "HIGH")
        .otherwise("MEDIUM")
        .alias("threat"),
    )


FAILED_AUTH_EVENTS_SQL = r"""
SELECT log_id, ts, src_ip, user_name, action,
       coalesce(regexp_matches(action, 'fail|denied', 'i'), false) AS broad,
       coalesce(regexp_matches(action, 'fail', 'i'), false) AS narrow
FROM auth_log WHERE regexp_matches(action, 'fail|denied', 'i')
"""

AUTH_FAILURE_RATE_SQL = r"""
SELECT CAST(count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i')) AS BIGINT) AS failed_logins,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE
         count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i'))::DOUBLE / count(*) * 100.0 END::DOUBLE AS fail_pct
FROM auth_log
"""

PASSWORD_SPRAY_SQL = r"""
WITH r AS (
  SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE
    count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i'))::DOUBLE / count(*) * 100.0 END::DOUBLE AS fail_pct
  FROM auth_log)
SELECT fail_pct, fail_pct > 35 AS detected FROM r
"""

BRUTE_FORCE_IPS_SQL = r"""
SELECT src_ip, CAST(count(*) AS BIGINT) AS failures FROM auth_log
WHERE src_ip IS NOT NULL AND regexp_matches(action, 'fail|denied', 'i')
GROUP BY src_ip HAVING count(*) >= 5
"""

FAILURES_BY_USER_SQL = r"""
SELECT user_name, CAST(count(*) AS BIGINT) AS failures FROM auth_log
WHERE user_name IS NOT NULL AND regexp_matches(action, 'fail', 'i')
GROUP BY user_name
"""

AUTH_OUTCOMES_BY_IP_SQL = r"""
SELECT src_ip,
       CAST(count(*) FILTER (WHERE action = 'Success') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE action = 'Failed Login') AS BIGINT) AS failed_login
FROM auth_log WHERE src_ip IS NOT NULL AND action IS NOT NULL GROUP BY src_ip
"""

BRUTE_FORCE_CANDIDATES_SQL = r"""
WITH per_ip AS (
  SELECT src_ip,
         CAST(count(*) FILTER (WHERE regexp_matches(action, 'fail', 'i')) AS BIGINT) AS failures,
         CAST(count(*) AS BIGINT) AS total_auth
  FROM auth_log WHERE src_ip IS NOT NULL GROUP BY src_ip)
SELECT src_ip, failures, total_auth,
       printf('%.1f', failures::DOUBLE / total_auth * 100.0) || '%' AS failure_rate,
       CASE WHEN failures >= 20 THEN 'CRITICAL' WHEN failures >= 10 THEN 'HIGH' ELSE 'MEDIUM' END AS threat
FROM per_ip WHERE failures >= 5
"""
