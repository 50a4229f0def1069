"""Batch report jobs over a folder of log tables.

Each function takes a session and the folder holding ``fw_log``, ``auth_log``,
``dns_log`` and ``malware_alert`` and returns a lazy DataFrame over all rows
(re-sent copies included). Parameters the dashboard exposes (lookback, search
pattern, limits) are keyword arguments with the dashboard's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import attackers, beacons
from loglens.operators import auth as A
from loglens.operators import dns as D
from loglens.operators import firewall as FW
from loglens.operators import investigation as I
from loglens.operators import malware as M
from loglens.operators import scoring as S
from loglens.operators import sketches
from loglens.operators import timeline as T
from loglens.operators import windowing as W
from loglens.sources.tables import AUTH, DNS, FIREWALL, MALWARE, Logs, empty, read_logs, read_table

DEFAULT_LOOKBACK_MINUTES = 1440


def _t(spark: SparkSession, log_dir: str, name: str) -> DataFrame:
    return read_table(spark, log_dir, name)


# time scope

def time_bounds(spark: SparkSession, log_dir: str) -> DataFrame:
    return W.time_bounds(read_logs(spark, log_dir))


def lookback_windows(spark: SparkSession, log_dir: str) -> DataFrame:
    return W.lookback_windows(read_logs(spark, log_dir))


def last_window_filter(spark: SparkSession, log_dir: str, minutes: int | None = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    return W.last_window_ids(read_logs(spark, log_dir), minutes)


def source_counts(spark: SparkSession, log_dir: str, minutes: int | None = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    return W.source_counts(read_logs(spark, log_dir), minutes)


# firewall

def tag_ip_scope(spark: SparkSession, log_dir: str) -> DataFrame:
    return FW.tag_ip_scope(_t(spark, log_dir, FIREWALL))


def external_ips(spark: SparkSession, log_dir: str) -> DataFrame:
    return FW.external_ips(_t(spark, log_dir, FIREWALL))


def blocked_connections(spark: SparkSession, log_dir: str) -> DataFrame:
    return FW.blocked_connections(_t(spark, log_dir, FIREWALL))


def firewall_by_source(spark: SparkSession, log_dir: str) -> DataFrame:
    return FW.firewall_by_source(_t(spark, log_dir, FIREWALL))


def firewall_by_port(spark: SparkSession, log_dir: str) -> DataFrame:
    return FW.firewall_by_port(_t(spark, log_dir, FIREWALL))


def top_targets(spark: SparkSession, log_dir: str, n: int = 15) -> DataFrame:
    return FW.top_targets(_t(spark, log_dir, FIREWALL), n)


def external_activity(spark: SparkSession, log_dir: str, n: int = 100) -> DataFrame:
    return FW.external_activity(_t(spark, log_dir, FIREWALL), n)


def firewall_volume(spark: SparkSession, log_dir: str) -> DataFrame:
    return T.firewall_volume(_t(spark, log_dir, FIREWALL))


# authentication

def failed_auth_events(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.failed_auth_events(_t(spark, log_dir, AUTH))


def auth_failure_rate(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.auth_failure_rate(_t(spark, log_dir, AUTH))


def password_spray(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.password_spray(_t(spark, log_dir, AUTH))


def brute_force_ips(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.brute_force_ips(_t(spark, log_dir, AUTH))


def brute_force_candidates(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.brute_force_candidates(_t(spark, log_dir, AUTH))


def failures_by_user(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.failures_by_user(_t(spark, log_dir, AUTH))


def auth_outcomes_by_ip(spark: SparkSession, log_dir: str) -> DataFrame:
    return A.auth_outcomes_by_ip(_t(spark, log_dir, AUTH))


def auth_volume(spark: SparkSession, log_dir: str) -> DataFrame:
    return T.auth_volume(_t(spark, log_dir, AUTH))


# DNS

def suspicious_dns_events(spark: SparkSession, log_dir: str) -> DataFrame:
    return D.suspicious_dns_events(_t(spark, log_dir, DNS))


def suspicious_dns_hits(spark: SparkSession, log_dir: str) -> DataFrame:
    return D.suspicious_dns_hits(_t(spark, log_dir, DNS))


def dns_rcode_by_client(spark: SparkSession, log_dir: str) -> DataFrame:
    return D.dns_rcode_by_client(_t(spark, log_dir, DNS))


def dns_by_client(spark: SparkSession, log_dir: str) -> DataFrame:
    return D.dns_by_client(_t(spark, log_dir, DNS))


def top_domains_flagged(spark: SparkSession, log_dir: str, n: int = 15) -> DataFrame:
    return D.top_domains_flagged(_t(spark, log_dir, DNS), n)


def top_queried_domains(spark: SparkSession, log_dir: str, n: int = 15) -> DataFrame:
    return D.top_queried_domains(_t(spark, log_dir, DNS), n)


def search_dns(spark: SparkSession, log_dir: str, pattern: str = "c2|phish", n: int = 300) -> DataFrame:
    return D.search_dns(_t(spark, log_dir, DNS), pattern, n)


def dns_volume(spark: SparkSession, log_dir: str) -> DataFrame:
    return T.dns_volume(_t(spark, log_dir, DNS))


# malware

def malware_markers(spark: SparkSession, log_dir: str) -> DataFrame:
    return M.malware_markers(_t(spark, log_dir, MALWARE))


def malware_details(spark: SparkSession, log_dir: str) -> DataFrame:
    return M.malware_details(_t(spark, log_dir, MALWARE))


def alerts_by_host(spark: SparkSession, log_dir: str) -> DataFrame:
    return M.alerts_by_host(_t(spark, log_dir, MALWARE))


def affected_hosts(spark: SparkSession, log_dir: str) -> DataFrame:
    return M.affected_hosts(_t(spark, log_dir, MALWARE))


def threat_names(spark: SparkSession, log_dir: str) -> DataFrame:
    return M.threat_names(_t(spark, log_dir, MALWARE))


def malware_profile(spark: SparkSession, log_dir: str) -> DataFrame:
    return M.malware_profile(_t(spark, log_dir, MALWARE))


# cross-log

def event_timeline(spark: SparkSession, log_dir: str) -> DataFrame:
    return T.event_timeline(read_logs(spark, log_dir))


def top_attackers(spark: SparkSession, log_dir: str, n: int = 15) -> DataFrame:
    return attackers.top_attackers(_t(spark, log_dir, FIREWALL), _t(spark, log_dir, AUTH), n)


def threat_factors(spark: SparkSession, log_dir: str) -> DataFrame:
    return S.threat_factors(read_logs(spark, log_dir))


def threat_score(spark: SparkSession, log_dir: str) -> DataFrame:
    return S.threat_score(read_logs(spark, log_dir))


def threat_score_as_shipped(spark: SparkSession, log_dir: str) -> DataFrame:
    """The score with the two address-based rules off; the firewall log is not
    needed for it, so an empty one stands in."""
    logs = read_logs(spark, log_dir)
    logs = Logs(empty(spark, FIREWALL), logs.auth, logs.dns, logs.mal)
    return S.threat_score(logs, ip_rules=False)


def attack_signals(spark: SparkSession, log_dir: str) -> DataFrame:
    return S.attack_signals(read_logs(spark, log_dir))


def kpi_summary(spark: SparkSession, log_dir: str) -> DataFrame:
    return S.kpi_summary(read_logs(spark, log_dir))


# approximate

def approx_external_ip_count(spark: SparkSession, log_dir: str) -> DataFrame:
    return sketches.approx_external_ip_count(_t(spark, log_dir, FIREWALL))


def approx_top_domains(spark: SparkSession, log_dir: str) -> DataFrame:
    return sketches.approx_top_domains(_t(spark, log_dir, DNS))


# investigations

def failed_login_bursts(spark: SparkSession, log_dir: str, minutes: int = 10) -> DataFrame:
    return I.failed_login_bursts(_t(spark, log_dir, AUTH), minutes)


def port_scan_sources(spark: SparkSession, log_dir: str, minutes: int = 60) -> DataFrame:
    return I.port_scan_sources(_t(spark, log_dir, FIREWALL), minutes)


def compromised_logins(spark: SparkSession, log_dir: str, minutes: int = 60) -> DataFrame:
    return I.compromised_logins(_t(spark, log_dir, AUTH), minutes)


def address_profiles(spark: SparkSession, log_dir: str) -> DataFrame:
    return I.address_profiles(read_logs(spark, log_dir))


def new_domains(spark: SparkSession, log_dir: str, minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    return I.new_domains(_t(spark, log_dir, DNS), minutes)


def dns_beacons(spark: SparkSession, log_dir: str) -> DataFrame:
    return beacons.dns_beacons(_t(spark, log_dir, DNS))
