"""Every batch report against a DuckDB statement of what it returns, on the
small, medium and odd (nulls, repeats, repeated keys) tables."""

import os

import pytest

from loglens.operators import attackers, auth, dns, firewall, malware, prefix, scoring, timeline, windowing
from loglens.plans import reports, staged
from oracle import assert_same

CASES = {
    "source_counts": (reports.source_counts, windowing.SOURCE_COUNTS_SQL),
    "last_window_filter": (reports.last_window_filter, windowing.LAST_WINDOW_FILTER_SQL),
    "time_bounds": (reports.time_bounds, windowing.TIME_BOUNDS_SQL),
    "external_ips": (reports.external_ips, firewall.EXTERNAL_IPS_SQL),
    "tag_ip_scope": (reports.tag_ip_scope, firewall.TAG_IP_SCOPE_SQL),
    "blocked_connections": (reports.blocked_connections, firewall.BLOCKED_CONNECTIONS_SQL),
    "firewall_by_source": (reports.firewall_by_source, firewall.FIREWALL_BY_SOURCE_SQL),
    "firewall_by_port": (reports.firewall_by_port, firewall.FIREWALL_BY_PORT_SQL),
    "top_targets": (reports.top_targets, firewall.TOP_TARGETS_SQL),
    "external_activity": (reports.external_activity, firewall.EXTERNAL_ACTIVITY_SQL),
    "auth_failure_rate": (reports.auth_failure_rate, auth.AUTH_FAILURE_RATE_SQL),
    "password_spray": (reports.password_spray, auth.PASSWORD_SPRAY_SQL),
    "brute_force_ips": (reports.brute_force_ips, auth.BRUTE_FORCE_IPS_SQL),
    "brute_force_candidates": (reports.brute_force_candidates, auth.BRUTE_FORCE_CANDIDATES_SQL),
    "failures_by_user": (reports.failures_by_user, auth.FAILURES_BY_USER_SQL),
    "auth_outcomes_by_ip": (reports.auth_outcomes_by_ip, auth.AUTH_OUTCOMES_BY_IP_SQL),
    "failed_auth_events": (reports.failed_auth_events, auth.FAILED_AUTH_EVENTS_SQL),
    "suspicious_dns_events": (reports.suspicious_dns_events, dns.SUSPICIOUS_DNS_EVENTS_SQL),
    "suspicious_dns_hits": (reports.suspicious_dns_hits, dns.SUSPICIOUS_DNS_HITS_SQL),
    "dns_by_client": (reports.dns_by_client, dns.DNS_BY_CLIENT_SQL),
    "top_domains_flagged": (reports.top_domains_flagged, dns.TOP_DOMAINS_FLAGGED_SQL),
    "top_queried_domains": (reports.top_queried_domains, dns.TOP_QUERIED_DOMAINS_SQL),
    "search_dns": (reports.search_dns, dns.SEARCH_DNS_SQL),
    "malware_markers": (reports.malware_markers, malware.MALWARE_MARKERS_SQL),
    "malware_details": (reports.malware_details, malware.MALWARE_DETAILS_SQL),
    "alerts_by_host": (reports.alerts_by_host, malware.ALERTS_BY_HOST_SQL),
    "affected_hosts": (reports.affected_hosts, malware.AFFECTED_HOSTS_SQL),
    "threat_names": (reports.threat_names, malware.THREAT_NAMES_SQL),
    "malware_profile": (reports.malware_profile, malware.MALWARE_PROFILE_SQL),
    "top_attackers": (reports.top_attackers, attackers.TOP_ATTACKERS_SQL),
    "auth_volume": (reports.auth_volume, timeline.AUTH_VOLUME_SQL),
    "firewall_volume": (reports.firewall_volume, timeline.FIREWALL_VOLUME_SQL),
    "chronological_prefix": (staged.chronological_prefix, prefix.CHRONOLOGICAL_PREFIX_SQL),
    "threat_factors": (reports.threat_factors, scoring.THREAT_FACTORS_SQL),
    "threat_score": (reports.threat_score, scoring.THREAT_SCORE_SQL),
    "threat_score_as_shipped": (reports.threat_score_as_shipped, scoring.THREAT_SCORE_AS_SHIPPED_SQL),
    "kpi_summary": (reports.kpi_summary, scoring.KPI_SUMMARY_SQL),
    "attack_signals": (reports.attack_signals, scoring.ATTACK_SIGNALS_SQL),
    "lookback_windows": (reports.lookback_windows, windowing.LOOKBACK_WINDOWS_SQL),
    "threat_score_by_lookback": (staged.threat_score_by_lookback, staged.THREAT_SCORE_BY_LOOKBACK_SQL),
    "replay_threat_score": (staged.replay_threat_score, staged.REPLAY_THREAT_SCORE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fn, sql = CASES[name]
    assert_same(fn(spark, log_dir), log_dir, sql)


@pytest.mark.parametrize("name", ["threat_score", "attack_signals", "top_attackers", "malware_profile",
                                  "chronological_prefix", "brute_force_candidates", "external_activity"])
def test_matches_sql_medium(spark, sf01, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf01), sf01, sql)


def test_event_timeline(spark, sf001):
    assert_same(reports.event_timeline(spark, sf001), sf001, timeline.EVENT_TIMELINE_SQL)
