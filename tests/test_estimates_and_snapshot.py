"""The two estimates against exact counts, within their stated bounds, and the
dashboard snapshot against its panels' own queries on the same windowed input."""

import os
from collections import Counter

import pytest

from loglens.operators import scoring, windowing
from loglens.plans import reports, snapshot
from loglens.session import new_run_dir
from loglens.sources.tables import read_logs
from oracle import duck_rows

EXTERNAL = r"^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\."


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_external_ip_estimate(spark, scale):
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, rows = duck_rows(log_dir, f"SELECT count(DISTINCT src_ip) FROM fw_log WHERE src_ip IS NOT NULL "
                                 f"AND NOT regexp_matches(src_ip, '{EXTERNAL}')")
    exact = rows[0][0]
    estimate = reports.approx_external_ip_count(spark, log_dir).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_domains(spark, scale):
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, counts = duck_rows(log_dir, "SELECT domain, count(*) FROM dns_log WHERE domain IS NOT NULL GROUP BY domain")
    exact = dict(counts)
    n = sum(exact.values())
    got = {r.domain: r.queries_estimate for r in reports.approx_top_domains(spark, log_dir).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {d for d in got if exact[d] < 0.009 * n}
    assert all(abs(got[d] - exact[d]) <= 0.01 * exact[d] for d in got)


def test_heavy_domains_with_few_counters(spark, sf01):
    # a sketch far smaller than the number of names still keeps its error bound
    from loglens.operators import sketches
    dns = read_logs(spark, sf01).dns
    exact = Counter(r.domain for r in dns.select("domain").collect() if r.domain is not None)
    n = sum(exact.values())
    got = {r.domain: r.queries_estimate for r in sketches.approx_top_domains(dns, 0.01, tracked=256).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(abs(got[d] - exact[d]) <= 3.5 * n / 256 for d in got)


def test_snapshot_matches_panels(spark, sf001):
    logs = read_logs(spark, sf001)
    run = new_run_dir(spark, "test-snapshot")
    head = snapshot.write_snapshot(logs, 1440, run).first()
    windowed = windowing.last_window_logs(logs, 1440)
    score = scoring.threat_score(windowed).first()
    kpi = scoring.kpi_summary(windowed).first()
    assert (head.score, head.level) == (score.score, score.level)
    assert (head.total_events, head.blocked, head.failed_logins, head.malware_hits, head.suspicious_dns) == (
        kpi.total_events, kpi.blocked, kpi.failed_logins, kpi.malware_hits, kpi.suspicious_dns)

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    expected = snapshot.panels(windowed, logs.mal)
    assert {"malware_details", "newest_dns_queries", "top_attackers"} <= set(expected)
    for name, panel in expected.items():
        if name != "event_timeline":  # millions of empty buckets; compared by count below
            assert rows(spark.read.parquet(f"{run}/panels/{name}")) == rows(panel), name
    assert spark.read.parquet(f"{run}/panels/event_timeline").count() == expected["event_timeline"].count()
