"""Streams equal their batch queries once drained, across several micro-batches
and a stop/restart on the same checkpoint."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loglens.operators import auth, dns, firewall, scoring, timeline, windowing
from loglens.session import work_root
from loglens.sources.tables import AUTH, DNS, FIREWALL, MALWARE, read_logs
from loglens.streaming import monitors
from loglens.streaming.common import StreamRun


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def write_parts(src: str, dest: str, first: int, last: int, parts: int) -> None:
    """Slices ``parts`` consecutive pieces (in stored order) of a Parquet file and
    writes pieces ``first``..``last-1`` as separate files into ``dest``."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def feed(spark):
    """Input folders per table, first holding 2 of 4 pieces."""
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = f"{work_root(spark)}/stream-input-{os.getpid()}"
    folders = {}
    for key, name in (("fw", FIREWALL), ("auth", AUTH), ("dns", DNS), ("mal", MALWARE)):
        folders[key] = os.path.join(root, name)
        write_parts(os.path.join(log_dir, f"{name}.parquet"), folders[key], 0, 2, 4)
    return log_dir, folders


def finish(log_dir, folders):
    for key, name in (("fw", FIREWALL), ("auth", AUTH), ("dns", DNS), ("mal", MALWARE)):
        write_parts(os.path.join(log_dir, f"{name}.parquet"), folders[key], 2, 4, 4)


@pytest.fixture(scope="module")
def drained(spark, feed):
    """Runs every monitor on half the input, then again on the same runs after the
    rest has arrived."""
    log_dir, folders = feed
    runs = {k: StreamRun.fresh(spark, f"test-{k}") for k in ("timeline", "score", "alerts", "dns", "window")}

    def run_all():
        monitors.start_timeline(spark, {k: folders[k] for k in ("fw", "auth", "dns")}, runs["timeline"],
                                max_files_per_trigger=1)
        monitors.start_threat_score(spark, folders, runs["score"], max_files_per_trigger=1)
        monitors.start_brute_force_alerts(spark, folders["auth"], runs["alerts"], max_files_per_trigger=1)
        monitors.start_suspicious_dns(spark, folders["dns"], runs["dns"], max_files_per_trigger=1)
        monitors.start_last_window(spark, folders["fw"], runs["window"], max_files_per_trigger=1)

    run_all()
    half = monitors.read_threat_score(spark, runs["score"]).first()
    finish(log_dir, folders)
    run_all()
    return log_dir, runs, half


def test_timeline(spark, drained):
    log_dir, runs, _ = drained
    batch = timeline.event_timeline(read_logs(spark, log_dir)).filter("events > 0")
    assert _rows(monitors.read_timeline(spark, runs["timeline"])) == _rows(batch)


def test_threat_score(spark, drained):
    log_dir, runs, half = drained
    logs = read_logs(spark, log_dir)
    got = monitors.read_threat_score(spark, runs["score"]).first()
    score = scoring.threat_score(logs).first()
    kpi = scoring.kpi_summary(logs).first()
    assert (got.score, got.level) == (score.score, score.level)
    assert got.total_events == kpi.total_events and got.blocked == kpi.blocked
    assert got.failed_logins == kpi.failed_logins and abs(got.fail_pct - kpi.fail_pct) < 1e-9
    assert got.malware_hits == kpi.malware_hits and got.suspicious_dns == kpi.suspicious_dns
    assert got.brute_force_ips == auth.brute_force_ips(logs.auth).count()
    assert got.external_ips == firewall.external_ips(logs.fw).count()
    assert half.total_events < got.total_events


def test_brute_force_alerts(spark, drained):
    log_dir, runs, _ = drained
    batch = auth.brute_force_ips(read_logs(spark, log_dir).auth)
    assert _rows(monitors.read_brute_force_alerts(spark, runs["alerts"])) == _rows(batch)
    raised = monitors.read_alert_batches(spark, runs["alerts"]).collect()
    assert len({r.src_ip for r in raised}) == len(raised) == batch.count()
    assert all(r.failures >= 5 for r in raised)
    assert len({r.batch_id for r in raised}) > 1  # some only after the restart


def test_suspicious_dns(spark, drained):
    log_dir, runs, _ = drained
    batch = dns.suspicious_dns_events(read_logs(spark, log_dir).dns)
    assert _rows(monitors.read_suspicious_dns(spark, runs["dns"])) == _rows(batch)


def test_last_window(spark, drained):
    log_dir, runs, _ = drained
    batch = windowing.last_window(read_logs(spark, log_dir).fw, 60).select("log_id", "ts")
    assert _rows(monitors.read_last_window(spark, runs["window"], 60)) == _rows(batch)


def test_dashboard_matches_snapshot(spark, feed, drained):
    from loglens.plans import snapshot
    from loglens.streaming import ingest

    log_dir, folders = feed
    run = StreamRun.fresh(spark, "test-dashboard")
    ingest.start_dashboard(spark, folders, run, max_files_per_trigger=2)
    live = ingest.read_dashboard(spark, run).drop("panels").first()
    batch = snapshot.security_snapshot(spark, log_dir).first()
    assert tuple(live) == tuple(batch)
