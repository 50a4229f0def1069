"""Score rules at their thresholds, on small hand-built logs, and the staged
scores (per lookback, during a replay) against a direct per-stage computation."""

import datetime as dt
import os
from fractions import Fraction

import pytest

from loglens.operators import auth, dns, firewall, prefix, scoring, windowing
from loglens.plans import staged
from loglens.sources.tables import AUTH_SCHEMA, DNS_SCHEMA, FIREWALL_SCHEMA, MALWARE_SCHEMA, Logs, read_logs

T0 = dt.datetime(2026, 3, 2, 10, 0)


def make_logs(spark, fw=(), auth_rows=(), dns_rows=(), mal=()):
    """Small logs; addresses, names and domains are made up for the test."""
    fw_rows = [(i, T0, T0, "fw-1", ip, None, None, None, None, action, None) for i, (ip, action) in enumerate(fw)]
    au = [(i, T0, T0, ip, "user", action, "password", "vpn") for i, (ip, action) in enumerate(auth_rows)]
    dn = [(i, T0, T0, "10.0.0.1", d, "A", "NOERROR") for i, d in enumerate(dns_rows)]
    ml = [(i, T0, h, t, "high", "quarantined", None, "av") for i, (h, t) in enumerate(mal)]
    return Logs(spark.createDataFrame(fw_rows, FIREWALL_SCHEMA), spark.createDataFrame(au, AUTH_SCHEMA),
                spark.createDataFrame(dn, DNS_SCHEMA), spark.createDataFrame(ml, MALWARE_SCHEMA))


def score(spark, **kw):
    return scoring.threat_score(make_logs(spark, **kw)).first()


def test_empty_logs_score_zero(spark):
    s = score(spark)
    assert (s.score, s.level, s.summary) == (0, "NORMAL", "No active threat signals")
    rate = auth.auth_failure_rate(make_logs(spark).auth).first()
    assert (rate.failed_logins, rate.total, rate.fail_pct) == (0, 0, 0.0)


@pytest.mark.parametrize("n,points", [(1, 10), (2, 20), (3, 30), (4, 30)])
def test_external_points(spark, n, points):
    s = score(spark, fw=[(f"203.0.113.{i}", "Allow") for i in range(n)])
    assert s.score == points


@pytest.mark.parametrize("n,points", [(1, 15), (2, 30), (3, 35), (4, 35)])
def test_brute_force_points(spark, n, points):
    # internal addresses so only the brute-force rule fires besides the spray rule
    rows = [(f"10.0.0.{i}", "FAILURE") for i in range(n) for _ in range(5)] + [("10.9.9.9", "Success")] * 1000
    assert score(spark, auth_rows=rows).score == points


def test_brute_force_threshold(spark):
    rows = [("10.0.0.1", "Failed Login")] * 4 + [("10.0.0.2", "Access Denied")] * 5
    ips = {r.src_ip: r.failures for r in auth.brute_force_ips(make_logs(spark, auth_rows=rows).auth).collect()}
    assert ips == {"10.0.0.2": 5}


@pytest.mark.parametrize("fails,total,detected", [(7, 20, False), (8, 20, True), (1, 1, True), (0, 0, False)])
def test_password_spray(spark, fails, total, detected):
    rows = [("10.0.0.1", "failed")] * fails + [("10.0.0.1", "Success")] * (total - fails)
    assert auth.password_spray(make_logs(spark, auth_rows=rows).auth).first().detected is detected


@pytest.mark.parametrize("n,points", [(1, 10), (2, 20), (3, 25), (4, 25)])
def test_dns_points(spark, n, points):
    assert score(spark, dns_rows=["a.ru"] * n).score == points


def test_dns_hits_are_a_maximum(spark):
    logs = make_logs(spark, dns_rows=["malware-c2.net"] * 2 + ["a.ru"] * 3)
    hits = dns.suspicious_dns_hits(logs.dns).first()
    assert (hits.blocklist_hits, hits.tld_hits, hits.hits) == (2, 3, 3)
    assert dns.suspicious_dns_events(logs.dns).count() == 5


def test_domain_flags(spark):
    names = ["A.RU", "a.ml", "MALWARE-C2.NET", "sub.malware-c2.net", "a.ru.", "evil-corp.xyz", None, ""]
    logs = make_logs(spark, dns_rows=names)
    long_list = {r.domain: r.suspicious for r in dns.top_domains_flagged(logs.dns, 20).collect()}
    short_list = {r.domain: r.suspicious for r in dns.top_queried_domains(logs.dns, 20).collect()}
    assert long_list == {"A.RU": True, "a.ml": True, "MALWARE-C2.NET": False, "sub.malware-c2.net": False,
                         "a.ru.": False, "evil-corp.xyz": True, "": False}
    assert short_list["a.ml"] is False and short_list["A.RU"] is True


@pytest.mark.parametrize("n,points,level", [(1, 20, "ELEVATED"), (2, 40, "HIGH"), (3, 40, "HIGH")])
def test_malware_points(spark, n, points, level):
    s = score(spark, mal=[("h", "Beacon.Generic")] * n)
    assert (s.score, s.level) == (points, level)
    assert s.summary == f"Malware alerts ({n}) (+{points})"


def test_levels_and_cap(spark):
    s = score(spark, fw=[(f"203.0.113.{i}", "Allow") for i in range(3)],
              mal=[("h", "x")] * 2, dns_rows=["a.ru"] * 3)
    assert (s.score, s.level) == (95, "CRITICAL")
    s = score(spark, fw=[(f"203.0.113.{i}", "Allow") for i in range(3)], mal=[("h", "x")] * 2,
              dns_rows=["a.ru"] * 3, auth_rows=[(f"10.0.0.{i}", "fail") for i in range(3) for _ in range(5)])
    assert s.score == 100
    assert score(spark, dns_rows=["a.ru"]).level == "NORMAL"
    assert score(spark, fw=[("1.1.1.1", "x")], dns_rows=["a.ru"] * 3).level == "ELEVATED"


def test_scope_edges(spark):
    internal = ["10.0.0.1", "127.0.0.1", "172.16.0.1", "172.31.0.1", "192.168.0.1", "10.junk", None]
    external = ["172.15.0.1", "172.32.0.1", "100.0.0.1", "169.254.0.1", "::1", "junk", "", " 10.0.0.8"]
    logs = make_logs(spark, fw=[(ip, "Allow") for ip in internal + external])
    tags = {r.src_ip: r.is_internal for r in firewall.tag_ip_scope(logs.fw).collect()}
    assert all(tags[ip] for ip in internal) and not any(tags[ip] for ip in external)
    assert {r.src_ip for r in firewall.external_ips(logs.fw).collect()} == set(external)


def test_blocked_and_failures(spark):
    logs = make_logs(spark, fw=[("1.1.1.1", a) for a in ["Blocked", "DENY", "dropped", "REJECT ", "Denied", None]],
                     auth_rows=[("1.1.1.1", a) for a in ["FAILURE", "Access Denied", None, "Unsuccessful"]])
    assert firewall.blocked_connections(logs.fw).first().blocked == 4
    flags = {r.action: (r.broad, r.narrow) for r in auth.failed_auth_events(logs.auth).collect()}
    assert flags == {"FAILURE": (True, True), "Access Denied": (True, False)}


def test_lookback_edges(spark):
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=60), None]
    rows = [(i, t, T0, "fw", "1.1.1.1", None, None, None, None, "Allow", None) for i, t in enumerate(times)]
    fw = spark.createDataFrame(rows, FIREWALL_SCHEMA)
    assert sorted(r.log_id for r in windowing.last_window(fw, 30).collect()) == [1, 2]
    assert windowing.last_window(fw, None).count() == 4


def test_lookback_labels(spark):
    rows = [(0, T0, T0, "fw", None, None, None, None, None, None, None),
            (1, T0 + dt.timedelta(minutes=1500), T0, "fw", None, None, None, None, None, None, None)]
    logs = make_logs(spark)
    logs = Logs(spark.createDataFrame(rows, FIREWALL_SCHEMA), logs.auth, logs.dns, logs.mal)
    got = [(r.label, r.minutes) for r in windowing.lookback_windows(logs).orderBy("ordinal").collect()]
    assert got[0] == ("Last 1h 40m", 100) and got[2] == ("Last 5h", 300)
    assert got[-2] == ("Last 23h 20m", 1400) and got[-1] == ("Full", None)
    assert [r.label for r in windowing.lookback_windows(make_logs(spark)).collect()] == ["Full"]


@pytest.mark.parametrize("n,kept", [(0, 0), (1, 1), (2, 1), (10, 8)])
def test_prefix_sizes(spark, n, kept):
    rows = [(i, T0 + dt.timedelta(seconds=i), T0, "fw", None, None, None, None, None, None, None) for i in range(n)]
    fw = spark.createDataFrame(rows, FIREWALL_SCHEMA)
    out = prefix.chronological_prefix(fw, "log_id", Fraction(4, 5))
    assert sorted(r.log_id for r in out.collect()) == list(range(kept))


def test_prefix_copies_and_null_times(spark):
    # one record sent 7 times at the boundary, and rows without a time cut first
    rows = [(1, T0, T0, "fw", None, None, None, None, None, None, None)] * 7
    rows += [(i, T0 - dt.timedelta(minutes=i), T0, "fw", None, None, None, None, None, None, None) for i in range(2, 6)]
    rows += [(i, None, T0, "fw", None, None, None, None, None, None, None) for i in range(6, 9)]
    fw = spark.createDataFrame(rows, FIREWALL_SCHEMA).repartition(3)
    out = sorted(r.log_id for r in prefix.chronological_prefix(fw, "log_id", Fraction(1, 2)).collect())
    assert out == [1, 1, 1, 2, 3, 4, 5]  # 14 rows -> 7: the 4 earlier records, then 3 of the 7 copies


def test_score_by_lookback_matches_direct(spark, sf001):
    logs = read_logs(spark, sf001)
    got = {r.label: (r.minutes, r.score, r.level) for r in staged.score_by_lookback(logs).collect()}
    for w in windowing.lookback_windows(logs).collect():
        direct = scoring.threat_score(windowing.last_window_logs(logs, w.minutes)).first()
        assert got[w.label] == (w.minutes, direct.score, direct.level)


def test_replay_matches_direct(spark):
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    logs = read_logs(spark, log_dir)
    got = {r.progress: r for r in staged.replay_score(logs).collect()}
    for k in (40, 45, 50):
        frac = Fraction(k, 50)
        cut = Logs(prefix.chronological_prefix(logs.fw, "log_id", frac),
                   prefix.chronological_prefix(logs.auth, "log_id", frac),
                   prefix.chronological_prefix(logs.dns, "log_id", frac),
                   prefix.chronological_prefix(logs.mal, "alert_id", frac))
        direct = scoring.threat_score(cut).first()
        total = sum(df.count() for df in (cut.fw, cut.auth, cut.dns, cut.mal))
        row = got[float(frac)]
        assert (row.score, row.level, row.total_events) == (direct.score, direct.level, total)
    totals = [got[p].total_events for p in sorted(got)]
    assert totals == sorted(totals)
    full = scoring.threat_score(logs).first()
    assert got[1.0].score == full.score


def test_score_plan_stays_in_jvm(spark, sf001):
    plan = scoring.threat_score(read_logs(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan
    fw = read_logs(spark, sf001).fw
    scan = firewall.external_ips(fw)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<src_ip:string>" in scan


def test_prefix_survives_a_bad_bracket(spark, sf001, monkeypatch):
    # a bracket that misses every rank must fall back to the full search
    fw = read_logs(spark, sf001).fw
    expected = sorted(r.log_id for r in prefix.chronological_prefix(fw, "log_id", Fraction(4, 5)).collect())

    def wrong(keyed, ranks, timed, t_lo, t_hi):
        return {q: prefix._Target(prefix.KEY_TIME, None, t_lo, t_lo, 0) for q in ranks}

    monkeypatch.setattr(prefix, "_brackets", wrong)
    got = sorted(r.log_id for r in prefix.chronological_prefix(fw, "log_id", Fraction(4, 5)).collect())
    assert got == expected


def test_search_patterns(spark):
    logs = make_logs(spark, dns_rows=["a.C2.example", "phish.test", "other.org", None])
    assert dns.search_dns(logs.dns, "c2|phish").count() == 2
    assert dns.search_dns(logs.dns, "").count() == 4
    with pytest.raises(ValueError, match="invalid search pattern"):
        dns.search_dns(logs.dns, "([unclosed")
