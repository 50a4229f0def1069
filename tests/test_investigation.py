"""Investigation reports against plain self-joins, and on small made-up logs."""

import datetime as dt
import os

import pytest

from loglens.operators import investigation as I
from loglens.plans import reports, worklist
from loglens.sources.tables import AUTH_SCHEMA, FIREWALL_SCHEMA, read_logs
from oracle import assert_same

DAY = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", [
    (reports.failed_login_bursts, I.FAILED_LOGIN_BURSTS_SQL),
    (reports.port_scan_sources, I.PORT_SCAN_SOURCES_SQL),
    (reports.compromised_logins, I.COMPROMISED_LOGINS_SQL),
    (reports.new_domains, I.NEW_DOMAINS_SQL),
    (worklist.response_worklist, worklist.RESPONSE_WORKLIST_SQL),
])
def test_same_as_self_joins(spark, folder, report, sql):
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(report(spark, log_dir), log_dir, sql)


def logins(spark, rows):
    """Made-up attempts: (id, minutes after midnight, action), all from one address."""
    return spark.createDataFrame(
        [(i, DAY + dt.timedelta(minutes=m), None, "203.0.113.9", "ann", a, None, None) for i, m, a in rows], AUTH_SCHEMA)


def test_burst_slides_over_the_clock(spark):
    at = [598, 599, 601, 602, 608]
    rows = [(i, m, "Failed Login") for i, m in enumerate(at)]
    [row] = I.failed_login_bursts(logins(spark, rows + rows[:2])).collect()
    assert tuple(row) == ("203.0.113.9", 5, 1, 5, DAY + dt.timedelta(minutes=598), True)
    spread = [(i, 1440 * i, "denied") for i in range(5)]
    [row] = I.failed_login_bursts(logins(spark, spread)).collect()
    assert (row.failures, row.days, row.peak_failures, row.burst) == (5, 5, 1, False)


def test_success_after_failures_exactly_an_hour_ago(spark):
    failures = [(i, 100, "Failed Login") for i in range(5)]
    found = I.compromised_logins(logins(spark, [*failures, (9, 160, "Success"), (10, 161, "Success"), (11, 100, "Success")]))
    assert [(r.log_id, r.prior_failures) for r in found.collect()] == [(9, 5)]


def test_scan_needs_its_ports_within_the_hour(spark):
    def hits(source, step):
        return [(p, DAY + dt.timedelta(minutes=580 + p * step), None, "fw", source, None, None, p, None, None, None)
                for p in range(15)]

    fw = spark.createDataFrame(hits("203.0.113.1", 60 / 14) + hits("203.0.113.2", 90), FIREWALL_SCHEMA)
    assert [tuple(r) for r in I.port_scan_sources(fw).collect()] == [("203.0.113.1", 15, 0)]


def test_profiles_account_for_every_row(spark, sf01):
    logs = read_logs(spark, sf01)
    found = reports.address_profiles(spark, sf01)
    total = found.groupBy().sum("firewall_events", "logins", "dns_queries").first()
    assert tuple(total) == tuple(t.where("src_ip IS NOT NULL").count() for t in (logs.fw, logs.auth, logs.dns))
    assert found.count() == found.select("src_ip").distinct().count()
    brute = {r.src_ip for r in reports.brute_force_ips(spark, sf01).collect()}
    assert brute == {r.src_ip for r in found.where("failed_logins >= 5").collect()}
