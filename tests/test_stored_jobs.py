"""Jobs that keep tables at a fixed place: the event store, the daily report, the canonical
logs and the import of CSV folders. Logs and files are made up for these tests."""

import datetime as dt
import os
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean, pstdev

import pytest

from loglens.operators import beacons
from loglens.plans import daily, events, reports
from loglens.sources.tables import (
    AUTH, AUTH_SCHEMA, DNS, DNS_SCHEMA, FIREWALL, FIREWALL_SCHEMA, MALWARE, MALWARE_SCHEMA, table_path,
)
from oracle import assert_same

DAY = dt.datetime(2026, 3, 2)
UNSET = dt.datetime(1970, 1, 1)


def at(days, minutes=0):
    return DAY + dt.timedelta(days=days, minutes=minutes)


def write_logs(spark, folder, fw=(), auth=(), dns=(), mal=()):
    rows = {
        FIREWALL: ([(i, ts, at(5), "s", ip, 1, None, 443, "TCP", "deny", 1) for i, ts, ip in fw], FIREWALL_SCHEMA),
        AUTH: ([(i, ts, at(5), ip, "ann", "Failed Login", None, None) for i, ts, ip in auth], AUTH_SCHEMA),
        DNS: ([(i, ts, at(5), "10.0.0.1", name, "A", "NOERROR") for i, ts, name in dns], DNS_SCHEMA),
        MALWARE: ([(i, ts, "pc", "worm", "low", "none", None, "e") for i, ts in mal], MALWARE_SCHEMA),
    }
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.mode("overwrite").parquet(table_path(folder, name))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (events.build_event_store, events.BUILD_EVENT_STORE_SQL),
    (daily.daily_security_report, daily.DAILY_SECURITY_REPORT_SQL),
    (reports.dns_beacons, beacons.DNS_BEACONS_SQL),
])
def test_same_as_sql(spark, folder, job, sql):
    log_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, log_dir), log_dir, sql)


def test_event_store_repairs_times_and_replaces_itself(spark, scratch):
    place, fw = f"{scratch}/store", [(1, at(0), "a"), (1, at(0), "a"), (2, None, "b"), (3, UNSET, None)]
    write_logs(spark, scratch, fw=fw, mal=[(1, None), (2, UNSET)])
    summary = events.build_event_store(spark, scratch, place)
    assert {tuple(r) for r in summary.collect()} == {
        ("firewall", DAY.date(), 1, 1, 0), ("firewall", at(5).date(), 2, 0, 2),
        ("malware", None, 1, 0, 0), ("malware", UNSET.date(), 1, 0, 0),
    }

    def stored():
        return Counter(tuple(r) for r in events.read_events(spark, place).select("source", "log_id", "event_time", "src_ip").collect())

    first = stored()
    assert first["firewall", 2, at(5), "b"] == 1 and sum(first.values()) == 5
    events.build_event_store(spark, scratch, place)
    assert stored() == first
    assert os.path.isdir(f"{place}/source=firewall/day=2026-03-02")
    assert summary.count() == 4  # still readable after the later run


def test_event_store_cuts_large_days_into_small_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_FILE", 100)
    place = f"{scratch}/store"
    write_logs(spark, scratch, fw=[(i, at(0, i % 60), "a") for i in range(3000)], auth=[(i, at(i % 9), "a") for i in range(90)])
    assert sum(r.events for r in events.build_event_store(spark, scratch, place).collect()) == 3090
    # a task writes one file for each day it holds
    files = events.read_events(spark, place).groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in files) == 3090 and max(r["count"] for r in files) < 200


def test_late_records_change_their_day_and_the_next_change(spark, scratch):
    place, logs = f"{scratch}/report", f"{scratch}/logs"
    auth = [(i, at(i % 2, i), "203.0.113.9") for i in range(6)]  # three failures on each of two days
    write_logs(spark, logs, auth=auth, mal=[(9, at(2)), (10, None), (11, UNSET)])
    assert [(r.day, r.brute_force_ips, r.score, r.score_change) for r in daily.daily_security_report(spark, logs, place=place).collect()] == [
        (at(0).date(), 0, 20, None), (at(1).date(), 0, 20, 0), (at(2).date(), 0, 20, 0)]
    late = [(20 + i, at(1, 60 + i), "203.0.113.9") for i in range(2)]
    write_logs(spark, logs, auth=auth + late)  # without the alert of the third day
    day = at(1).date()
    assert [r.score for r in daily.daily_security_report(spark, logs, day, day, place).collect()] == [35]
    assert [(r.day, r.score, r.score_change) for r in daily.read_daily_report(spark, place).collect()] == [
        (at(0).date(), 20, None), (day, 35, 15), (at(2).date(), 20, -15)]


def test_beacons_are_the_same_in_any_slots(spark):
    clock = [(i, at(0, 5 * i), ("Beacon.example", "beacon.example.")[i % 2]) for i in range(10)]
    seldom = [(50 + i, at(0, i * i), "other.example") for i in range(12)]
    rows = [(i, ts, None, "10.0.0.1", name, "A", None) for i, ts, name in [*clock, clock[0], *seldom, (90, UNSET, "other.example")]]
    frame = spark.createDataFrame(rows, DNS_SCHEMA)
    for slot in (1, 7, 100_000):
        found = {r.domain: r for r in beacons.dns_beacons(frame, slot_minutes=slot).collect()}
        assert tuple(found["beacon.example"]) == ("10.0.0.1", "beacon.example", 10, 300.0, 0.0, at(0), at(0, 45))
        assert found["other.example"].mean_gap == pytest.approx(660)
        assert found["other.example"].gap_variation == pytest.approx(40**0.5 / 11)


def test_beacons_keep_odd_times(spark):
    """Copies, missing fields, fractions of seconds, times before 1970 and pairs below the limit."""
    draw = random.Random(3)
    times = [UNSET + dt.timedelta(hours=draw.randrange(-50, 50), microseconds=draw.randrange(10**6)) for _ in range(60)]
    rows = [(i, draw.choice([ts, ts, ts, None, UNSET]), None, draw.choice(["a", "a", "", None]), draw.choice(["X.ru", "x.ru.", "", None]), None, None)
            for i, ts in enumerate(times * 3)] + [(999, DAY, None, "b", "x.ru", None, None)]
    wanted = {}
    for _, ts, _, source, domain, *_ in rows:
        if source is not None and domain is not None and ts not in (None, UNSET):
            wanted.setdefault((source, "x.ru" if domain else ""), set()).add(ts)
    frame = spark.createDataFrame(rows, DNS_SCHEMA)
    found = {(r.client_ip, r.domain): r for r in beacons.dns_beacons(frame).collect()}
    assert found.keys() == {pair for pair, seen in wanted.items() if len(seen) >= 10} and len(found) == 3
    for pair, r in found.items():
        seen = sorted(wanted[pair])
        gaps = [(b - a).total_seconds() for a, b in pairwise(seen)]
        assert (r.times, r.first_seen, r.last_seen) == (len(seen), seen[0], seen[-1])
        assert (r.mean_gap, r.gap_variation) == pytest.approx((fmean(gaps), pstdev(gaps) / fmean(gaps)))
    assert beacons.dns_beacons(frame.limit(0)).collect() == []


def test_beacons_hold_no_table_of_slots(spark):
    """Only the removal of copies needs a hash table; slots are summed up in their order."""
    plan = beacons.dns_beacons(spark.createDataFrame([], DNS_SCHEMA))._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"\bHashAggregate\(", plan)) == 2


FILES = {
    "in/fw 1+2%.csv": "detected_at,SourceIP,port,Verdict\n2026-03-02 10:00:00,1.2.3.4,443,deny\njunk,1.2.3.4,80\n",
    "in/iocs.csv": "detected_at,machine,ioc\r\n2026-03-02T10:00:00,pc1,worm\r\n03/02/2026 11:00,pc2,worm\r\n",
    "in/none.csv": "",
    "in/blank.csv": "\n1,2\n",
    "in/cut/auth.csv": "2026-03-02 10:00:00,1.2.3.4,ann,failed\n",
    "in/cut/ports.csv": "tcp,443,deny\n",
    "in/wide.csv": "time,src_ip\n2026-03-02 10:00:00,1.2.3.4,extra\n",
    "in/quoted.csv": 'time,domain\n"2026-03-02 10:00:00","a,b"\n',
}
