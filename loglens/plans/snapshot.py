"""The dashboard job: one lookback, every panel, written as tables.

The lookback is applied once, each table anchored at its own newest event, and
the windowed logs are written to the run folder. Every panel then reads that
written copy: the lookback is shared by construction, lineage is cut (a lost
executor recomputes from the copy, not from the raw logs), and the raw logs are
read once. Malware panels that ignore the lookback read all alerts.

Panels are independent Spark jobs; a small thread pool submits them together so
the cluster runs them side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import attackers, auth, dns, firewall, malware, scoring, timeline, windowing
from loglens.session import new_run_dir
from loglens.sources.tables import Logs, read_logs

DEFAULT_LOOKBACK_MINUTES = 1440
PARALLEL_PANELS = 8


def windowed_copy(logs: Logs, minutes: int | None, run_dir: str) -> Logs:
    """Writes the lookback of each log under ``run_dir/window`` and reads it back."""
    spark = logs.fw.sparkSession
    tables = logs.tables()

    def write(name: str) -> str:
        path = f"{run_dir}/window/{name}"
        windowing.last_window(tables[name], minutes).write.mode("errorifexists").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        paths = dict(zip(tables, pool.map(write, tables)))
    out = {name: spark.read.parquet(path) for name, path in paths.items()}
    return Logs(out["fw_log"], out["auth_log"], out["dns_log"], out["malware_alert"])


def panels(w: Logs, all_alerts: DataFrame) -> dict[str, DataFrame]:
    """Every panel of the dashboard over the windowed logs ``w``."""
    return {
        "headline": scoring.headline(w),
        "kpi_summary": scoring.kpi_summary(w),
        "threat_factors": scoring.threat_factors(w),
        "attack_signals": scoring.attack_signals(w, names_from=all_alerts),
        "top_attackers": attackers.top_attackers(w.fw, w.auth),
        "brute_force_candidates": auth.brute_force_candidates(w.auth),
        "top_targets": firewall.top_targets(w.fw),
        "top_domains_flagged": dns.top_domains_flagged(w.dns),
        "top_queried_domains": dns.top_queried_domains(w.dns),
        "newest_dns_queries": dns.search_dns(w.dns),
        "suspicious_dns_events": dns.suspicious_dns_events(w.dns),
        "event_timeline": timeline.event_timeline(w),
        "firewall_volume": timeline.firewall_volume(w.fw),
        "dns_volume": timeline.dns_volume(w.dns),
        "auth_volume": timeline.auth_volume(w.auth),
        "firewall_by_source": firewall.firewall_by_source(w.fw),
        "firewall_by_port": firewall.firewall_by_port(w.fw),
        "external_activity": firewall.external_activity(w.fw),
        "failures_by_user": auth.failures_by_user(w.auth),
        "auth_outcomes_by_ip": auth.auth_outcomes_by_ip(w.auth),
        "dns_by_client": dns.dns_by_client(w.dns),
        "malware_profile": malware.malware_profile(all_alerts),
        "affected_hosts": malware.affected_hosts(all_alerts),
        "alerts_by_host": malware.alerts_by_host(all_alerts),
        "malware_details": malware.malware_details(all_alerts),
        "malware_markers": malware.malware_markers(all_alerts),
        "threat_names": malware.threat_names(all_alerts),
    }


def write_snapshot(logs: Logs, minutes: int | None, run_dir: str) -> DataFrame:
    """Writes the windowed logs and every panel under ``run_dir``; returns the
    headline row read back from its written panel."""
    spark = logs.fw.sparkSession
    w = windowed_copy(logs, minutes, run_dir)
    jobs = panels(w, logs.mal)

    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{run_dir}/panels/{name}")
        return name

    with ThreadPoolExecutor(max_workers=PARALLEL_PANELS) as pool:
        list(pool.map(write, jobs.items()))
    return spark.read.parquet(f"{run_dir}/panels/headline")


def security_snapshot(spark: SparkSession, log_dir: str, minutes: int | None = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """score, level and the six headline figures over the last ``minutes`` of each
    log; every panel is written under a new run folder of ``security_snapshot``."""
    return write_snapshot(read_logs(spark, log_dir), minutes, new_run_dir(spark, "security_snapshot"))
