"""Readers for the four security-log tables stored as Parquet.

A log folder holds ``fw_log``, ``auth_log``, ``dns_log`` and ``malware_alert``
(each a Parquet file or folder). Their columns already carry the canonical role
names the operators use: ``ts``, ``src_ip``, ``dst_ip``, ``dst_port``, ``action``,
``user_name``, ``domain``, ``hostname`` and ``threat``.

Reading is lazy: Catalyst prunes columns and pushes filters into each scan, so
an operator that needs two columns reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FIREWALL = "fw_log"
AUTH = "auth_log"
DNS = "dns_log"
MALWARE = "malware_alert"
UPLOADS = "upload_lines"

FIREWALL_SCHEMA = (
    "log_id BIGINT, ts TIMESTAMP_NTZ, received TIMESTAMP_NTZ, sensor STRING, src_ip STRING, "
    "src_port INT, dst_ip STRING, dst_port INT, protocol STRING, action STRING, bytes BIGINT"
)
AUTH_SCHEMA = (
    "log_id BIGINT, ts TIMESTAMP_NTZ, received TIMESTAMP_NTZ, src_ip STRING, user_name STRING, "
    "action STRING, auth_method STRING, target STRING"
)
DNS_SCHEMA = (
    "log_id BIGINT, ts TIMESTAMP_NTZ, received TIMESTAMP_NTZ, src_ip STRING, domain STRING, "
    "query_type STRING, rcode STRING"
)
MALWARE_SCHEMA = (
    "alert_id BIGINT, ts TIMESTAMP_NTZ, hostname STRING, threat STRING, severity STRING, "
    "action_taken STRING, file_path STRING, engine STRING"
)
UPLOAD_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"

SCHEMAS = {
    FIREWALL: FIREWALL_SCHEMA,
    AUTH: AUTH_SCHEMA,
    DNS: DNS_SCHEMA,
    MALWARE: MALWARE_SCHEMA,
    UPLOADS: UPLOAD_SCHEMA,
}

# Source names used in reports, per table.
SOURCE_NAMES = {FIREWALL: "firewall", AUTH: "auth", DNS: "dns", MALWARE: "malware"}
# Row identifier per table; re-sent copies of a log record share it.
ID_COLUMNS = {FIREWALL: "log_id", AUTH: "log_id", DNS: "log_id", MALWARE: "alert_id"}


def table_path(log_dir: str, name: str) -> str:
    return f"{log_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, log_dir: str, name: str) -> DataFrame:
    """One log table; its schema is declared, so a missing column fails early."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(log_dir, name))


@dataclass(frozen=True)
class Logs:
    """The four logs of one analysis. Any of them may be empty."""

    fw: DataFrame
    auth: DataFrame
    dns: DataFrame
    mal: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {FIREWALL: self.fw, AUTH: self.auth, DNS: self.dns, MALWARE: self.mal}

    def map(self, fn) -> "Logs":
        """Apply ``fn(name, df)`` to each table."""
        t = {k: fn(k, v) for k, v in self.tables().items()}
        return Logs(t[FIREWALL], t[AUTH], t[DNS], t[MALWARE])


def read_logs(spark: SparkSession, log_dir: str) -> Logs:
    """The four log tables of a folder."""
    return Logs(
        read_table(spark, log_dir, FIREWALL),
        read_table(spark, log_dir, AUTH),
        read_table(spark, log_dir, DNS),
        read_table(spark, log_dir, MALWARE),
    )


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty, typed log table."""
    return spark.createDataFrame([], SCHEMAS[name])
