"""Malware-alert analytics. These panels ignore the lookback: they always use
every alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

MALWARE_COLUMNS = ["alert_id", "ts", "hostname", "threat", "severity", "action_taken", "file_path", "engine"]


def malware_markers(mal: DataFrame) -> DataFrame:
    """One timeline marker per alert, labelled with its detection name."""
    return mal.select("alert_id", "ts", F.col("threat").alias("label"))


def malware_details(mal: DataFrame) -> DataFrame:
    """Every alert with all its columns."""
    return mal.select(*MALWARE_COLUMNS)


def alerts_by_host(mal: DataFrame) -> DataFrame:
    """Alerts per host name (exact text), most alerts first, without a limit."""
    return (
        mal.filter(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .orderBy(F.desc("alerts"), F.asc("hostname"))
    )


def affected_hosts(mal: DataFrame) -> DataFrame:
    """Distinct hosts (null is one host of its own) with the earliest alert time."""
    return mal.groupBy("hostname").agg(F.min("ts").alias("first_seen"))


def threat_names(mal: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` distinct detection names by first appearance: each name
    (null included) sits at its earliest time, names without any time come last,
    ties by name with null last. Output: rank (1..n) and threat."""
    order = [F.asc_nulls_last("first_ts"), F.asc_nulls_last("threat")]
    top = mal.groupBy("threat").agg(F.min("ts").alias("first_ts")).orderBy(*order).limit(n)
    # the window ranks at most n rows, the result of the limit above
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "threat")


def malware_profile(mal: DataFrame, max_distinct: int = 30, max_columns: int = 3) -> DataFrame:
    """Value counts of the first ``max_columns`` text columns (table order) having at
    most ``max_distinct`` distinct non-null values.

    A first pass estimates each text column's distinct count with a HyperLogLog
    sketch (one row comes back). Columns whose estimate is far above the limit (paths,
    host names) cannot qualify and are never grouped; the remaining few are
    unpivoted to (column, value) pairs and counted exactly, and the exact distinct
    counts decide which columns qualify.
    """
    text_cols = [f.name for f in mal.schema.fields if isinstance(f.dataType, StringType)]
    estimates = mal.agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 12)), F.lit(0)).alias(c) for c in text_cols
    ]).first() if text_cols else {}
    # the sketch is practically exact at these cardinalities; the margin absorbs the
    # rest, including the empty string, which the sketch does not count
    candidates = [c for c in text_cols if estimates[c] <= 4 * max_distinct + 16]
    if not candidates:
        return mal.sparkSession.createDataFrame([], "column_name STRING, value STRING, alerts BIGINT")
    order = {c: i for i, c in enumerate(text_cols)}
    pairs = (
        mal.select(F.explode(F.array(*[
            F.struct(F.lit(order[c]).alias("col_order"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in candidates
        ])).alias("p"))
        .select("p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("col_order", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    eligible = (
        pairs.groupBy("col_order")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("distinct_values") <= max_distinct)
        .orderBy("col_order")
        .limit(max_columns)
        .select("col_order")
    )
    return pairs.join(eligible, "col_order", "left_semi").select("column_name", "value", "alerts")


MALWARE_MARKERS_SQL = "SELECT alert_id, ts, threat AS label FROM malware_alert"

MALWARE_DETAILS_SQL = (
    "SELECT alert_id, ts, hostname, threat, severity, action_taken, file_path, engine FROM malware_alert"
)

ALERTS_BY_HOST_SQL = r"""
SELECT hostname, CAST(count(*) AS BIGINT) AS alerts FROM malware_alert
WHERE hostname IS NOT NULL GROUP BY hostname ORDER BY alerts DESC, hostname
"""

AFFECTED_HOSTS_SQL = "SELECT hostname, min(ts) AS first_seen FROM malware_alert GROUP BY hostname"

THREAT_NAMES_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY first_ts ASC NULLS LAST, threat ASC NULLS LAST) AS INTEGER) AS rank, threat
FROM (SELECT threat, min(ts) AS first_ts FROM malware_alert GROUP BY threat)
QUALIFY rank <= 3
"""

MALWARE_PROFILE_SQL = r"""
WITH pairs AS (
  SELECT col_order, column_name, value, CAST(count(*) AS BIGINT) AS alerts FROM (
    UNPIVOT (SELECT hostname AS "0", threat AS "1", severity AS "2", action_taken AS "3",
                    file_path AS "4", engine AS "5" FROM malware_alert)
    ON "0", "1", "2", "3", "4", "5" INTO NAME col_order VALUE value)
  JOIN (VALUES ('0', 'hostname'), ('1', 'threat'), ('2', 'severity'), ('3', 'action_taken'),
               ('4', 'file_path'), ('5', 'engine')) AS names(k, column_name) ON names.k = col_order
  GROUP BY ALL),
eligible AS (
  SELECT col_order FROM pairs GROUP BY col_order HAVING count(*) <= 30 ORDER BY col_order LIMIT 3)
SELECT column_name, value, alerts FROM pairs WHERE col_order IN (SELECT col_order FROM eligible)
"""
