"""The threat score at several points: for every supported lookback, and while a
replay of the logs advances from 80% to 100%.

Both use the staged score engine (``operators.scoring``): every row is tagged
with the first stage that includes it, so each table is read once for all
stages instead of once per stage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import ntz_micros
from loglens.operators import prefix, scoring, windowing
from loglens.sources.tables import AUTH, DNS, FIREWALL, ID_COLUMNS, MALWARE, Logs, read_logs, read_table

REPLAY_STEPS = tuple(Fraction(k, 50) for k in range(40, 51))


def score_by_lookback(logs: Logs) -> DataFrame:
    """label, minutes, score, level for every lookback the data supports (Full last)."""
    spark: SparkSession = logs.fw.sparkSession
    choices = windowing.lookback_windows(logs).orderBy("ordinal").collect()  # at most 15 rows
    windows = [r["minutes"] for r in choices if r["minutes"] is not None]
    n_stages = len(windows) + 1  # the last stage is Full

    def tag(_name: str, df: DataFrame) -> DataFrame:
        # age in minutes behind the table's own newest event; windows are nested,
        # so the row's stage is the smallest window that still holds it
        newest = windowing.ntz_literal(windowing.newest_time(df))
        age_us = ntz_micros(newest) - ntz_micros(F.col("ts"))
        stage = F.lit(len(windows))
        for j in reversed(range(len(windows))):
            stage = F.when(age_us <= F.lit(windows[j] * 60_000_000), F.lit(j)).otherwise(stage)
        return df.withColumn(scoring.STAGE, F.when(F.col("ts").isNull(), F.lit(len(windows))).otherwise(stage)) \
                 .withColumn(scoring.WEIGHT, F.lit(1).cast("bigint"))

    frame = scoring.with_score(scoring.stage_metrics(logs.map(tag), n_stages))
    labels = spark.createDataFrame(
        [(j, r["label"], r["minutes"]) for j, r in enumerate(choices)], "stage INT, label STRING, minutes BIGINT")
    return frame.join(labels, scoring.STAGE).select("label", "minutes", "score", "level")


def replay_stages(df: DataFrame, id_col: str, steps: tuple[Fraction, ...] = REPLAY_STEPS) -> DataFrame:
    """``df`` with stage (first replay step whose prefix holds the row) and weight.

    Rows before every boundary key get weight 1 at their first stage. Rows at a
    boundary key are copies of one record that enter over several steps; one
    representative per (key, step) carries the number of copies that step adds.
    """
    stats = prefix.key_stats(df, id_col)
    n = stats["n"]
    sizes = [prefix.prefix_length(n, s) for s in steps]
    if n == 0:
        return df.withColumn(scoring.STAGE, F.lit(None).cast("int")).withColumn(scoring.WEIGHT, F.lit(0).cast("bigint"))
    found = prefix.locate(df, id_col, sorted({k - 1 for k in sizes}), stats)
    bounds = [found[k - 1] for k in sizes]

    distinct = list({(b.time, b.id): b for b in bounds}.values())
    on_boundary = reduce(lambda a, b: a | b, [prefix.at(b, id_col) for b in distinct])

    stage = F.lit(None).cast("int")
    for j in reversed(range(len(steps))):
        stage = F.when(prefix.before(bounds[j], id_col), F.lit(j)).otherwise(stage)
    regular = (df.filter(~on_boundary).withColumn(scoring.STAGE, stage)
               .withColumn(scoring.WEIGHT, F.lit(1).cast("bigint")))

    def order(b):
        return (1 if b.time is None else 0, b.time or 0, b.id)

    # one representative row per boundary key (its copies are identical), entering
    # at each step with the number of copies that step adds
    increments = []
    for i, b in enumerate(distinct):
        prev = 0
        for j, bj in enumerate(bounds):
            if order(b) < order(bj):
                included = b.copies
            elif order(b) == order(bj):
                included = sizes[j] - bj.below
            else:
                included = 0
            if included > prev:
                increments.append((i, j, included - prev))
            prev = max(prev, included)
    inc = df.sparkSession.createDataFrame(increments, "_b INT, stage INT, weight BIGINT")
    which = F.lit(None).cast("int")
    for i, b in reversed(list(enumerate(distinct))):
        which = F.when(prefix.at(b, id_col), F.lit(i)).otherwise(which)
    reps = df.filter(on_boundary).withColumn("_b", which).dropDuplicates(["_b"])
    boundary = reps.join(F.broadcast(inc), "_b").drop("_b")  # at most steps x steps rows
    cols = [*df.columns, scoring.STAGE, scoring.WEIGHT]
    return regular.select(*cols).unionByName(boundary.select(*cols))


def replay_score(logs: Logs, steps: tuple[Fraction, ...] = REPLAY_STEPS) -> DataFrame:
    """progress, score, level, total_events for each replay step."""
    # the four boundary searches are independent chains of small jobs: run them side by side
    tables = logs.tables()
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        done = dict(zip(tables, pool.map(lambda n: replay_stages(tables[n], ID_COLUMNS[n], steps), tables)))
    staged = Logs(done[FIREWALL], done[AUTH], done[DNS], done[MALWARE])
    frame = scoring.with_score(scoring.stage_metrics(staged, len(steps)))
    spark = logs.fw.sparkSession
    progress = spark.createDataFrame([(j, float(s)) for j, s in enumerate(steps)], "stage INT, progress DOUBLE")
    return frame.join(progress, scoring.STAGE).select(
        "progress", "score", "level",
        (F.col("fw_rows") + F.col("auth_rows") + F.col("dns_rows") + F.col("malware_rows")).alias("total_events"),
    )


def threat_score_by_lookback(spark: SparkSession, log_dir: str) -> DataFrame:
    return score_by_lookback(read_logs(spark, log_dir))


def replay_threat_score(spark: SparkSession, log_dir: str) -> DataFrame:
    return replay_score(read_logs(spark, log_dir))


def chronological_prefix(spark: SparkSession, log_dir: str, fraction: float = 0.8) -> DataFrame:
    """The earliest 80% of the firewall log in event-time order."""
    return prefix.chronological_prefix(read_table(spark, log_dir, FIREWALL), "log_id", Fraction(fraction).limit_denominator(1000))


def _grouped_score_sql(inputs: str, key_cols: str, extra: str = "") -> str:
    """Score per group over views fw_g, auth_g, dns_g, mal_g (each with key g) and
    keys(g, ...); ``inputs`` defines those views as CTEs."""
    same = "x.g IS NOT DISTINCT FROM k.g"
    return inputs + rf"""
, m AS (
  SELECT k.*,
    (SELECT count(DISTINCT src_ip) FROM fw_g x WHERE {same} AND src_ip IS NOT NULL
       AND NOT regexp_matches(src_ip, '^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')) AS e,
    (SELECT count(*) FROM (SELECT src_ip FROM auth_g x WHERE {same} AND src_ip IS NOT NULL
       AND regexp_matches(action, 'fail|denied', 'i') GROUP BY src_ip HAVING count(*) >= 5)) AS b,
    (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE
       count(*) FILTER (WHERE regexp_matches(action, 'fail|denied', 'i'))::DOUBLE / count(*) * 100.0 END
     FROM auth_g x WHERE {same}) AS p,
    (SELECT greatest(
       count(*) FILTER (WHERE domain IN ('phish.bad-actor.ru', 'malware-c2.net', 'evil-corp.xyz',
                                         'trojan-download.pw', 'botnet-cmd.cn')),
       count(*) FILTER (WHERE regexp_matches(domain, '\.(ru|cn|xyz|pw|tk|ml|ga|cf)$', 'i')))
     FROM dns_g x WHERE {same}) AS s,
    (SELECT count(*) FROM mal_g x WHERE {same}) AS mw,
    (SELECT count(*) FROM fw_g x WHERE {same}) + (SELECT count(*) FROM auth_g x WHERE {same})
      + (SELECT count(*) FROM dns_g x WHERE {same}) + (SELECT count(*) FROM mal_g x WHERE {same}) AS total_events
  FROM keys k),
scored AS (
  SELECT *, least(100, CASE WHEN e > 0 THEN least(30, 10 * e) ELSE 0 END
                       + CASE WHEN b > 0 THEN least(35, 15 * b) ELSE 0 END
                       + CASE WHEN p > 35 THEN 20 ELSE 0 END
                       + CASE WHEN s > 0 THEN least(25, 10 * s) ELSE 0 END
                       + CASE WHEN mw > 0 THEN least(40, 20 * mw) ELSE 0 END)::INTEGER AS score
  FROM m)
SELECT {key_cols}, score,
       CASE WHEN score >= 70 THEN 'CRITICAL' WHEN score >= 40 THEN 'HIGH'
            WHEN score >= 15 THEN 'ELEVATED' ELSE 'NORMAL' END AS level{extra}
FROM scored
"""


def _windowed(table: str) -> str:
    return (f"SELECT k.g, x.* FROM keys k JOIN {table} x ON k.minutes IS NULL "
            f"OR x.ts >= (SELECT max(ts) FROM {table}) - to_minutes(k.minutes)")


THREAT_SCORE_BY_LOOKBACK_SQL = _grouped_score_sql(
    "WITH lookbacks AS (" + windowing.LOOKBACK_WINDOWS_SQL + "), "
    "keys AS (SELECT label AS g, label, minutes FROM lookbacks), "
    f"fw_g AS ({_windowed('fw_log')}), auth_g AS ({_windowed('auth_log')}), "
    f"dns_g AS ({_windowed('dns_log')}), mal_g AS ({_windowed('malware_alert')})",
    "label, minutes",
)


def _prefix(table: str, id_col: str) -> str:
    return (f"SELECT k.g, x.* FROM keys k JOIN (SELECT *, row_number() OVER (ORDER BY ts ASC NULLS LAST, {id_col}) "
            f"AS rn, count(*) OVER () AS n FROM {table}) x "
            f"ON x.rn <= CASE WHEN x.n = 0 THEN 0 ELSE greatest(1, x.n * k.g // 50) END")


REPLAY_THREAT_SCORE_SQL = _grouped_score_sql(
    "WITH keys AS (SELECT r.g FROM range(40, 51) AS r(g)), "
    f"fw_g AS ({_prefix('fw_log', 'log_id')}), auth_g AS ({_prefix('auth_log', 'log_id')}), "
    f"dns_g AS ({_prefix('dns_log', 'log_id')}), mal_g AS ({_prefix('malware_alert', 'alert_id')})",
    "(g / 50.0)::DOUBLE AS progress",
    extra=", total_events::BIGINT AS total_events",
)
