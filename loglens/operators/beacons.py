"""How regularly clients ask for the same domain, to find malware that calls home on a timer.

One client and domain can hold a tenth of all queries, so no window holds all times of a
pair: gaps are taken within slots of time, and the gaps between slots from the first and
last time of each. Mean and deviation of the gaps then merge like any other sums.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.times import ntz_from_micros, ntz_micros
from loglens.operators.investigation import has_time

SLOT_MINUTES = 360
SECOND = 1_000_000
PAIR = ["client_ip", "domain"]


def compared_domain(domain: str = "domain") -> Column:
    """A domain name with A-Z in lower case and without one final dot."""
    return F.regexp_replace(F.translate(domain, string.ascii_uppercase, string.ascii_lowercase), r"\.\z", "")


def dns_beacons(dns: DataFrame, min_times: int = 10, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per client and domain with at least ``min_times`` distinct query times: their number,
    the mean gap between neighbours in seconds, its variation (standard deviation divided
    by mean; 0 is clock-like, 1 and more irregular) and the first and last time."""
    times = (
        dns.filter(F.col("src_ip").isNotNull() & F.col("domain").isNotNull() & has_time())
        .select(F.col("src_ip").alias("client_ip"), compared_domain().alias("domain"), ntz_micros(F.col("ts")).alias("us"))
        .distinct()
        .withColumn("slot", F.floor(F.col("us") / F.lit(slot_minutes * 60 * SECOND)))
    )
    in_order = Window.partitionBy(*PAIR, "slot").orderBy("us")
    slot = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    slots = (
        times.withColumn("gap", F.col("us") - F.lag("us").over(in_order))
        .select(*PAIR, "gap", F.col("us").alias("first_us"), F.max("us").over(slot).alias("last_us"),
                F.count(F.lit(1)).over(slot).alias("times"), F.var_pop("gap").over(slot).alias("variance"))
        .filter(F.col("gap").isNull())  # the first time of a slot stands for the slot
    )
    earlier = F.lag("last_us").over(Window.partitionBy(*PAIR).orderBy("first_us"))
    # the gaps within a slot add up to the time from its first to its last
    inside = (F.col("last_us") - F.col("first_us")) / F.nullif(F.col("times") - 1, F.lit(0))
    merged = slots.withColumn("between", F.col("first_us") - earlier).groupBy(*PAIR).agg(
        F.sum("times").alias("times"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        (F.max("last_us") - F.min("first_us")).alias("span"),
        F.collect_list(F.struct("times", inside.alias("mean"), "variance", "between")).alias("slots"),
    ).filter(F.col("times") >= min_times)
    mean = F.col("span") / (F.col("times") - 1)
    # squared distance from the overall mean: within each slot, of the slot's own mean, and of the gaps between slots
    squares = F.aggregate(
        "slots", F.lit(0.0),
        lambda total, s: total
        + F.coalesce((s["times"] - 1) * (s["variance"] + (s["mean"] - F.col("mean")) ** 2), F.lit(0.0))
        + F.coalesce((s["between"] - F.col("mean")) ** 2, F.lit(0.0)),
    )
    return merged.withColumn("mean", mean).select(
        *PAIR, "times", (F.col("mean") / SECOND).alias("mean_gap"),
        (F.sqrt(squares / (F.col("times") - 1)) / F.col("mean")).alias("gap_variation"),
        ntz_from_micros(F.col("first_us")).alias("first_seen"), ntz_from_micros(F.col("last_us")).alias("last_seen"),
    )


DNS_BEACONS_SQL = r"""
WITH t AS (SELECT DISTINCT src_ip AS client_ip,
             regexp_replace(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.$', '') AS domain, ts
           FROM dns_log WHERE src_ip IS NOT NULL AND domain IS NOT NULL AND ts <> TIMESTAMP '1970-01-01'),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_ip, domain ORDER BY ts))) / 1000000.0 AS gap FROM t)
SELECT client_ip, domain, count(*) AS times, avg(gap) AS mean_gap, stddev_pop(gap) / avg(gap) AS gap_variation,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM g GROUP BY client_ip, domain HAVING count(*) >= 10
"""
