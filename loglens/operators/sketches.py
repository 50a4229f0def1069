"""Approximate answers in bounded memory.

- ``approx_external_ip_count``: a HyperLogLog sketch (``hll_sketch_agg``), a
  fixed-size, mergeable register array per task; repeats of an address never
  change it. With 2^16 registers the standard error is about 0.4%.
- ``approx_top_domains``: heavy hitters by a frequent-items sketch (``approx_top_k``).
  Each task keeps at most ``tracked`` domains while it reads its rows, and sketches
  merge, so memory is bounded however many distinct names there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.rules import DEFAULT_RULES, Rules, is_external


def approx_external_ip_count(fw: DataFrame, lg_registers: int = 16, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: an estimate of the distinct external source addresses. With the
    default 2^16 registers a 2% error is about five standard errors away."""
    sketch = F.hll_sketch_agg("src_ip", lg_registers)
    # the sketch skips empty strings, but the empty address is a value of its own
    empty_seen = F.max(F.when(F.col("src_ip") == "", 1).otherwise(0))
    return fw.filter(is_external("src_ip", rules)).agg(
        (F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)) + F.coalesce(empty_seen, F.lit(0)))
        .cast("double").alias("external_ips_estimate"))


def approx_top_domains(dns: DataFrame, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Domains queried in at least ``share`` of the non-null domain rows, with an
    estimated count, in one pass. No more than ``1 / share`` domains can reach it."""
    top = F.expr(f"approx_top_k(domain, {math.ceil(1 / share)}, {tracked})")
    found = dns.filter(F.col("domain").isNotNull()).agg(top.alias("top"), F.count("domain").alias("seen"))
    return (
        found.select(F.explode("top").alias("top"), "seen")
        .filter(F.col("top.count") >= F.lit(share) * F.col("seen"))
        .select(F.col("top.item").alias("domain"), F.col("top.count").cast("double").alias("queries_estimate"))
    )
