"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 250_000


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each combination of ``groups``.

    Every group is dealt over parts by a hash of ``order``, numbered within each part,
    and shifted by the sizes of the parts before it. So a group that holds most of the
    table is numbered by many tasks. ``rows`` (about how many rows there are) sets the
    number of parts. Rows equal in ``order`` get neighbouring numbers in any order.
    Null groups count as a group. ``df`` is read twice and should be cheap to read.
    """
    parts = max(64, rows // ROWS_PER_PART)
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        dealt.groupBy(*groups, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)],
            F.col("_part").alias("_p"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        )
    )
    within = Window.partitionBy(*groups, "_part").orderBy(*order)
    same: Column = F.col("_part") == F.col("_p")
    for i, c in enumerate(groups):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(sizes, same)
        .withColumn(name, (F.col("_row") + F.col("_before")).cast("long"))
        .drop("_part", "_row", "_p", "_before", *[f"_g{i}" for i in range(len(groups))])
    )
