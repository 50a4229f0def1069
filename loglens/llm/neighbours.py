"""Each document beside the beginning of the next one by id."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_starts(documents: DataFrame) -> np.ndarray:
    """The first id of every block of neighbouring ids, about equal in documents. There are as
    many blocks as a block has documents, so both stay small for a corpus of any size. The
    driver gets one number for each block."""
    ids = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"))
    blocks = math.isqrt(ids.count()) + 1
    firsts = ids.repartitionByRange(blocks, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first"))
    return np.array(sorted(row["first"] for row in firsts.collect()), np.int64)


def with_next_heads(documents: DataFrame, chars: str) -> DataFrame:
    """``doc_id, text, next_id, head`` for every row of ``documents``: ``head`` has the first
    characters of the next document's text, as many as the SQL expression ``chars`` says.
    After the last document comes the first.

    Texts are shuffled once, by block; each block also gets the first document of the next.
    Null texts count as empty. Repeated rows are one document here and each get the same
    head. Rows without id have no next document and an empty head.
    """
    starts = block_starts(documents)

    @F.pandas_udf("long")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(np.int64), "right") - 1)

    @F.pandas_udf("boolean")
    def begins_block(ids: pd.Series) -> pd.Series:
        return pd.Series(np.isin(ids.to_numpy(np.int64), starts))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where("doc_id IS NOT NULL").withColumns({"_block": block_of("doc_id"), "_begins": begins_block("doc_id")})
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("extra"))
    before = F.struct(F.pmod(F.col("_block") - 1, F.lit(max(1, len(starts)))).alias("block"), F.lit(True).alias("extra"))
    placed = known.select(
        "doc_id", "text", F.inline(F.when(F.col("_begins"), F.array(own, before)).otherwise(F.array(own)))
    )
    order = Window.partitionBy("block").orderBy("extra", "doc_id")
    after = F.struct(F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
    # of repeated rows only the last stands before another document, or before the extra one
    last = (F.lead("doc_id").over(order) != F.col("doc_id")) | F.lead("extra").over(order)
    copies = Window.partitionBy("block", "extra", "doc_id")
    found = placed.withColumn("_after", F.when(last, after)).withColumn("_after", F.max("_after").over(copies)).where("NOT extra")
    head = F.substring(F.col("_after.next_text"), F.lit(1), F.expr(chars).cast("int"))
    alone = rows.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("long").alias("next_id"), F.lit("").alias("head"))
    return found.select("doc_id", "text", "_after.next_id", head.alias("head")).unionByName(alone)
