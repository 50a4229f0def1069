"""Sharding a corpus so that the largest shard is as small as it can be.

Texts that are equal form one group and stay together. Groups are ordered by a hash of
their text and each shard takes a contiguous range of that order. The smallest capacity
that suffices for all shards is found by binary search; whether a capacity suffices is
checked greedily, by filling one shard after the other.

The search runs on sums over ranges of the order. First the few ranges that hold a large
group are broken up, then those in which the greedy check may end a shard, until each holds
one group there. So the driver sees a bounded number of sums for a corpus of any size, also
if one text has most of the bytes, and the capacity is still exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.numbering import number_within

KEY_BITS = 63
FIRST_BITS = 16  # the order starts as 2**16 ranges
STEP_BITS = 8  # a range is broken into 2**8
LARGE_PARTS = 64  # a range is large from this part of an even shard on


def greedy_ends(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """How far each shard gets: the number of ranges used up after it. ``ends`` has the
    sum of sizes up to and with each range."""
    at, used = 0, []
    for _ in range(shards):
        at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, "right"))
        used.append(at)
    return used


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous shards hold everything."""
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(ends, middle, shards)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return low


def cut_evenly(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Numbers of ranges used up after each shard. No shard exceeds ``capacity``; within
    that, each takes about an equal share of what is left, so that one large group does
    not leave other shards empty."""
    total, latest = int(ends[-1]), [len(ends)]
    for _ in range(shards - 1):  # how early each shard may end so that the rest still fits
        need = (ends[latest[-1] - 1] if latest[-1] else 0) - capacity
        latest.append(int(np.searchsorted(ends, need, "left")) + 1 if need > 0 else 0)
    at, cuts = 0, []
    for i, least in enumerate(reversed(latest)):
        start = int(ends[at - 1]) if at else 0
        most = int(np.searchsorted(ends, start + capacity, "right"))
        goal = start + (total - start) / (shards - i)
        near = int(np.searchsorted(ends, goal, "left"))
        if near < len(ends) and ends[near] - goal < goal - (ends[near - 1] if near else 0):
            near += 1
        at = max(min(max(near, least), most), at)
        cuts.append(at)
    return cuts


def ranges_to_break(ends: np.ndarray, single: np.ndarray, shards: int) -> np.ndarray:
    """Which ranges must be broken up to know the smallest capacity; ``single`` marks those
    with one group. None, once the capacity cannot get smaller."""
    sizes = np.diff(ends, prepend=0)
    starts, total = ends - sizes, int(ends[-1])
    low = max(-(-total // shards), int(sizes[single].max(initial=0)))
    high = smallest_capacity(ends, shards)
    broken = np.zeros(len(ends), bool)
    if low == high:
        return broken
    large = ~single & (sizes > total // (LARGE_PARTS * shards))
    if large.any():
        return large
    at, latest = 0, 0
    for _ in range(shards - 1):
        # a shard ends here at the earliest: the lower capacity, and no range is broken
        at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + low, "right"))
        earliest = int(ends[at - 1]) if at else 0
        # and here at the latest: the higher capacity, and all but single groups are broken
        latest = min(latest + high, total)
        inside = int(np.searchsorted(ends, latest, "left"))
        if single[inside] and latest < ends[inside]:
            latest = int(starts[inside])
        broken |= (ends > earliest) & (starts < latest)
    return broken & ~single


def plan_shards(groups: DataFrame, shards: int) -> list[int]:
    """The first key of every shard but the first, for rows with ``key`` and ``size``."""

    def sums(rows: DataFrame, bits: int) -> list[tuple[int, int, int, bool]]:
        found = rows.groupBy(F.shiftright("key", KEY_BITS - bits).alias("range")).agg(
            F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last")
        )
        return [(r["first"], r["size"], bits, r["first"] == r["last"]) for r in found.collect()]

    ranges = sorted(sums(groups, FIRST_BITS))
    while ranges:
        ends = np.cumsum([r[1] for r in ranges])
        broken = ranges_to_break(ends, np.array([r[3] for r in ranges]), shards)
        if not broken.any():
            cuts = cut_evenly(ends, smallest_capacity(ends, shards), shards)[:-1]
            return [ranges[at][0] if at < len(ranges) else 1 << KEY_BITS for at in cuts]
        bits = min(r[2] for r, is_broken in zip(ranges, broken, strict=True) if is_broken)
        now = [is_broken and r[2] == bits for r, is_broken in zip(ranges, broken, strict=True)]
        wanted = [r[0] >> (KEY_BITS - bits) for r, breaks in zip(ranges, now, strict=True) if breaks]
        finer = sums(groups.where(F.shiftright("key", KEY_BITS - bits).isin(wanted)), min(bits + STEP_BITS, KEY_BITS))
        ranges = sorted([r for r, breaks in zip(ranges, now, strict=True) if not breaks] + finer)
    return []


def assign_shards(documents: DataFrame, work_dir: str, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 1 for its end; a null text is an empty one.
    Equal texts, repeated rows included, share a shard. ``slot`` numbers the rows of a
    shard from 0. An empty table gives an empty result. Sizes and keys are written below
    ``work_dir``, so the texts are read once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"),
    ).write.parquet(f"{work_dir}/sizes")
    sizes = documents.sparkSession.read.schema("doc_id long, size long, text_crc32 long, key long").parquet(
        f"{work_dir}/sizes"
    )
    shard = F.lit(0)
    for first in plan_shards(sizes, shards):
        if first < 1 << KEY_BITS:
            shard = shard + (F.col("key") >= first).cast("int")
    placed = sizes.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return number_within(placed, ["shard"], ["doc_id"], "slot", sizes.count())
