"""Finding hashed items that occur often, in bounded memory.

Items are 64-bit hashes. The hash space is cut into parts, so many that each expects about
``PART_ITEMS`` occurrences; a task sends each part one sorted list of what it saw. Where a
part's lists meet they are merged into a Misra-Gries summary. Its capacity exceeds the
part's occurrences divided by the threshold, so the count it takes off an item stays below
the threshold and no frequent item is lost. Below a threshold of ``EXACT_BELOW`` the
capacity would be about the list itself, and the merged counts are exact.

The items that may be frequent become a Bloom filter with one segment per part. It has at
most ``FILTER_BYTES`` however large the corpus is, since every task holds it. When it gets
crowded, more rare items pass. So a later pass must count what passes exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.batches import record, slices
from loglens.llm.hashing import mixed

PART_ITEMS = 4_000_000
HELD_ITEMS = 4_000_000  # hashes a task holds before it sends them
MERGED_ITEMS = 1_000_000  # entries a summary takes in at a time
EXACT_BELOW = 10
FILTER_BYTES = 64 << 20
CODEC = "zstd"


def pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers, by default of 32 bits, compressed byte plane by byte plane."""
    planes = values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return pa.Codec(CODEC).compress(planes, asbytes=True)


def unpack(data: bytes, count: int, kind: str = "<u4") -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = pa.Codec(CODEC).decompress(data, decompressed_size=width * count, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, count).T).view(kind).ravel()


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of the upper halves of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, int)


def part_lists(held: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row for each part with hashes: the distinct ones in order, as differences of
    their lower halves, and how often each occurs."""
    ordered = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
    # by part and lower half; the rest of the upper half only names the part
    part = part_of(ordered, parts)
    ordered = np.sort((part << np.uint64(32)) | (ordered & np.uint64(0xFFFFFFFF)))
    starts = run_starts(ordered)
    items, counts = ordered[starts], np.diff(np.append(starts, len(ordered)))
    own = (items >> np.uint64(32)).astype(np.int64)
    edges = np.append(run_starts(own), len(own))
    rows = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        low = (items[a:b] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows.append((int(own[a]), b - a, int(counts[a:b].sum()), pack(np.diff(low, prepend=0)), pack(counts[a:b])))
    part, n, mass, low, times = zip(*rows, strict=True) if rows else ((),) * 5
    return record(
        part=pa.array(part, pa.int32()), n=pa.array(n, pa.int64()), mass=pa.array(mass, pa.int64()),
        items=pa.array(low, pa.binary()), times=pa.array(times, pa.binary()),
    )


class Summary:
    """Mergeable counts of at most ``capacity`` items (of any number if that is None)."""

    def __init__(self, capacity: int | None):
        self.capacity, self.taken = capacity, 0  # taken: the most that any item's count may lack
        self.items, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((items, counts))
        if sum(len(w[0]) for w in self.waiting) >= MERGED_ITEMS:
            self.merge()

    def merge(self) -> None:
        items = np.concatenate([self.items, *(w[0] for w in self.waiting)])
        counts = np.concatenate([self.counts, *(w[1] for w in self.waiting)])
        self.waiting = []
        order = np.argsort(items, kind="stable")
        items, counts = items[order], counts[order]
        starts = run_starts(items)
        if len(starts):
            items, counts = items[starts], np.add.reduceat(counts, starts)
        if self.capacity is not None and len(items) > self.capacity:
            excess = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.taken += excess
            items, counts = items[counts > excess], counts[counts > excess] - excess
        self.items, self.counts = items, counts

    def reaching(self, threshold: int) -> np.ndarray:
        """Every item that may occur ``threshold`` times, and few others."""
        self.merge()
        return self.items[self.counts + self.taken >= threshold]


def probes(parts: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the segment of its part for each item."""
    x = mixed((parts.astype(np.uint64) << np.uint64(32)) | low.astype(np.uint64))
    return x % np.uint64(bits), (x >> np.uint64(32)) % np.uint64(bits)


class Filter:
    """The items that may be frequent. Rare ones pass seldom, frequent ones always."""

    def __init__(self, parts: int, bits: int, segments: dict[int, bytes]):
        self.parts, self.bits = parts, bits
        self.data = np.zeros((parts, bits // 8), np.uint8)
        for part, segment in segments.items():
            self.data[part] = np.frombuffer(segment, np.uint8)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        part = part_of(hashes, self.parts)
        found = np.ones(len(hashes), bool)
        flat, width = self.data.ravel(), np.uint64(self.bits // 8)
        for place in probes(part, hashes & np.uint64(0xFFFFFFFF), self.bits):
            byte = flat[part * width + (place >> np.uint64(3))]
            found &= (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def frequent_items(
    rows: DataFrame, column: str, hashes: Callable[[pa.RecordBatch], np.ndarray], threshold: int, items: int, bits: float
) -> Filter:
    """A filter for the items that occur ``threshold`` times or more in all of ``rows``; see
    ``frequency_filters``."""
    return frequency_filters(rows, column, hashes, [threshold], items, bits)[0]


def frequency_filters(
    rows: DataFrame, column: str, hashes: Callable[[pa.RecordBatch], np.ndarray], thresholds: Sequence[int], items: int, bits: float
) -> list[Filter]:
    """For each of the ascending ``thresholds`` a filter for the items that occur so often in
    all of ``rows``, from one pass over them.

    ``hashes`` gives the items of a slice of rows, cut by the bytes of ``column``. ``items``
    is about how many occurrences there are, ``bits`` how many bits of the filter each may
    take. An empty table gives a filter that nothing passes.
    """
    parts = max(1, -(-items // PART_ITEMS))
    segment = int(min(PART_ITEMS * bits / 8, FILTER_BYTES / parts))
    segment = max(8, min(segment, int(items * bits / 8) + 8))
    at = rows.columns.index(column)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for piece in slices(batch, at):
                held.append(hashes(piece))
                if sum(map(len, held)) >= HELD_ITEMS:
                    yield part_lists(held, parts)
                    held = []
        yield part_lists(held, parts)

    def finish(part: int, summary: Summary) -> pa.RecordBatch:
        segments = []
        for threshold in thresholds:
            low, marks = summary.reaching(threshold), np.zeros(8 * segment, bool)
            for place in probes(np.full(len(low), part), low, 8 * segment):
                marks[place] = True
            segments.append(np.packbits(marks, bitorder="little").tobytes())
        return record(part=pa.array([part], pa.int32()), segments=pa.array([segments], pa.list_(pa.binary())))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None
        for batch in batches:
            for own, n, mass, low, times in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if own != part:
                    if summary:
                        yield finish(part, summary)
                    part, summary = own, Summary(None if thresholds[0] < EXACT_BELOW else mass // thresholds[0] + 1)
                summary.add(np.cumsum(unpack(low, n), dtype=np.int64), unpack(times, n).astype(np.int64))
        if summary:
            yield finish(part, summary)

    lists = rows.mapInArrow(send, "part int, n long, mass long, items binary, times binary")
    of_part = Window.partitionBy("part")
    found = (
        lists.select("part", "n", F.sum("mass").over(of_part).alias("mass"), "items", "times")
        .mapInArrow(merge, "part int, segments array<binary>")
        .collect()
    )
    return [Filter(parts, 8 * segment, {r["part"]: bytes(r["segments"][k]) for r in found}) for k in range(len(thresholds))]
