"""Removing passages that earlier documents hold already.

Every window of 13 consecutive words gets a Rabin-Karp hash. A first pass counts the
hashes and keeps a filter of those that occur twice or more. A second pass sends the
windows that pass the filter, by two hashes together 96 bits long, to where all documents
with the same window meet, and each learns whether one with a smaller id has it. The
repeated windows of a document are then merged into intervals as long as possible, and
their words are removed.

Within a task only the smallest id of each window is sent on; the others are decided at
once. So a passage that a third of all documents share meets as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.batches import map_slices, record, slices
from loglens.llm.frequent import frequent_items
from loglens.llm.hashing import mixed, word_hashes

WINDOW_WORDS = 13
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
BYTES_PER_WORD = 6  # about, to plan parts
HELD_WINDOWS = 1_000_000
SPACES = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def raw_texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    """UTF-8 texts of a binary column; null counts as the empty text."""
    return [t or b"" for t in batch.column(column).to_pylist()]


def windows(batch: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``words`` words: its text, the number of its first word in that
    text, and both hashes (two rows)."""
    joined = b" ".join(batch) + b" "
    data = np.frombuffer(joined, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    places, ends = edges[::2], edges[1::2]
    own = word_hashes(joined, places, ends - places)
    bounds = np.searchsorted(places, np.cumsum([0, *(len(t) + 1 for t in batch)]))
    text = np.repeat(np.arange(len(batch)), np.diff(bounds))
    n = max(0, len(own) - words + 1)
    inside = np.flatnonzero(text[:n] == text[words - 1 : words - 1 + n])
    both = np.zeros((2, len(inside)), np.uint64)
    for row, base in zip(both, BASES, strict=True):
        rolled = np.zeros(n, np.uint64)
        for k in range(words):
            rolled = rolled * base + own[k : k + n]
        row[:] = mixed(rolled[inside])
    return text[inside], inside - bounds[:-1][text[inside]], both


def decided(ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Windows of a task as rows. Those with a smaller id beside them are removed, as runs
    from one start to another; the others are open and stand alone."""
    order = np.lexsort((ids, hashes[1], hashes[0]))
    ids, starts, hashes = ids[order], starts[order], hashes[:, order]
    new = np.ones(len(ids), bool)
    new[1:] = (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)
    least = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
    gone = ids > least
    at, first = ids[gone], starts[gone]
    order = np.lexsort((first, at))
    at, first = at[order], first[order]
    runs = np.ones(len(at), bool)
    runs[1:] = (at[1:] != at[:-1]) | (first[1:] > first[:-1] + 1)
    begins = np.flatnonzero(runs)
    last = first[np.append(begins[1:], len(at)) - 1] if len(begins) else first
    at, first = at[begins], first[begins]
    left = ~gone
    return record(
        gone=np.concatenate([np.ones(len(at), bool), np.zeros(int(left.sum()), bool)]),
        # runs need no partners, so these only spread them
        a=np.concatenate([at, hashes[0][left].view(np.int64)]),
        b=np.concatenate([first, (hashes[1][left] >> np.uint64(32)).astype(np.int64)]),
        doc_id=np.concatenate([at, ids[left]]),
        first=np.concatenate([first, starts[left]]).astype(np.int32),
        last=np.concatenate([last, starts[left]]).astype(np.int32),
    )


def repeated_windows(documents: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, first, last``: runs of windows, by their first words, that also start in a
    document with a smaller id. Runs may touch or overlap. Rows without id are left out."""
    rows = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = rows.sparkSession.sparkContext.broadcast(
        frequent_items(rows, "text", lambda b: windows(raw_texts(b, 1), words)[2][0], 2, size // BYTES_PER_WORD, 2)
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for piece in slices(batch, 1):
                text, start, both = windows(raw_texts(piece, 1), words)
                kept = common.value.passes(both[0])
                held.append((piece.column(0).to_numpy()[text[kept]], start[kept], both[:, kept]))
                if sum(len(h[0]) for h in held) >= HELD_WINDOWS:
                    yield decided(*(np.concatenate(x, axis=-1) for x in zip(*held, strict=True)))
                    held = []
        if held:
            yield decided(*(np.concatenate(x, axis=-1) for x in zip(*held, strict=True)))

    found = rows.mapInArrow(work, "gone boolean, a long, b long, doc_id long, first int, last int")
    least = F.min("doc_id").over(Window.partitionBy("gone", "a", "b"))
    return found.withColumn("least", least).where("gone OR doc_id > least").select("doc_id", "first", "last")


def without_repeats(documents: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``documents``; ``text`` has the
    kept words, joined by single spaces.

    A word goes if a window of ``words`` words that covers it also starts in a document with
    a smaller id; what is removed elsewhere does not matter. Repeats inside one document
    stay, and so do repeated rows, which share an id. Null texts have no words. Rows without
    id keep all words and take none from others.
    """
    runs = (
        repeated_windows(documents, words)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    )
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    joined = rows.join(runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "firsts", "lasts")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_removed, out = [], [], []
        for text, firsts, lasts in zip(raw_texts(batch, 1), batch.column(2), batch.column(3), strict=True):
            own = text.translate(SPACES).split()
            n_words.append(len(own))
            if firsts.is_valid:
                steps = np.zeros(len(own) + 1, np.int64)
                np.add.at(steps, firsts.values.to_numpy(), 1)
                np.add.at(steps, np.minimum(lasts.values.to_numpy() + words, len(own)), -1)
                keep = np.cumsum(steps[:-1]) == 0
                own = list(compress(own, keep.tolist()))
            n_removed.append(n_words[-1] - len(own))
            out.append(b" ".join(own))
        return record(
            doc_id=batch.column(0), n_words=pa.array(n_words, pa.int64()), n_removed=pa.array(n_removed, pa.int64()),
            text=pa.array(out, pa.string()),
        )

    return map_slices(joined, "text", lambda: work, "doc_id long, n_words long, n_removed long, text string")
