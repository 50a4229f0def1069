"""Word sequences that occur together far more often than their parts suggest.

Phrases of up to five words are counted in two passes. The first merges Misra-Gries
summaries, one for each part of the hash space, into a filter that every phrase at or over
the threshold passes (``frequent``). The second counts exactly, by their words, the phrases
that pass. Parts of a frequent phrase are frequent as well, so these counts also hold all
that the scores need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.batches import record, slices
from loglens.llm.frequent import PART_ITEMS, frequent_items, run_starts
from loglens.llm.hashing import mixed, word_hashes

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
BYTES_PER_WORD = 6  # about, to plan parts
FILTER_BITS = 0.25  # for each phrase; at most a hundredth of them can be frequent
HELD_PHRASES = 300_000  # distinct ones that a task counts before it sends them
MERGED_PHRASES = 500_000  # rows added up at a time
NO_LANGUAGE = "und"
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
# A-Z in lower case, a tab as a space, and one byte that UTF-8 never uses for all that ends a piece
PIECE_END = 255
PLAIN = bytes(
    PIECE_END if chr(c) in ".,;:!?" or 10 <= c <= 13 else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c
    for c in range(256)
)
# counts stay below 10**16, so that 1000 * a * n has at most 36 digits
EXACT = "decimal(16,0)"


class Phrases:
    """All word sequences within the pieces of some texts of one language."""

    def __init__(self, lang: str, batch: list[bytes]):
        end = bytes([PIECE_END])
        self.data = end.join(t.translate(PLAIN) for t in batch) + end
        letters = np.frombuffer(self.data, np.uint8)
        outside = (letters == 32) | (letters == PIECE_END)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], outside)).astype(np.int8)))
        self.places, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(letters == PIECE_END)[self.places] if len(self.places) else self.places
        self.words = word_hashes(self.data, self.places, self.ends - self.places)
        name = lang.encode()
        self.seed = word_hashes(name, np.zeros(1, np.int64), np.array([len(name)])) if name else np.zeros(1, np.uint64)

    def hashes(self, length: int, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """First words of the phrases of ``length`` words, and a hash for each."""
        n = max(0, len(self.words) - length + 1)
        whole = np.flatnonzero(self.piece[:n] == self.piece[length - 1 : length - 1 + n])
        rolled = np.full(n, self.seed[0] + np.uint64(length), np.uint64)
        for k in range(length):
            rolled = rolled * base + self.words[k : k + n]
        return whole, mixed(rolled[whole])

    def text(self, first: int, length: int) -> bytes:
        words = self.data[self.places[first] : self.ends[first + length - 1]]
        return words if length == 1 else b" ".join(words.split())


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts (column 1) of each language (column 0) of a slice."""
    found: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        found.setdefault(lang, []).append(text)
    yield from found.items()


def packed_table(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def summed(tables: list[pa.Table]) -> pa.Table:
    """One row per phrase, with its total."""
    groups = pa.concat_tables(tables).group_by(["lang", "phrase", "words"], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "words", "n"]).combine_chunks()


def phrase_counts(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, words, n``: how often each phrase of up to ``longest`` words occurs,
    for those that occur ``least`` times or more in their language. Rows with 0 words hold
    the number of all words of the language."""
    rows = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        made = [np.zeros(0, np.uint64)]
        for lang, texts in by_language(batch):
            own = Phrases(lang, texts)
            made += [own.hashes(length, BASES[0])[1] for length in range(1, longest + 1)]
        return np.concatenate(made)

    common = rows.sparkSession.sparkContext.broadcast(
        frequent_items(rows, "text", hashes, least, longest * size // BYTES_PER_WORD, FILTER_BITS)
    )

    parts = longest * size // BYTES_PER_WORD // PART_ITEMS + 1

    def send(counts: dict[tuple[str, int, bytes], int]) -> pa.RecordBatch:
        """The counts of a task as one table for each part of the phrases."""
        lang, words, phrase = zip(*counts, strict=True)
        rows = pa.table({
            "lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.string()),
            "words": pa.array(words, pa.int32()), "n": pa.array(counts.values(), pa.int64()),
        })
        part = np.fromiter(map(zlib.crc32, phrase), np.int64, len(phrase)) % parts
        order = np.argsort(part, kind="stable")
        edges = [*run_starts(part[order]).tolist(), len(order)]
        rows, part = rows.take(pa.array(order)), part[order]
        return record(
            part=pa.array([part[a] for a in edges[:-1]], pa.int64()),
            counts=pa.array([packed_table(rows.slice(a, b - a)) for a, b in pairwise(edges)], pa.binary()),
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int, bytes], int] = {}
        for batch in batches:
            for piece in slices(batch, 1):
                for lang, texts in by_language(piece):
                    own = Phrases(lang, texts)
                    counts[lang, 0, b""] = counts.get((lang, 0, b""), 0) + len(own.words)
                    for length in range(1, longest + 1):
                        first, hashed = own.hashes(length, BASES[0])
                        passed = common.value.passes(hashed)
                        first, hashed = first[passed], hashed[passed]
                        # phrases are the same if both of their hashes are
                        other = own.hashes(length, BASES[1])[1][passed]
                        pairs = (pd.factorize(hashed)[0] << 32) | pd.factorize(other)[0]
                        codes, distinct = pd.factorize(pairs)
                        where = np.zeros(len(distinct), np.int64)
                        where[codes] = first
                        for at, n in zip(where.tolist(), np.bincount(codes, minlength=len(distinct)).tolist(), strict=True):
                            key = lang, length, own.text(at, length)
                            counts[key] = counts.get(key, 0) + n
                if len(counts) >= HELD_PHRASES:
                    yield send(counts)
                    counts = {}
        if counts:
            yield send(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for own, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != part:
                    yield from summed(held).to_batches() if held else ()
                    part, held = own, []
                held.append(pa.ipc.open_stream(counts).read_all())
                if sum(map(len, held)) >= MERGED_PHRASES + 2 * len(held[0]):
                    held = [summed(held)]
        yield from summed(held).to_batches() if held else ()

    sent = rows.mapInArrow(count, "part long, counts binary").repartition("part").sortWithinPartitions("part")
    counted = sent.mapInArrow(add, "lang string, phrase string, words int, n long")
    return counted.where((F.col("n") >= least) | (F.col("words") == 0))


def part_of_phrase(first: Column, words: Column) -> Column:
    """``words`` words of ``phrase``, from the word numbered ``first`` (1 is the first)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def collocations(documents: DataFrame, work_dir: str, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for phrases of 2 to ``longest`` words that occur
    ``least`` times or more in their language and not only inside one longer phrase.

    Of all cuts of a phrase into two parts, the one with the lowest ``score`` counts:
    1000 times how much more often the phrase occurs (``a``) than its parts (``l`` and
    ``r``) would meet among ``n`` words by chance. Phrases do not cross punctuation or line
    ends. Null texts have no words and rows without language share one. Repeated rows count
    each time. Counts are written below ``work_dir``.
    """
    made = phrase_counts(documents, longest, least)
    made.write.parquet(f"{work_dir}/phrases")
    counted = documents.sparkSession.read.schema(made.schema).parquet(f"{work_dir}/phrases")
    totals = counted.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    inside = phrases.where("words > 2").select(
        "lang", "words", "phrase", "a", F.explode(F.expr("sequence(2, words - 1)")).alias("size")
    )
    inside = inside.withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
    covered = inside.select("lang", part_of_phrase(F.col("first"), F.col("size")).alias("phrase"), "a").distinct()
    # a part never occurs less often than the whole, so it is covered if it occurs as often
    free = phrases.join(covered, ["lang", "phrase", "a"], "left_anti")

    parts = counted.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = free.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "k",
        part_of_phrase(F.lit(1), F.col("k")).alias("left"),
        part_of_phrase(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
    )
    both = (
        cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    score = F.expr(f"(1000BD * (cast(a as {EXACT}) * cast(total as {EXACT}))) div (cast(l as {EXACT}) * cast(r as {EXACT}))")
    scored = both.withColumn("score", score)
    return (
        scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def best_collocations(found: DataFrame, best: int = BEST) -> DataFrame:
    """The first ``best`` rows of each language with their ``rank``: highest scores first, then
    most frequent, then by phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
