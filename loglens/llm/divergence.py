"""How the vocabulary of each source differs from that of its language and other sources.

A first pass counts exactly in how many documents each term occurs and keeps those with
enough. Each language's terms are dealt to shards of about ``SHARD_TERMS``, and each shard
gets a minimal perfect hash: a function that gives its terms the numbers 0, 1, 2, ...
without gaps. The terms are stored in that order, so a lookup can verify that the term
found is the one asked for. A second pass over the texts holds shards by broadcast and
counts by source and slot. Counts travel as one compressed array for each source and shard:
most of them are zero, and many such rows meet in a task.

At most about ``BROADCAST_BYTES`` of shards are held at a time. A larger vocabulary takes
several rounds, each of which reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from loglens.llm.batches import record, slices
from loglens.llm.frequent import Summary, pack, unpack
from loglens.llm.hashing import mixed

LEAST_DOCUMENTS = 3
SHARD_TERMS = 4096
BUCKET_TERMS = 3  # on average in a bucket, which shares one displacement
TRIES = 64  # displacements tried at a time
BROADCAST_BYTES = 64 << 20
HELD_COUNTS = 2_000_000  # counts above zero that a task holds before it sends them
COUNT = "<i8"
HELD_TERMS = 300_000
SLICE_BYTES = 4 << 20  # a term is looked up once for each source of a slice
SOURCES_PER_TILE = 64
MOST_TERMS = 200
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SEEDS = "term-shard-hash1", "term-place-hash2"
# terms are runs of letters and of all characters beyond ASCII; only A-Z are lower-cased
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_hashes(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each term that are the same in every process."""
    values = np.empty(len(terms), object)
    values[:] = terms
    return tuple(pd.util.hash_array(values, hash_key=seed, categorize=False) for seed in SEEDS)


def place(hashes: np.ndarray, displacement: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (mixed(hashes + displacement.astype(np.uint64) * FACTOR) % np.asarray(size, np.uint64)).astype(np.int64)


def bucket_of(hashes: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.asarray(buckets, np.uint64)).astype(np.int64)


def perfect_hash(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``displacements, places``: a displacement for each bucket of terms, with which
    ``place`` gives every term another of the numbers below ``len(terms)``.

    Full buckets choose first. Each takes the smallest displacement that puts all its terms
    on free places.
    """
    size = len(terms)
    first, second = term_hashes(terms)
    bucket = bucket_of(first, size // BUCKET_TERMS + 1)
    displacements = np.zeros(size // BUCKET_TERMS + 1, np.uint32)
    places, free = np.zeros(size, np.int64), np.ones(size, bool)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    for group in sorted(groups, key=len, reverse=True):
        tried = 0
        while True:
            some = np.arange(tried, tried + TRIES)
            at = place(second[group][None, :], some[:, None], size)
            fits = free[at].all(axis=1)
            if len(group) > 1:
                fits &= (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                break
            tried += TRIES
        chosen = some[np.argmax(fits)][None]
        displacements[bucket[group[0]]] = chosen[0]
        places[group] = place(second[group], chosen, size)
        free[places[group]] = False
    return displacements, places


class TermIndex:
    """The shards of one language that are held, for lookups of many terms at once."""

    def __init__(self, shards: int, held: list[dict]):
        self.shards = shards
        self.size, self.buckets = np.zeros(shards, np.int64), np.ones(shards, np.int64)
        for s in held:
            self.size[s["shard"]], self.buckets[s["shard"]] = len(s["terms"]), len(s["displacements"]) // 4
        in_order = sorted(held, key=lambda s: s["shard"])
        self.start = np.cumsum(self.size) - self.size
        self.first_bucket = np.zeros(shards, np.int64)
        own = [s["shard"] for s in in_order]
        self.first_bucket[own] = np.cumsum(self.buckets[own]) - self.buckets[own]
        self.displacements = np.concatenate([np.frombuffer(s["displacements"], "<u4") for s in in_order])
        self.terms = pa.array([t.encode() for s in in_order for t in s["terms"]], pa.large_binary())

    def find(self, terms: list[bytes]) -> np.ndarray:
        """The slot of each term, or -1 for terms that are not held."""
        first, second = term_hashes(terms)
        shard = (first % np.uint64(self.shards)).astype(np.int64)
        known = np.flatnonzero(self.size[shard])
        shard, slots = shard[known], np.full(len(terms), -1, np.int64)
        displacement = self.displacements[self.first_bucket[shard] + bucket_of(first[known], self.buckets[shard])]
        at = self.start[shard] + place(second[known], displacement, self.size[shard])
        asked = pa.array(terms, pa.large_binary()).take(pa.array(known))
        same = pc.equal(self.terms.take(pa.array(at)), asked).to_numpy(zero_copy_only=False)
        slots[known[same]] = at[same]
        return slots


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def frequent_terms(rows: DataFrame, least: int) -> DataFrame:
    """``lang, term`` for all terms in ``least`` documents of the language or more."""

    def send(found: dict[str, Counter]) -> pa.RecordBatch:
        lang = [name for name, terms in found.items() for _ in terms]
        return record(
            lang=pa.array(lang, pa.string()), term=pa.array([t for c in found.values() for t in c], pa.string()),
            n=pa.array([n for c in found.values() for n in c.values()], pa.int64()),
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                found.setdefault(lang, Counter()).update(set(words_of(text.as_py())))
            if sum(map(len, found.values())) >= HELD_TERMS:
                yield send(found)
                found = {}
        yield send(found)

    counts = rows.mapInArrow(count, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def build_shards(terms: DataFrame) -> DataFrame:
    """``lang, shard, shards, displacements, terms``: a perfect hash for every shard, with
    its terms in the order of their numbers. ``terms`` is read three times."""
    tasks = terms.count() // SHARD_TERMS + 1  # small tables, but each takes a while to build
    shards = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, _ = term_hashes(batch.column(1).cast(pa.binary()).to_pylist())
            shard = (first % batch.column(2).to_numpy().astype(np.uint64)).astype(np.int32)
            yield record(lang=batch.column(0), shard=shard, shards=batch.column(2), term=batch.column(1))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                displacements, places = perfect_hash([t.encode() for t in row["terms"]])
                ordered = np.empty(len(places), object)
                ordered[places] = row["terms"]
                yield record(
                    lang=pa.array([row["lang"]], pa.string()), shard=pa.array([row["shard"]], pa.int32()),
                    shards=pa.array([row["shards"]], pa.int32()),
                    displacements=pa.array([displacements.astype("<u4").tobytes()], pa.binary()),
                    terms=pa.array([ordered.tolist()], pa.list_(pa.string())),
                )

    return (
        terms.join(shards, "lang").select("lang", "term", "shards")
        .mapInArrow(deal, "lang string, shard int, shards int, term string")
        .repartition(tasks, "lang", "shard", "shards")
        .groupBy("lang", "shard", "shards").agg(F.collect_list("term").alias("terms"))
        .mapInArrow(build, "lang string, shard int, shards int, displacements binary, terms array<string>")
    )


class SourceCounts:
    """How often each term held occurs in each source of its language. An item is the
    number of a source, in the upper 32 bits, with the slot of a term."""

    def __init__(self, index: dict[str, TermIndex]):
        self.index = index
        self.groups: dict[tuple[str, str], int] = {}
        self.found = Summary(None)

    def add(self, group: tuple[str, str], words: list[bytes]) -> None:
        counts = Counter(words)
        slots = self.index[group[0]].find(list(counts))
        known = slots >= 0
        number = self.groups.setdefault(group, len(self.groups))
        self.found.add((number << 32) | slots[known], np.fromiter(counts.values(), np.int64, len(counts))[known])

    def give(self) -> Iterator[pa.RecordBatch]:
        self.found.merge()
        edges = np.searchsorted(self.found.items, np.arange(len(self.groups) + 1) << 32)
        for (lang, source), a, b in zip(self.groups, edges[:-1], edges[1:], strict=True):
            index = self.index[lang]
            dense = np.zeros(len(index.terms), np.int64)
            dense[self.found.items[a:b] & 0xFFFFFFFF] = self.found.counts[a:b]
            filled = np.flatnonzero(index.size)
            shards = filled[np.add.reduceat(dense, index.start[filled]) > 0]
            yield record(
                lang=pa.array([lang] * len(shards), pa.string()), source=pa.array([source] * len(shards), pa.string()),
                shard=pa.array(shards, pa.int32()), size=pa.array(index.size[shards], pa.int32()),
                counts=pa.array([pack(dense[index.start[k] :][: index.size[k]], COUNT) for k in shards], pa.binary()),
            )
        self.groups, self.found = {}, Summary(None)


def sum_arrays(rows: DataFrame, *keys: str) -> DataFrame:
    """``counts`` of all rows with the same keys, added slot by slot, and their sum ``n``.
    The last key is ``size``, the number of slots."""
    own = rows.select(*keys, "counts")
    schema = StructType([*own.schema, StructField("n", LongType())])

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], to_arrow_schema(schema))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, np.zeros(0, np.int64)
        for batch in batches:
            done: list[tuple] = []
            for *at, data in zip(*(batch.column(k).to_pylist() for k in range(len(keys) + 1)), strict=True):
                counts = unpack(data, at[-1], COUNT)
                if at == key:
                    total = total + counts
                    continue
                if key:
                    done.append((*key, pack(total, COUNT), int(total.sum())))
                key, total = at, counts
            yield batch_of(done)
        if key:
            yield batch_of([(*key, pack(total, COUNT), int(total.sum()))])

    return own.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(add, schema)


def count_terms(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """``lang, source, shard, size, counts, n``: how often each term of a shard occurs in each
    source, packed, and all of them together."""
    held: dict[str, list[dict]] = {}
    for row in shards.toArrow().to_pylist():
        held.setdefault(row["lang"], []).append(row)
    index = rows.sparkSession.sparkContext.broadcast({k: TermIndex(v[0]["shards"], v) for k, v in held.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = SourceCounts(index.value)
        for batch in batches:
            for piece in slices(batch, 2, SLICE_BYTES):
                words: dict[tuple[str, str], list[bytes]] = {}
                for lang, source, text in zip(*(piece.column(k).to_pylist() for k in range(3)), strict=True):
                    if lang in index.value and text:
                        words.setdefault((lang, source), []).append(text)
                for group, texts in words.items():
                    counts.add(group, words_of(b" ".join(texts)))
                    if len(counts.found.items) >= HELD_COUNTS:
                        yield from counts.give()
        yield from counts.give()

    sent = rows.mapInArrow(count, "lang string, source string, shard int, size int, counts binary")
    return sum_arrays(sent, "lang", "source", "shard", "size")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Each term's smoothed share of all words, in billionths and rounded down, plus 1. By
    long division three digits at a time, so that no number outgrows 64 bits."""
    rest, out, whole = counts + 1, np.zeros(len(counts), np.int64), total + terms
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


def typical_terms(p: np.ndarray, q: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of the terms that a source has more often than its language: the
    ``most`` highest values and all that equal the last of these."""
    slots = np.flatnonzero((counts > 0) & (p > q))
    values = (p[slots] - q[slots]) ** 2 // q[slots]
    if len(values) > most:
        kept = values >= np.partition(values, len(values) - most)[len(values) - most]
        slots, values = slots[kept], values[kept]
    return slots, values


def compare_sources(rows: DataFrame, most: int) -> DataFrame:
    """``lang, source, item, shard, slot, value``: for each shard, how far each source is from
    each other one (``item``), and its typical terms (``slot``).

    ``rows`` has ``lang, shard, low, high, tile, source, size, total, terms, counts``: what
    two tiles of sources, compared with each other, have of a shard. A null source is the
    whole language.
    """
    keys = ["lang", "shard", "low", "high"]

    def found(lang: str, shard: int, source: list, item: list, slot: list | np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        n = len(value)
        return record(
            lang=pa.array([lang] * n, pa.string()), source=pa.array(source, pa.string()), item=pa.array(item, pa.string()),
            shard=pa.array([shard] * n, pa.int32()), slot=pa.array(slot, pa.int32()), value=pa.array(value, pa.int64()),
        )

    def compare(key: tuple, held: list[tuple], whole: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        lang, shard, low, high = key
        tiles, names, counts, own = zip(*held, strict=True)
        own, tiles = np.stack(own), np.array(tiles)
        for i in np.flatnonzero(tiles == low).tolist():
            others = np.flatnonzero(tiles == high) if low < high else np.arange(i + 1, len(names))
            if len(others):
                q = own[others]
                squares = (q - own[i]) ** 2
                there, back = (squares // q).sum(axis=1), (squares // own[i]).sum(axis=1)
                this, rest = [names[i]] * len(others), [names[k] for k in others]
                yield found(lang, shard, this + rest, rest + this, [None] * 2 * len(others), np.concatenate([there, back]))
            if low == high and whole is not None:
                slots, values = typical_terms(own[i], whole, counts[i], most)
                yield found(lang, shard, [names[i]] * len(slots), [None] * len(slots), slots, values)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, whole = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                at = tuple(row[k] for k in keys)
                if at != key:
                    if held:
                        yield from compare(key, held, whole)
                    key, held, whole = at, [], None
                counts = unpack(row["counts"], row["size"], COUNT) if row["counts"] else np.zeros(row["size"], np.int64)
                own = shares(counts, row["total"], row["terms"])
                if row["source"] is None:
                    whole = own
                else:
                    held.append((row["tile"], row["source"], counts, own))
        if held:
            yield from compare(key, held, whole)

    columns = "lang string, source string, item string, shard int, slot int, value long"
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(work, columns)


def source_divergence(documents: DataFrame, work_dir: str, least: int = LEAST_DOCUMENTS, most: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair``, ``item`` is each other source of the language and ``value`` the sum of
    (p - q)**2 / q over all terms, each rounded down, where p and q are a term's shares in
    the two sources. In part ``term``, ``item`` is a term that the source has more often
    than its language, for the ``most`` highest values. Terms in fewer than ``least``
    documents of the language do not count. Ranks start at 1; equal values are ordered by
    item. Null texts, languages and sources count as empty. Repeated rows count each time.
    Intermediate tables go below ``work_dir``.
    """
    spark = documents.sparkSession

    def stored(name: str, made: DataFrame) -> DataFrame:
        made.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(made.schema).parquet(f"{work_dir}/{name}")

    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    rows = documents.select(lang, source, F.col("text").cast("binary").alias("text"))
    shards = stored("shards", build_shards(stored("terms", frequent_terms(rows, least))))
    held = F.aggregate("terms", F.lit(0).cast("long"), lambda total, term: total + F.octet_length(term) + 8)
    rounds = max(1, -(-(shards.agg(F.sum(held)).first()[0] or 0) // BROADCAST_BYTES))
    dealt = F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds))
    counts = reduce(
        DataFrame.unionByName,
        [stored(f"counts-{k}", count_terms(rows, shards.where(dealt == k))) for k in range(rounds)],
    )

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(known, "lang", "left")
    # as a table its size is known, so that joins hold this side and not the counts
    groups = stored("groups", groups.fillna(0, ["total", "terms"]))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_TILE).cast("int").alias("tiles"))
    sizes = shards.select("lang", "shard", F.size("terms").alias("size"))

    # a language without terms still has pairs of sources, which do not differ
    placed = groups.join(tiles, "lang").join(sizes, "lang", "left").fillna(0, ["shard", "size"])
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")
    columns = ["lang", "shard", "low", "high", "tile", "source", "size", "total", "terms", "counts"]
    sources = (
        placed.join(counts.drop("size", "n"), ["lang", "source", "shard"], "left")
        .withColumns({"tile": tile, "other": F.explode(F.expr("sequence(0, tiles - 1)"))})
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    languages = (
        groups.groupBy("lang", "terms").agg(F.sum("total").alias("total")).join(tiles, "lang")
        .join(sum_arrays(counts, "lang", "shard", "size").drop("n"), "lang")
        .withColumns({"source": F.lit(None).cast("string"), "tile": F.explode(F.expr("sequence(0, tiles - 1)"))})
        .withColumns({"low": F.col("tile"), "high": F.col("tile")})
    )
    compared = stored("compared", compare_sources(sources.select(columns).unionByName(languages.select(columns)), most))
    pairs = compared.where("slot IS NULL").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    typical = compared.where("slot IS NOT NULL").drop("item").join(terms, ["lang", "shard", "slot"])

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(typical, "term").where(F.col("rank") <= most))
