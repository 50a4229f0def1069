"""Near duplicates by a prefix-tree join of word n-gram sets.

A document is the set of hashes of its five-word shingles. All sets are sorted by one global
order, rare shingles first, and compared as paths of prefix trees:

1. A first pass counts shingles. Those of one document alone are in no intersection: they
   count for the size of a set but are not stored. A document in which they leave too few
   others to reach the threshold is done.
2. Two sets that link have an element in common among the first quarter of each. So a set
   stands in one subtree for each element there, and no link is missed. As rare shingles
   come first, pages that only share a template do not meet. Sets of more than SMALL_SET
   shingles would stand in too many subtrees. They meet where they agree in three elements
   in a row, in one of 32 orders that start at different hashes; a pair right at the
   threshold meets in none of them with a chance of about 3e-8, a closer one far less.
3. Each subtree names one member as its centre, which is compared with the others in the
   order of the tree, so that each keeps the count of common elements from the branch it
   shares with the one before. Links are merged to components.
4. Subtrees that still hold several components, for instance copies that resemble one
   original but not each other, are stored as tries. A walk through a trie counts, for many
   sets at once, the elements in common with the path so far. It leaves a branch when the
   elements that remain cannot lift any of them over the threshold. Large subtrees are cut
   into blocks for that, and each two blocks are one piece of work.

Documents with equal sets are merged first. So a text with thousands of copies is one
member, and no step lists the pairs of a group as rows. Counts only set the order: results
do not depend on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.batches import map_slices, record, texts
from loglens.llm.frequent import Filter, frequency_filters
from loglens.llm.hashing import mixed, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
SMALL_SET = 200
RUN = 3  # elements in a row that large sets agree on
ORDERS = 32
COMMON_COUNT = 32  # shingles found so often come last in the global order
COMMON_MOST = 1 << 27  # as many shingles may be common; on large corpora the count above rises
BYTES_PER_WORD = 6  # about, to plan the counting
FILTER_BITS = 2
PARTNERS_PER_TASK = 256
BLOCK_ELEMENTS = 1 << 20  # of the sets in a block; a set counts as LEAST_ELEMENTS at least
LEAST_ELEMENTS = 1 << 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ORDER_STARTS = (np.arange(ORDERS, dtype=np.uint64) * np.uint64((1 << 64) // ORDERS)).astype(np.uint64)
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_sets(batch: list[str]) -> list[np.ndarray]:
    """For each text the ascending hashes of its distinct five-word shingles. A text with
    fewer words is one shingle; one without words has none."""
    encoded = [text.encode().translate(ASCII_LOWER) for text in batch]
    joined = b" ".join(encoded) + b" "
    data = np.frombuffer(joined, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    places, ends = edges[::2], edges[1::2]
    hashes = word_hashes(joined, places, ends - places)
    bounds = np.searchsorted(places, np.cumsum([0, *(len(e) + 1 for e in encoded)]))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = hashes[a:b]
        width = min(SHINGLE_WORDS, len(own))
        if not width:
            out.append(own)
            continue
        shingles = np.full(len(own) - width + 1, width, np.uint64)
        for k in range(width):
            shingles = shingles * FACTOR + own[k : k + len(shingles)]
        out.append(np.unique(mixed(shingles)))
    return out


def least_common(a, b):
    """How many elements two sets of these sizes must share to link."""
    # |A and B| >= t |A or B| is the same as |A and B| >= t / (1 + t) (|A| + |B|)
    return -(-THRESHOLD_PERCENT * (a + b) // (100 + THRESHOLD_PERCENT))


def tree_path(members: np.ndarray, repeated: Filter, common: Filter) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a set that other sets may have, in the global order, and the keys of
    the subtrees that it stands in (none if the set cannot link)."""
    shared = members[repeated.passes(members)]
    first = len(shared) + THRESHOLD_PERCENT * -len(members) // 100 + 1
    if not len(members) or first < 1:
        return shared[:0], shared[:0]
    # two bits of the hash make room for the class, and numbers stay positive as signed ones
    path = np.unique((common.passes(shared).astype(np.uint64) << np.uint64(62)) | (shared >> np.uint64(2)))
    roots = []
    # sets that may link with both smaller and larger ones have both kinds of keys
    if THRESHOLD_PERCENT * len(members) <= 100 * SMALL_SET:
        roots.append(path[:first])
    if len(members) > SMALL_SET:
        starts = np.searchsorted(members, ORDER_STARTS)
        key = np.arange(ORDERS, dtype=np.uint64)
        for k in range(RUN):
            key = key * FACTOR + members[(starts + k) % len(members)]
        roots.append(mixed(key))
    return path, np.unique(np.concatenate(roots))


def sets_of(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, same, roots, members``: set sizes, a digest of the set, the
    subtrees it stands in, and its tree path as big-endian numbers, whose byte order is the
    order of the tree. Sets that cannot link have no ``roots``."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items = size // BYTES_PER_WORD

    def shingles(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts(batch, "text"))])

    thresholds = [2, max(COMMON_COUNT, items // COMMON_MOST)]
    filters = documents.sparkSession.sparkContext.broadcast(
        frequency_filters(documents, "text", shingles, thresholds, items, FILTER_BITS)
    )

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(texts(batch, 1))
        paths = [tree_path(s, *filters.value) for s in sets]
        return record(
            doc_id=batch.column(0),
            n_shingles=pa.array(map(len, sets), pa.int64()),
            same=pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]),
            roots=pa.array([roots.view(np.int64) if len(roots) else None for _, roots in paths], pa.list_(pa.int64())),
            members=pa.array([path.astype(">u8").tobytes() if len(roots) else None for path, roots in paths], pa.binary()),
        )

    return map_slices(
        documents, "text", lambda: work, "doc_id long, n_shingles long, same binary, roots array<long>, members binary"
    )


def common_elements(centre: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each element of ``other`` whether ``centre`` has it."""
    at = np.minimum(np.searchsorted(centre, other), len(centre) - 1)
    return centre[at] == other


class Branch:
    """Compares sets that arrive in the order of the tree with one centre."""

    def __init__(self, centre: np.ndarray, size: int):
        self.centre, self.size = centre, size
        self.last, self.shared = np.zeros(0, centre.dtype), np.zeros(1, np.int64)

    def links(self, other: np.ndarray, size: int) -> bool:
        """Whether ``other`` and the centre have enough elements in common. Sizes also count
        the elements that no other set has."""
        a, b = len(self.centre), len(other)
        need = least_common(self.size, size)
        most = min(len(self.last), b)
        differs = np.flatnonzero(self.last[:most] != other[:most])
        depth = int(differs[0]) if len(differs) else most
        counts = [self.shared[: depth + 1]]  # of the branch shared with the set before
        while depth < b:
            passed = int(np.searchsorted(self.centre, other[depth]))
            if counts[-1][-1] + min(a - passed, b - depth) < need:
                break
            step = other[depth : depth + 128]
            counts.append(counts[-1][-1] + np.cumsum(common_elements(self.centre, step)))
            depth += len(step)
        self.last, self.shared = other[:depth], np.concatenate(counts)
        return depth == b and int(self.shared[-1]) >= need


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``centre, member``) whose sets link."""
    part = F.pmod(F.xxhash64("member"), F.lit(1 << 20)).cast("long")
    sizes = pairs.groupBy("centre").agg(F.ceil(F.count("*") / PARTNERS_PER_TASK).alias("parts"))
    dealt = pairs.join(sizes, "centre").withColumn("part", part % F.col("parts"))
    members = dealt.join(sets, F.col("member") == F.col("doc_id")).select("centre", "part", "member", "n_shingles", "members")
    centres = (
        sizes.join(sets, F.col("centre") == F.col("doc_id"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("centre", "part", F.lit(None).cast("long").alias("member"), "n_shingles", "members")
    )
    # a centre comes before its partners, and these in the order of the tree
    rows = (
        centres.unionByName(members)
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("member").isNotNull(), "members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch = None
        for batch in batches:
            found = []
            for centre, member, size, members in zip(
                *(batch.column(k).to_pylist() for k in (0, 2, 3)), batch.column(4), strict=True
            ):
                own = np.frombuffer(members.as_buffer(), ">u8").astype(np.uint64)
                if member is None:
                    branch = Branch(own, size)
                elif branch.links(own, size):
                    found.append((centre, member))
            columns = list(zip(*found, strict=True)) or [(), ()]
            yield record(centre=pa.array(columns[0], pa.int64()), member=pa.array(columns[1], pa.int64()))

    return rows.mapInArrow(compare, "centre long, member long")


class Holders:
    """Which sets hold an element, to count common elements for all of them at once."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.count = len(sets)
        held = np.concatenate(sets)
        order = np.argsort(held, kind="stable")
        self.sets = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        self.elements, starts = np.unique(held[order], return_index=True)
        self.edges = np.append(starts, len(held))

    def common(self, part: np.ndarray) -> np.ndarray:
        """For each set how many elements of ``part`` it has."""
        at = np.minimum(np.searchsorted(self.elements, part), len(self.elements) - 1)
        at = at[self.elements[at] == part]
        lists = [self.sets[a:b] for a, b in zip(self.edges[at].tolist(), self.edges[at + 1].tolist(), strict=True)]
        return np.bincount(np.concatenate(lists), minlength=self.count) if lists else np.zeros(self.count, np.int64)


def shared_depths(paths: Sequence[np.ndarray]) -> np.ndarray:
    """How many first elements each path has in common with the one before; -1 at both ends."""
    depths = [-1]
    for a, b in zip(paths[:-1], paths[1:], strict=True):
        most = min(len(a), len(b))
        differs = np.flatnonzero(a[:most] != b[:most])
        depths.append(int(differs[0]) if len(differs) else most)
    return np.array([*depths, -1])


def linked_sets(
    sets: Sequence[np.ndarray], sizes: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``sets`` of every two that link, one from ``left`` and one from ``right``.

    The sets of ``right`` form a trie, which is walked once, depth first. A node holds the
    counts of common elements of its path with all sets of ``left``.
    """
    places = np.arange(len(sets))
    order = np.array(sorted(places[right].tolist(), key=lambda k: sets[k].astype(">u8").tobytes()), np.int64)
    paths, own = [sets[k] for k in order.tolist()], sizes[left]
    lengths, shared = np.array([len(s) for s in paths]), shared_depths(paths)
    holders = Holders(sets[left])
    nodes = [(0, np.zeros(len(own), np.int64))]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    k = 0
    while k < len(paths):
        depth, counts = nodes[-1]
        end = k + 1 + int(np.argmax(shared[k + 1 :] < max(depth, 1)))  # of the sets below this node
        rest = int(lengths[k:end].max()) - depth
        if (counts + rest < least_common(own, int(sizes[order[k:end]].min()))).all():
            k = end - 1  # nothing below can link
        else:
            links = np.flatnonzero(counts + holders.common(paths[k][depth:]) >= least_common(own, int(sizes[order[k]])))
            found.append((places[left][links], np.full(len(links), order[k])))
        after = max(int(shared[k + 1]), 0)
        while nodes[-1][0] > after:
            nodes.pop()
        depth, counts = nodes[-1]
        if depth < after:  # a node that the next set shares
            nodes.append((after, counts + holders.common(paths[k][depth:after])))
        k += 1
    a, b = zip(*found, strict=True) if found else ((places[:0],), (places[:0],))
    return np.concatenate(a), np.concatenate(b)


def joined_components(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of components that connect all those whose members ``a`` and ``b`` link; at
    most one pair for each member."""
    apart = component[a] != component[b]
    a, b, low = a[apart], b[apart], component.copy()
    while True:
        least, before = np.minimum(low[a], low[b]), low.copy()
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        if (low == before).all():
            changed = low != component
            return component[changed], low[changed]


def join_subtrees(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of components that links inside subtrees connect. ``members`` has
    ``path, origin, n_shingles, component``; every two members of different components are
    compared.

    A long set stands in many subtrees, mostly with the same neighbours. So a subtree is left
    out if another one holds all its members. The largest component of a subtree has blocks
    of its own, which are not compared with each other.
    """
    size = F.greatest("n_shingles", F.lit(LEAST_ELEMENTS))
    marks = [F.bit_xor(F.xxhash64("origin", F.lit(k))).alias(f"mark{k}") for k in range(2)]
    several = members.groupBy("path").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    # the centre was compared with the others, which decides subtrees of two
    several = several.where("n > 2 AND low < high").select("path", "n")
    members = members.join(several, "path").checkpoint()
    largest = members.groupBy("origin").agg(F.max(F.struct("n", "path")).getField("path").alias("largest"))
    needed = (
        members.join(largest, "origin")
        .groupBy("path")
        .agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
        # if all members have the same largest subtree, they meet there
        .where("low < high OR low = path")
        .select("path")
    )
    members = members.join(needed, "path").checkpoint()
    parts = members.groupBy("path", "component").agg(F.sum(size).alias("size"), *marks)
    trees = (
        parts.groupBy("path")
        .agg(
            F.sum("size").alias("size"),
            F.max(F.struct("size", "component")).alias("main"),
            *(F.bit_xor(f"mark{k}").alias(f"mark{k}") for k in range(2)),
        )
        # subtrees with the same members are joined once
        .groupBy("mark0", "mark1")
        .agg(F.min(F.struct("path", "size", "main")).alias("tree"))
        .select("tree.*")
    )
    whole = F.col("size") <= BLOCK_ELEMENTS
    trees = trees.select(
        "path",
        F.col("main.component").alias("main"),
        F.when(whole, 1).otherwise(F.ceil((F.col("size") - F.col("main.size")) / BLOCK_ELEMENTS)).alias("others"),
        F.when(whole, 0).otherwise(F.ceil(F.col("main.size") / BLOCK_ELEMENTS)).alias("mains"),
    )
    chance, in_main = F.xxhash64("origin"), (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    block = F.when(in_main, F.col("others") + F.pmod(chance, F.col("mains"))).otherwise(F.pmod(chance, F.col("others")))
    partners = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    rows = (
        members.join(trees, "path")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)))
        .withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
        .join(sets, F.col("origin") == F.col("doc_id"))
        .select("path", "low", "high", "block", "component", sets.n_shingles, "members")
        .repartition("path", "low", "high")
        .sortWithinPartitions("path", "low", "high", "block")
    )

    def compare(low: int, high: int, held: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
        blocks, component, sizes, own = zip(*held, strict=True)
        cut = blocks.index(high) if low < high and high in blocks else len(held)
        left, right = (slice(cut), slice(cut, None)) if low < high else (slice(None), slice(None))
        a, b = joined_components(np.array(component, np.int64), *linked_sets(own, np.array(sizes), left, right))
        return record(a=a, b=b)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            for *at, block, component, size, members in zip(
                *(batch.column(k).to_pylist() for k in range(6)), batch.column(6), strict=True
            ):
                if at != key:
                    if held:
                        yield compare(*key[1:], held)
                    key, held = at, []
                held.append((block, component, size, np.frombuffer(members.as_buffer(), ">u8").astype(np.uint64)))
        if held:
            yield compare(*key[1:], held)

    return rows.mapInArrow(work, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that each id of ``links`` (``a, b``) reaches.

    Every round each id's neighbours are tied to the smallest of them, which halves the
    paths; rounds end when nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # large star: higher neighbours go to the lowest id around; small star: the rest
        tied = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = tied.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        star = (
            down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .unionByName(least.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        changed = star.exceptAll(edges).limit(1).count() + edges.exceptAll(star).limit(1).count()
        edges = star
        if not changed:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicates(documents: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents that similar ones connect have the
    same component, named by its smallest id.

    Null, empty and blank texts have no shingles and are linked with nothing, and so are
    null ids. Intermediate tables go below ``work_dir``, lineage cuts to the session's
    checkpoint folder.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    made = sets_of(rows)
    made.write.parquet(f"{work_dir}/sets")
    sets = spark.read.schema(made.schema).parquet(f"{work_dir}/sets")
    filled = sets.where("same IS NOT NULL AND doc_id IS NOT NULL")
    groups = filled.groupBy("same").agg(F.min("doc_id").alias("origin"))
    # one member for each distinct set; subtrees that only one member has are dropped early
    (
        filled.where("roots IS NOT NULL")
        .join(groups.withColumnRenamed("same", "set"), (F.col("same") == F.col("set")) & (F.col("doc_id") == F.col("origin")))
        .select("doc_id", "n_shingles", "roots", "members")
        .write.parquet(f"{work_dir}/members")
    )
    stored = spark.read.schema("doc_id long, n_shingles long, roots array<long>, members binary").parquet(f"{work_dir}/members")
    origins = stored.select(F.col("doc_id").alias("origin"), "n_shingles", F.explode("roots").alias("path"))
    shared = origins.groupBy("path").agg(F.min("origin").alias("low"), F.max("origin").alias("high")).where("low < high")
    origins.join(shared.select("path"), "path").dropDuplicates(["path", "origin"]).write.parquet(f"{work_dir}/subtrees")
    subtrees = spark.read.schema("path long, origin long, n_shingles long").parquet(f"{work_dir}/subtrees")
    stored = stored.drop("roots")

    # the lowest id, so that subtrees agree on centres
    centres = subtrees.groupBy("path").agg(F.min("origin").alias("centre"))
    pairs = subtrees.join(centres, "path").where("origin <> centre").select("centre", F.col("origin").alias("member"))
    links = verify(pairs.distinct().checkpoint(), stored).select(F.col("centre").alias("a"), F.col("member").alias("b"))
    label = components(links)
    members = subtrees.join(label, F.col("origin") == F.col("id"), "left").select(
        "path", "origin", "n_shingles", F.coalesce("component", "origin").alias("component")
    )
    known = label.select(F.col("id").alias("a"), F.col("component").alias("b"))
    label = components(known.unionByName(join_subtrees(members, stored)))
    named = groups.join(label, F.col("origin") == F.col("id"), "left").select(
        "same", F.coalesce("component", "origin").alias("component")
    )
    return (
        sets.select("doc_id", "n_shingles", "same")
        .join(named, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
