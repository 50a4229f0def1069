"""Packing tokenized documents into as few fixed-length sequences as possible.

Planning needs only how many pieces there are of each length, at most one count for
every length up to the sequence length, however large the corpus is. The plan is made
in four steps on those counts:

1. Linear grouping: the large lengths are split into groups of equal cardinality and
   rounded up to the longest of their group, which leaves a few distinct sizes.
2. The best mix of configurations (which sizes share a sequence) for those few sizes
   comes from the linear program over all configurations, solved by column generation.
3. The actual lengths of each group take the places of its rounded size.
4. Best fit places what is left, the longest first, in the fullest sequence with room.

Sequences of equal contents are kept as one run with a count, so the plan stays small.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import sys
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.batches import map_slices, record, texts
from loglens.llm.numbering import number_within
from loglens.session import new_run_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
SIZE_GROUPS = 24
LARGE_SHARE = 8  # lengths over 1/8 of a sequence are large
CACHED_WORDS = 220_000
CACHED_RUNS = 340_000
BREAK = "\0"  # between words that are normalized together
# how the vocabulary splits normalized text; the mark is a run of its own
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}\0]+|\0")
# a word's last signs stand alone, as they do for the vocabulary: fewer distinct words
WORD_END = r"([^\PL{marked}])([!-&(-/:-@\[-`{{-~]+)\s"


# --- tokens ---------------------------------------------------------------------------


def joined_ids(known: dict[str, bytes], keys: list[str], indices: pa.Array) -> tuple[np.ndarray, bytes]:
    """The ids of ``keys`` in the order of ``indices``, one after the other, and where each begins."""
    _, offsets, packed = pa.array(map(known.__getitem__, keys), pa.large_binary()).take(indices).buffers()
    return np.frombuffer(offsets, np.int64), packed.to_pybytes() if packed else b""


class WordEncoder:
    """Encodes texts word by word and remembers what it has met.

    The vocabulary drops white space and splits the rest into runs of letters, single
    digits and runs of signs, each encoded by itself. So every distinct run is encoded once
    and texts are put together from them.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        self.normalizer = self.tokenizer.normalizer
        self.word_end = WORD_END.format(marked=self._marked_letters())
        self.tokenizer.normalizer = None  # a second pass would put marks in another order
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _marked_letters(self) -> str:
        """Letters that normalizing turns into a letter and marks, such as a capital I with
        dot. The vocabulary joins such marks with the signs after them."""
        letters = regex.findall(r"\pL", "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])))
        normalized = self.normalizer.normalize_str(BREAK.join(letters)).split(BREAK)
        return "".join(a for a, b in zip(letters, normalized, strict=True) if not regex.search(r"\pL\Z", b))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_runs(self, runs: list[str]) -> None:
        for at in range(0, len(runs), 1000):
            part = runs[at : at + 1000]
            ids = self._ids(" ".join(part))
            ends = np.flatnonzero(self.ends_run[ids]) + 1
            if len(ends) == len(part):
                packed, start = ids.tobytes(), 0
                for run, end in zip(part, (4 * ends).tolist(), strict=True):
                    self.runs[run] = packed[start:end]
                    start = end
            else:  # a run that the tokenizer splits once more
                for run in part:
                    self.runs[run] = self._ids(run).tobytes()

    def _encode_words(self, words: list[str]) -> None:
        plain = [word for word in words if BREAK not in word]
        if len(plain) < len(words):
            for word in words:
                if BREAK in word:
                    self.words[word] = self._ids(self.normalizer.normalize_str(word)).tobytes()
        normalized = self.normalizer.normalize_str("".join(word + BREAK for word in plain))
        coded = pa.array(RUNS.findall(normalized), pa.large_string()).dictionary_encode()
        runs = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.runs) > CACHED_RUNS:
            self.runs = {run: self.runs[run] for run in runs if run in self.runs}
        self.runs[BREAK] = b""
        self._encode_runs([run for run in runs if run not in self.runs])
        offsets, packed = joined_ids(self.runs, runs, coded.indices)
        breaks = np.flatnonzero(coded.indices.to_numpy() == runs.index(BREAK)) if plain else []
        start = 0
        for word, end in zip(plain, offsets[breaks].tolist(), strict=True):
            self.words[word] = packed[start:end]
            start = end

    def encode(self, batch: list[str]) -> Iterator[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        spaced = pc.replace_substring_regex(pa.array(batch, pa.large_string()), self.word_end, r"\1 \2 ")
        split = pc.split_pattern(spaced, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > CACHED_WORDS:  # what this batch uses is worth keeping
            self.words = {word: self.words[word] for word in words if word in self.words}
        self._encode_words([word for word in words if word not in self.words])
        offsets, packed = joined_ids(self.words, words, coded.indices)
        for start, end in pairwise(offsets[split.offsets.to_numpy()].tolist()):
            yield packed[start:end]


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(tokenizer_path)


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, token_ids``: the tokens of every document
    followed by an end id, cut only where a document exceeds one sequence.

    A null or empty text is the end id alone. Repeated rows are separate documents.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    end, step = np.array([END_ID], "<u4").tobytes(), 4 * sequence_tokens

    def begin():
        encoder = load_encoder(tokenizer_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            of, number, ids = [], [], []
            for doc, body in zip(batch.column(0).to_pylist(), encoder.encode(texts(batch, 1)), strict=True):
                body += end
                for k, at in enumerate(range(0, len(body), step)):
                    of.append(doc)
                    number.append(k)
                    ids.append(body[at : at + step])
            return record(
                doc_id=pa.array(of, pa.int64()),
                piece=pa.array(number, pa.int32()),
                start=pa.array([k * sequence_tokens for k in number], pa.int64()),
                length=pa.array([len(x) // 4 for x in ids], pa.int64()),
                ids_crc32=pa.array(map(zlib.crc32, ids), pa.int64()),
                token_ids=pa.array(ids, pa.binary()),
            )

        return work

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary"
    return map_slices(rows, "text", begin, schema)


# --- planning on counts of lengths -----------------------------------------------------


@dataclass
class Run:
    """``count`` sequences with the same contents: (length, how many of it) in order."""

    count: int
    free: int
    items: list[tuple[int, int]] = field(default_factory=list)


def equal_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths from the largest down, cut into ``groups`` lists of equally many pieces."""
    total, out = sum(counts.values()), []
    bounds = [total * (g + 1) // groups for g in range(groups)]
    placed, group = 0, []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            take = min(left, bounds[len(out)] - placed)
            if take:
                group.append((length, take))
                placed, left = placed + take, left - take
            if placed == bounds[len(out)]:
                if group:
                    out.append(group)
                    group = []
                else:
                    bounds.pop(len(out))
    return out


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within ``capacity`` that is worth most."""
    best, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.full((len(sizes) + 1, capacity + 1), -np.inf)
        options[-1] = best
        for i, size in enumerate(sizes):
            options[i, size:] = best[: capacity + 1 - size] + worth[i]
        pick = options.argmax(axis=0)
        chosen.append(pick)
        best = options.max(axis=0)
    use, room = np.zeros(len(sizes)), capacity
    for pick in reversed(chosen):
        if (i := pick[room]) < len(sizes):
            use[i] += 1
            room -= sizes[i]
    return float(worth @ use), use


def mix_configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which configuration so that ``demand`` pieces of each size find a
    place in the fewest (fractional) sequences: revised simplex with generated columns."""
    size, need = np.array(sizes), np.array(demand, float)
    basis = np.diag(capacity // size).astype(float)
    for _ in range(50 * len(sizes)):
        inverse = np.linalg.inv(basis)
        value, column = best_configuration(size, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-7:
            break
        amount, change = inverse @ need, inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(amount, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = column
    amount = np.linalg.inv(basis) @ need
    return [(basis[:, i], float(x)) for i, x in enumerate(amount) if x > 0]


def fill_configurations(counts: dict[int, int], capacity: int, groups: int) -> tuple[list[Run], dict[int, int]]:
    """Runs for the large lengths, and the lengths that whole configurations left over."""
    grouped = equal_groups(counts, groups)
    merged: dict[int, list[tuple[int, int]]] = {}
    for group in grouped:  # groups that round up to the same size are one
        merged.setdefault(group[0][0], []).extend(group)
    sizes = list(merged)
    queues = [list(reversed(merged[s])) for s in sizes]
    runs = []
    for use, amount in mix_configurations(sizes, [sum(n for _, n in merged[s]) for s in sizes], capacity):
        left = int(amount + 1e-6)
        slots = [g for g, n in enumerate(use) for _ in range(int(n))]
        left = min([left, *(sum(n for _, n in queues[g]) // slots.count(g) for g in set(slots))])
        if not left:
            continue
        # each slot takes the next `left` pieces of its group; cut where any slot's length changes
        steps = []
        for g in slots:
            taken, need = [], left
            while need:
                length, n = queues[g].pop()
                if n > need:
                    queues[g].append((length, n - need))
                taken.append([length, min(n, need)])
                need -= taken[-1][1]
            steps.append(taken[::-1])
        while left:
            n = min(taken[-1][1] for taken in steps)
            held: dict[int, int] = {}
            for taken in steps:
                length = taken[-1][0]
                held[length] = held.get(length, 0) + 1
                taken[-1][1] -= n
                if not taken[-1][1]:
                    taken.pop()
            runs.append(Run(n, capacity - sum(k * m for k, m in held.items()), list(held.items())))
            left -= n
    rest: dict[int, int] = {}
    for queue in queues:
        for length, n in queue:
            rest[length] = rest.get(length, 0) + n
    return runs, rest


def best_fit(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts`` from the longest down, each in the fullest sequence with room."""
    open_runs: dict[int, list[Run]] = {}
    free: list[int] = []

    def put(run: Run) -> None:
        if run.free not in open_runs:
            open_runs[run.free] = []
            insort(free, run.free)
        open_runs[run.free].append(run)

    for run in runs:
        put(run)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                each = capacity // length
                run = Run(max(1, left // each), capacity)
            else:
                run = open_runs[free[at]].pop()
                if not open_runs[free[at]]:
                    del open_runs[free.pop(at)]
            each = min(run.free // length, left)
            full = min(run.count, left // each)
            if run.count > full:
                put(Run(run.count - full, run.free, run.items))
            put(Run(full, run.free - each * length, [*run.items, (length, each)]))
            left -= full * each
    return [run for runs in open_runs.values() for run in runs]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = SIZE_GROUPS) -> list[Run]:
    """Contents of all sequences for ``counts`` pieces of each length (1 to ``capacity``)."""
    full = {length: n for length, n in counts.items() if length == capacity}
    large = {length: n for length, n in counts.items() if capacity // LARGE_SHARE < length < capacity}
    small = {length: n for length, n in counts.items() if length <= capacity // LARGE_SHARE}
    runs, rest = fill_configurations(large, capacity, groups) if large else ([], {})
    runs += [Run(n, 0, [(capacity, 1)]) for n in full.values()]
    return best_fit(runs, small | rest, capacity)


def places(runs: list[Run]) -> dict[int, np.ndarray]:
    """For each length: rows (first rank, first sequence, pieces per sequence, offset) by
    rank; pieces of one length fill these places in the order of their ranks."""
    table: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for run in runs:
        offset = 0
        for length, each in run.items:
            rank = used.get(length, 0)
            table.setdefault(length, []).append((rank, sequence, each, offset))
            used[length] = rank + each * run.count
            offset += each * length
        sequence += run.count
    return {length: np.array(rows, np.int64) for length, rows in table.items()}


# --- packing ---------------------------------------------------------------------------


def pack_pieces(pieces: DataFrame, work_dir: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id, piece, length``.

    ``pieces`` is written below ``work_dir`` once, so tokens are made once and numbers
    stay the same if an executor is lost. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces.write.parquet(f"{work_dir}/pieces")
    stored = spark.read.schema(pieces.schema).parquet(f"{work_dir}/pieces")
    counts = {row["length"]: row["count"] for row in stored.groupBy("length").count().collect()}
    table = spark.sparkContext.broadcast(places(plan_sequences(counts, sequence_tokens)))
    ranked = number_within(stored, ["length"], ["doc_id", "piece"], "_rank", sum(counts.values()))
    kept = [c for c in ranked.columns if c != "_rank"]
    ranked = ranked.select(*kept, "_rank")
    at = kept.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column(at).to_numpy(), batch.column(len(kept)).to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                rows = lengths == length
                known, rank = table.value[int(length)], ranks[rows]
                first, begins, each, start = known[np.searchsorted(known[:, 0], rank, "right") - 1].T
                sequence[rows] = begins + (rank - first) // each
                offset[rows] = start + (rank - first) % each * length
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_path).drop("token_ids")
    return pack_pieces(pieces, new_run_dir(documents.sparkSession, "packed_sequences"))
