"""Finding secrets: known forms of credentials, and random strings by how badly a
tokenizer compresses them.

Words and names of natural text take few tokens for their length, as the vocabulary was
built from such text. Keys and passwords are random, so their characters per token stay
near those of noise. Known kinds of random-looking but harmless strings (digests, UUIDs,
plain numbers, e-mail hosts and file names) are excluded first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.batches import map_slices, record, texts
from loglens.llm.byte_tokens import load_encoding

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_CHARS = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
ACCESS_KEY_CHARS = 16
HEX = re.compile(r"[0-9a-f]{32,}")  # a greedy match starts where its run of digits starts
KINDS = ("assign", "access", "hex", "random")

# Ordinary words of up to 19 characters may have short tokens, strings with digits are rare
# in clean text from 10 characters on.
RUN_CHARS, KEY_CHARS = 20, 10
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{KEY_CHARS},}}")
MAX_CHARS_PER_TOKEN = 2.0
DIGEST_CHARS = {32, 40, 48, 56, 64, 96, 128}  # MD5 to SHA-512 in hexadecimal
HEX_ONLY = re.compile(r"[0-9A-Fa-f]+")
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
PART = re.compile(rf"(?<![A-Za-z0-9]){UUID.pattern}(?![A-Za-z0-9])|[A-Za-z0-9]+")
NUMBER = re.compile(r"[0-9]+[A-Za-z]?[0-9]*[A-Za-z]?")  # also 12e5 and 20240131T235959Z
PLACEHOLDER = "[secret]"


class Span(NamedTuple):
    """Code points ``start`` (inclusive) to ``end`` (exclusive) of a text."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def known_forms(text: str) -> list[Span]:
    """Assigned credentials, access keys and long hexadecimal strings."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= ACCESS_KEY_CHARS]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def is_known_identifier(word: str) -> bool:
    """Digests, UUIDs and strings without letters."""
    if HEX_ONLY.fullmatch(word) and len(word) in DIGEST_CHARS or UUID.fullmatch(word):
        return True
    return not any(c.isalpha() for c in word)


def has_short_tokens(word: str, encoding) -> bool:
    return len(word) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(word))


def random_parts(run: str, encoding) -> Iterator[tuple[int, int]]:
    """Places of random strings that signs join to words or to harmless strings. Random
    neighbours are one string, as keys may contain signs."""
    groups: list[list[tuple[int, int]]] = [[]]
    for m in PART.finditer(run):
        if is_known_identifier(m[0]) or NUMBER.fullmatch(m[0]) or not has_short_tokens(m[0], encoding):
            groups.append([])
        else:
            groups[-1].append(m.span())
    for group in groups:
        if group and group[-1][1] - group[0][0] >= RUN_CHARS:
            yield group[0][0], group[-1][1]
        else:
            yield from ((a, b) for a, b in group if b - a >= KEY_CHARS and any(c.isdigit() for c in run[a:b]))


def random_strings(text: str, encoding, taken: list[Span]) -> Iterator[Span]:
    """Strings outside ``taken``, which is in order, that the vocabulary splits into very
    short tokens."""
    starts, reached = [s.start for s in taken], [0, *accumulate((s.end for s in taken), max)]

    def free(start: int, end: int) -> bool:
        # of all spans that begin before ``end``, does one reach past ``start``?
        return reached[bisect_left(starts, end)] <= start

    for m in RUN.finditer(text):
        run, at = m[0], m.start()
        if is_known_identifier(run) or len(run) < RUN_CHARS and not any(c.isdigit() for c in run):
            continue
        if len(run) >= RUN_CHARS and free(at, m.end()) and has_short_tokens(run, encoding):
            yield Span(at, 3, m.end())
        else:
            yield from (Span(at + a, 3, at + b) for a, b in random_parts(run, encoding) if free(at + a, at + b))


def find_secrets(text: str, encoding) -> list[Span]:
    """All spans of a text by their start, then by kind."""
    known = known_forms(text)
    return sorted([*known, *random_strings(text, encoding, known)])


def scan_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, the number of spans of each known form, and ``spans``: every span as
    ``kind:start:end``, with ``known_spans`` for the known forms alone.

    Null and empty texts have no spans. Repeated rows are scanned alike; columns other
    than ``doc_id`` and ``text`` are left out.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))

    def begin():
        encoding = load_encoding(ranks_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [find_secrets(text, encoding) for text in texts(batch, 1)]
            counts = [[sum(s.kind == kind for s in spans) for spans in found] for kind in range(3)]
            return record(
                doc_id=batch.column(0),
                n_assign=pa.array(counts[0], pa.int64()),
                n_access=pa.array(counts[1], pa.int64()),
                n_hex=pa.array(counts[2], pa.int64()),
                known_spans=pa.array([",".join(str(s) for s in spans if s.kind < 3) for spans in found], pa.string()),
                spans=pa.array([",".join(map(str, spans)) for spans in found], pa.string()),
            )

        return work

    schema = "doc_id long, n_assign long, n_access long, n_hex long, known_spans string, spans string"
    return map_slices(rows, "text", begin, schema)


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by a placeholder."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at : span.start], PLACEHOLDER]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def mask_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """All rows and columns of ``documents`` with the secrets in ``text`` masked. A column
    ``n_chars``, if there, gets the new length where the text changed."""
    at = documents.columns.index("text")
    length_at = documents.columns.index("n_chars") if "n_chars" in documents.columns else None

    def begin():
        encoding = load_encoding(ranks_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            old = batch.column(at).to_pylist()
            new = [mask(t, spans) if t and (spans := find_secrets(t, encoding)) else t for t in old]
            columns = list(batch.columns)
            columns[at] = pa.array(new, columns[at].type)
            if length_at is not None:
                lengths = columns[length_at].to_pylist()
                lengths = [n if a == b else len(b) for n, a, b in zip(lengths, old, new, strict=True)]
                columns[length_at] = pa.array(lengths, columns[length_at].type)
            return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        return work

    return map_slices(documents, "text", begin, StructType(documents.schema.fields))
