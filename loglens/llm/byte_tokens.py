"""Byte-level BPE: encoding texts to token ids and decoding ids to raw bytes.

The vocabulary is a local rank file (base64 token and rank per line) that every
executor can read. Ids travel as packed little-endian unsigned 32-bit integers in
a binary column, which needs a quarter of the memory of an array of longs and
hashes the same on every machine.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.batches import map_slices, record, texts

# split pattern that the rank files were made for
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 1 << 16
# A single space between two other characters always starts a new match of the
# split pattern, so encoding both sides apart gives the same ids.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_long(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive pieces of ``text``, each cut at the first safe place after ``size``
    characters. A stretch without a safe place stays whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Packed ids of ``text``; strings of special tokens count as ordinary text."""
    return b"".join(np.array(encoding.encode_ordinary(piece), "<u4").tobytes() for piece in split_long(text))


def encode_documents(
    documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row of ``documents``.

    Null and empty texts have no tokens. Repeated rows and null ids are kept as they
    are; other columns are left out, so their names cannot clash.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def begin():
        encoding = load_encoding(ranks_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [encode_text(encoding, text) for text in texts(batch, 1)]
            return record(
                doc_id=batch.column(0),
                n_tokens=pa.array([len(x) // 4 for x in ids], pa.int64()),
                token_ids=pa.array(ids, pa.binary()),
            )

        return work

    return map_slices(rows, "text", begin, "doc_id long, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded`` from the rows of ``encode_documents``;
    ``decoded`` holds raw bytes, since a cut token sequence need not be valid UTF-8.
    Null ids decode to no bytes."""
    rows = encoded.select("doc_id", "n_tokens", "token_ids")

    def begin():
        encoding = load_encoding(ranks_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            decoded = [
                encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch.column(2).to_pylist()
            ]
            return record(
                doc_id=batch.column(0),
                n_tokens=batch.column(1),
                token_ids=batch.column(2),
                decoded=pa.array(decoded, pa.binary()),
            )

        return work

    return map_slices(rows, "token_ids", begin, "doc_id long, n_tokens long, token_ids binary, decoded binary")


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its packed ids and of the bytes that
    the ids decode to, which shows a lossless round trip without storing either."""
    return decode_documents(encode_documents(documents, ranks_path), ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
