"""Fingerprints from Lempel-Ziv phrases.

A compressor of the LZ78 family cuts a text into phrases, each the shortest stretch it has
not seen before. Texts that compress well together share phrases. The fingerprint keeps
the smallest hashes of a text's phrase set, from which the share of common phrases of any
two texts can be estimated without the texts.
"""

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loglens.llm.batches import map_slices, record, texts

KEPT_HASHES = 64
FACTOR, MASK = 1_000_003, (1 << 40) - 1  # products stay below 2**60, where Python is fast


def phrase_set(data: bytes) -> set[int]:
    """Hashes of the phrases that ``data`` is cut into from left to right."""
    seen: set[int] = set()
    add, phrase = seen.add, 0
    for byte in data:
        phrase = (phrase * FACTOR + byte + 1) & MASK
        if phrase not in seen:
            add(phrase)
            phrase = 0
    return seen


def fingerprint(text: str) -> str:
    """The smallest phrase hashes in ascending order, as base64 of big-endian 32-bit
    numbers; the empty text has an empty fingerprint."""
    found = phrase_set(text.encode())
    x = np.fromiter(found, np.uint64, len(found))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)
    return base64.b64encode(np.unique(x)[:KEPT_HASHES].astype(">u4").tobytes()).decode()


def likeness(a: str | None, b: str | None) -> float:
    """Estimated share of common phrases: of the smallest hashes of both texts together,
    how many belong to both. Two empty texts are alike; nulls count as empty."""
    x, y = (np.frombuffer(base64.b64decode(s or ""), ">u4") for s in (a, b))
    if not len(x) and not len(y):
        return 1.0
    values, counts = np.unique(np.concatenate([x, y]), return_counts=True)
    # beyond the last hash kept of a full fingerprint, membership is unknown
    size = min(len(values), KEPT_HASHES)
    return float((counts[:size] == 2).sum() / size)


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint under the given
    name. Other columns stay; null texts count as empty."""
    kept = [c for c in df.columns if c not in columns and c not in columns.values()]
    rows = df.select(*kept, *columns)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    schema += "".join(f", `{name}` string" for name in columns.values())

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = {c: batch.column(i) for i, c in enumerate(kept)}
        for i, name in enumerate(columns.values(), len(kept)):
            out[name] = pa.array(map(fingerprint, texts(batch, i)), pa.string())
        return record(**out)

    return map_slices(rows, next(iter(columns)), lambda: work, schema.removeprefix(", "))


def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def likeness_of(a: str, b: str) -> Column:
    """``likeness`` for two columns of fingerprints."""
    return F.pandas_udf(likenesses, DoubleType())(a, b)
