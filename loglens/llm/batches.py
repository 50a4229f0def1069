"""Arrow batches of texts cut into slices of bounded size.

Spark sends a fixed number of rows per Arrow batch, however long the texts are.
The operators work slice by slice, so that the memory a task needs depends on
``SLICE_BYTES`` and the longest single text, not on how many long texts meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: int | str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive rows holding at most ``limit`` bytes in ``column``; a row
    that is longer by itself forms its own slice."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(
    df: DataFrame, column: str, begin: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """Apply a function to every slice of ``df``. ``begin`` runs once per task and
    returns that function, so it is the place to load models or vocabularies."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for batch in batches:
            for part in slices(batch, at):
                yield work(part)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: int | str) -> list[str]:
    """The texts of a slice; null counts as the empty text."""
    return ["" if t is None else t for t in batch.column(column).to_pylist()]


def record(**columns) -> pa.RecordBatch:
    """A batch from named columns (Arrow arrays, numpy arrays or lists)."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns.values()],
        names=list(columns),
    )
