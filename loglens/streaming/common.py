"""Shared pieces of the streaming jobs: file-stream sources, per-batch writes
that are safe to repeat, and running a query until the input is drained.

Sources are Parquet files arriving in a folder (or matching a glob). Progress
and state live in a checkpoint folder, so a stopped job resumes where it was.

``foreachBatch`` sinks write each micro-batch to its own ``batch_id=N`` folder.
Spark replays a batch after a failure with the same input; a batch whose folder
is already committed (``_SUCCESS``) is skipped, and an unfinished one is written
again, so every batch lands exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loglens.session import new_run_dir
from loglens.sources.tables import SCHEMAS


def table_glob(log_dir: str, name: str) -> str:
    """The files of one log table in a folder: ``fw_log.parquet`` and any later
    parts named ``fw_log*.parquet``."""
    return f"{log_dir.rstrip('/')}/{name}*.parquet"


def log_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one log table's rows from Parquet files at ``source`` (a folder
    or glob), read in arrival order, with the table's declared schema."""
    # files count as new however much older they are than others, as in a backfill
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job keeps its checkpoint and output. Reusing a run
    folder resumes the job; a new one starts from the beginning."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "StreamRun":
        return StreamRun(new_run_dir(spark, job))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return _exists(spark, f"{batch_dir(root, batch_id)}/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch's rows to ``root/batch_id=N`` unless that batch is
    already committed; an unfinished earlier attempt of the same batch is replaced."""
    if batch_committed(df.sparkSession, root, batch_id):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batches under ``root`` with their ``batch_id``; empty before
    the first batch."""
    if not _exists(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(root)


def run_until_drained(writer: DataStreamWriter) -> None:
    """Processes everything available now (in as many batches as the source's
    limits give), then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
