"""Corpus jobs over a folder of Parquet tables (``documents``, ``pages``, ``labels``,
``conversations``), with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import byte_tokens, collocations, dialogues, divergence, packing, quality, repeats, secrets, shards, similar, toxicity, warc
from loglens.session import new_run_dir

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never used for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, judged line by line."""
    documents = table(spark, folder, "documents")
    return quality.judge_documents(documents, quality.train_line_field(documents, table(spark, folder, "labels")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; ``held_out`` marks those not trained on."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_documents(documents, toxicity.train_toxic_words(documents, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document under a byte-level vocabulary, with their round trip."""
    return byte_tokens.token_digests(table(spark, folder, "documents"), vocabulary(BYTE_RANKS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the fewest training sequences of 4096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), vocabulary(WORD_TOKENIZER))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials or random strings that may be some."""
    found = secrets.scan_documents(table(spark, folder, "documents"), vocabulary(BYTE_RANKS))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return similar.near_duplicates(table(spark, folder, "documents"), new_run_dir(spark, "near_duplicates"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes in which equal texts stay together."""
    placed = shards.assign_shards(table(spark, folder, "documents"), new_run_dir(spark, "shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages as archives, with repeated payloads stored once."""
    return warc.archived_pages(table(spark, folder, "pages"), new_run_dir(spark, "archives"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once per speaker, with that speaker as the assistant."""
    return dialogues.rotate_perspectives(table(spark, folder, "conversations"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, as counts and digest."""
    cleaned = repeats.without_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    found = collocations.collocations(table(spark, folder, "documents"), new_run_dir(spark, "collocations"))
    return collocations.best_collocations(found).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources write unlike the others of their language, and by which terms."""
    return divergence.source_divergence(table(spark, folder, "documents"), new_run_dir(spark, "divergence"))
