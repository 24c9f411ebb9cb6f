"""The operators over a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``pages`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import (collocations, decontamination, license_scan, packing, personal_data, quality, simhash, token_counts, token_store, toxicity,
                           web_archive)
from chartwise.llm.common import read_documents, shared_path


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def _held_out(parts: int, remainder: int):
    """Whether a document's id, as text, falls in the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def documents_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.license_notices(read_documents(spark, folder))


def documents_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.benchmark_matches(read_documents(spark, folder), benchmark)


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    held_out = _held_out(3, 1)
    scores = toxicity.toxicity_scores(read_documents(spark, folder), _labels(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "segments")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data(read_documents(spark, folder))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    held_out = _held_out(5, 0)
    scores = quality.quality_scores(read_documents(spark, folder), _labels(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.token_counts(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packed_sequences(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def documents_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents' ids to a new store in the shared folder and reads every document back from it."""
    path = shared_path(spark, "token-store")
    token_store.write_token_store(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), path)
    return token_store.stored_documents(spark, path)


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(read_documents(spark, folder))


def documents_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations.collocations(read_documents(spark, folder))


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages to new web archives in the shared folder and reads every capture back from them."""
    path = shared_path(spark, "archive")
    web_archive.write_archive(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), path)
    return web_archive.archived_pages(spark, path)
