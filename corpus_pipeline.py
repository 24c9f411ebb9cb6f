"""Turns raw documents into packed training sequences: five stages, each on what the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.common import read_documents, saved
from chartwise.llm.decontamination import benchmark_matches
from chartwise.llm.packing import packed_sequences
from chartwise.llm.personal_data import without_personal_data
from chartwise.llm.queries import tokenizer_file
from chartwise.llm.simhash import near_duplicates
from chartwise.llm.toxicity import toxicity_scores

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_ROW_BITS = 36


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The columns of documents and each row's own ``row_key``, as a doc_id can be null or stand for several texts.

    The key is the row's place in its Parquet file and the file's number, which every later read finds again. Rows that don't
    come straight from files are written first.
    """
    try:
        placed = docs.select(*COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return with_row_keys(saved(docs.select(*COLUMNS), "documents"))
    files = docs.select(F.col("_metadata.file_path").alias("file")).distinct()
    files = files.withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long"))
    placed = placed.join(F.broadcast(files), "file")  # one row for each file
    return placed.select(*COLUMNS, F.shiftleft("number", _ROW_BITS).bitwiseOR(F.col("place")).alias("row_key"))


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    docs = with_row_keys(docs)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = docs.select("doc_id", "row_key").join(labels, "doc_id").select(F.col("row_key").alias("doc_id"), "toxic")
    toxic = toxicity_scores(_by_row(docs), labels).where("predicted = 1").select(F.col("doc_id").alias("row_key"))
    return docs.join(toxic, "row_key", "left_anti").select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the first by file and place."""
    docs = with_row_keys(docs)
    kept = near_duplicates(_by_row(docs)).where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return docs.join(kept, "row_key", "left_semi").select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    docs = with_row_keys(docs)
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaked = benchmark_matches(_by_row(docs), benchmark).select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(leaked, "row_key", "left_anti").select(*COLUMNS)


def with_masked_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", without_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the token ids into training sequences."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_masked_identifiers),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the documents; each result is written to the shared folder and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
