"""What the text operators share: reading documents, per-text Python work and tables kept in the shared folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.session import output_folder, saved_once

#: A single space between two visible characters. No word piece or pre-token of the supported tokenizers spans it.
WORD_CUT = re.compile(r" (?<=\S )(?=\S)")
#: Words kept by a worker's memo. About 120 MB; a full memo starts anew.
MEMO_WORDS = 700_000
#: Longer words, such as encoded files, are not remembered.
REMEMBERED = 40

# Bytes of a normalised text: ASCII capitals become small letters, ASCII punctuation and control bytes become spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash with an operator's own; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def per_text(prepare: Callable[[], Callable[[str], tuple]], columns: str) -> Callable[[str], Column]:
    """A column function that applies Python code to one text at a time, in Arrow batches.

    ``prepare`` runs once in each task and returns the function of a text, whose tuple fills ``columns``.
    """
    names = T.StructType.fromDDL(columns).fieldNames()

    @F.pandas_udf(columns)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = prepare()
        for texts in batches:
            made = [of_text(text) for text in texts]
            yield pd.DataFrame({name: [row[i] for row in made] for i, name in enumerate(names)})

    return apply


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that ``spark.checkpoint.dir`` names; only a local session can do without one."""
    return output_folder(spark, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there, so that a lost executor repeats no earlier step."""
    return saved_once(df, name)


def plain_words(text: str) -> list[bytes]:
    """Lower-case words of a text as UTF-8, without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_PLAIN).split()


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    with np.errstate(over="ignore"):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> np.uint64(29))


_POWERS = np.ones(1, np.uint64), np.ones(1, np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end) of ``data``, from one running sum.

    A range's polynomial is a difference of prefix sums, scaled back to the range's start; all arithmetic is modulo 2^64.
    """
    global _POWERS
    with np.errstate(over="ignore"):
        if len(_POWERS[0]) <= len(data):
            n = 2 * len(data) + 1024
            _POWERS = tuple(np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, x)))) for x in (_ODD, _ODD_INVERSE))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * _POWERS[1][starts])
