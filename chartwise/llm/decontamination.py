"""Finds benchmark items inside training documents."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, per_text, plain_words, span_hashes

#: Words of a shingle, and the part of an item's shingles that a document must hold.
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Items that are sent to every task at once, each of at most a few thousand characters.
ITEMS_PER_BLOCK = 20_000
#: Words of a document that are hashed at once.
_STRETCH = 200_000
_TABLE_BITS = np.uint64(44)


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return span_hashes(data, starts[: len(words) - size + 1], ends[size - 1:])


class ItemIndex:
    """Items by the number of their shingles, each with just as many minimal hashes as its size calls for.

    An item of n distinct shingles keeps its n - ceil(t n) + 1 smallest hashes (t: the containment sought). A document
    that holds t of the shingles lacks too few to miss them all, so looking up its own hashes finds every such item,
    however long the document is. Items of fewer than five words are one shingle of their own length.
    """

    def __init__(self, items: list[tuple[int, str]], containment: float):
        self.containment = containment
        self.items = []
        minima = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            size = min(SHINGLE_WORDS, len(words))
            shingles = {b" " + b" ".join(words[i:i + size]) + b" " for i in range(len(words) - size + 1)}
            hashes = np.unique(shingle_hashes(words, size))
            for h in hashes[: len(shingles) - int(np.ceil(containment * len(shingles) - 1e-9)) + 1]:
                minima[size][int(h)].append(len(self.items))
            self.items.append((item_id, sorted(shingles)))
        self.parts = []
        for size, by_hash in minima.items():
            table = np.zeros(1 << 20, bool)
            table[np.fromiter(by_hash, np.uint64) >> _TABLE_BITS] = True
            self.parts.append((size, table, dict(by_hash)))

    def search(self, text: str) -> tuple[list[dict]]:
        words, near = plain_words(text), set()
        for size, table, by_hash in self.parts:
            for k in range(0, len(words), _STRETCH):
                hashes = shingle_hashes(words[k:k + _STRETCH + size - 1], size)
                for h in hashes[table[hashes >> _TABLE_BITS]].tolist():
                    near.update(by_hash.get(h, ()))
        found, plain = [], b" " + b" ".join(words) + b" " if near else b""
        for i in sorted(near):
            item_id, shingles = self.items[i]
            part = sum(shingle in plain for shingle in shingles) / len(shingles)
            if part >= self.containment:
                found.append({"item_id": item_id, "containment": part, "n_shingles": len(shingles)})
        return (found,)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item whose word shingles it holds to ``containment`` or more.

    Returns ``doc_id``, ``item_id``, ``containment`` (exact, of the item's distinct shingles) and ``n_shingles``, one row
    for each document row and item row. Case and ASCII punctuation don't count. Null texts and texts without words match
    nothing. The items go to the tasks in blocks of a bounded number; each block is one pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where("text is not null")
    n_blocks = -(-items.count() // ITEMS_PER_BLOCK) or 1
    documents = id_and_text(docs)
    passes = []
    for block in range(n_blocks):
        index = spark.sparkContext.broadcast([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()])
        search = per_text(lambda index=index: ItemIndex(index.value, containment).search,
                          "items array<struct<item_id long, containment double, n_shingles long>>")
        passes.append(documents.select("doc_id", search("text").alias("made"))
                      .select("doc_id", F.explode("made.items").alias("item")).select("doc_id", "item.*"))
    return reduce(DataFrame.unionAll, passes)
