"""Token ids of documents in files compressed by a grammar, with random access."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, mixed
from chartwise.llm.encoding import text_encoder

END_ID = 2
#: Ids that share one grammar, about.
SHARD_IDS = 1_000_000
#: A pair becomes a rule if it stands at least so often in the shard, counted without overlaps.
LEAST_COUNT = 32
_BUCKET_BITS, _SPREAD = 20, np.uint64(0x9E3779B97F4A7C15)

STORE_COLUMNS = ("part long, shard long, first_id long, last_id long, doc_ids array<long>, lengths array<long>, n_ids long, first_rule long, "
                 "rules binary, expansions binary, symbols binary")


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, "<u4").tobytes()


def frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that occur ``least`` times or more, most frequent first, their places in ``pairs``, and which pair stands there."""
    buckets = (pairs * _SPREAD >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    at = np.flatnonzero(np.bincount(buckets, minlength=1 << _BUCKET_BITS)[buckets] >= least)  # no frequent pair is in a smaller bucket
    which, values = pd.factorize(pairs[at])
    counts = np.bincount(which, minlength=len(values))
    order = np.lexsort((mixed(values), -counts))  # equal counts in mixed order, or long rising chains would settle one by one
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    n = int((counts >= least).sum())
    which = rank[which]
    return values[order[:n]], at[which < n], which[which < n]


def without_overlaps(places: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which pairs of symbols at ascending ``places`` remain if, by rising rank, each one takes its two symbols."""
    taken, waiting = np.zeros(len(places), bool), np.arange(len(places))
    while len(waiting):
        own, touching = rank[waiting], np.diff(places[waiting]) == 1
        first = np.ones(len(waiting), bool)
        first[1:] &= ~touching | (own[1:] < own[:-1])
        first[:-1] &= ~touching | (own[:-1] < own[1:])
        taken[waiting[first]] = True
        gone = first.copy()
        gone[1:] |= touching & first[:-1]
        gone[:-1] |= touching & first[1:]
        waiting = waiting[~gone]
    return taken


def compressed(ids: np.ndarray, least: int = LEAST_COUNT) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: frequent pairs of neighbours become new symbols, until no pair is frequent.

    Each round replaces all frequent pairs; where two overlap, the more frequent one goes first. A pair that overlaps leave
    with fewer than ``least`` places gets no rule in that round. Returns the first new symbol, the rules (two symbols each),
    the number of ids that each rule stands for, and the remaining symbols.
    """
    symbols = ids.astype(np.uint32)
    first = int(symbols.max(initial=0)) + 1
    rules, sizes = [np.zeros((0, 2), np.uint32)], np.ones(first, np.int64)
    at = np.arange(max(len(symbols) - 1, 0))  # where a frequent pair can stand
    while len(at):
        own = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        follows = np.flatnonzero((own[1:] == own[:-1]) & (at[1:] - at[:-1] == 1)) + 1
        index = np.arange(len(follows))
        run = np.maximum.accumulate(np.where(np.diff(follows, prepend=-1) > 1, index, 0))
        second = follows[(index - run) % 2 == 0]  # in a run of one symbol, every second place would overlap
        uncounted, at, own = at[second], np.delete(at, second), np.delete(own, second)
        pairs, places, rank = frequent_pairs(own, least)
        if not len(pairs):
            break
        places = at[places]
        taken = without_overlaps(places, rank)
        used = np.bincount(rank[taken], minlength=len(pairs)) >= least
        taken &= used[rank]
        replaced = places[taken]
        symbols[replaced] = len(sizes) + (np.cumsum(used) - 1)[rank[taken]]
        made = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules.append(made)
        sizes = np.concatenate((sizes, sizes[made].sum(axis=1)))
        keep = np.ones(len(symbols), bool)
        keep[replaced + 1] = False
        symbols, moved = symbols[keep], np.cumsum(keep) - 1
        # Other pairs only become rarer: what can be frequent now was so before or has a new symbol.
        open_places = np.zeros(len(symbols), bool)
        for near in (places, uncounted, replaced, np.maximum(replaced, 1) - 1):
            open_places[moved[near]] = True
        at = np.flatnonzero(open_places[:-1])
    return first, np.concatenate(rules), sizes[first:], symbols


def expanded(first: int, rules: np.ndarray, expansions: np.ndarray, symbols: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``end`` of a compressed shard; only the symbols that cover them are expanded."""
    parts = [np.arange(first, dtype=np.uint32)]  # each rule's ids, from those of its two symbols
    for left, right in rules.tolist():
        parts.append(np.concatenate([parts[x - first + 1] if x >= first else parts[0][x:x + 1] for x in (left, right)]))
    table = np.concatenate(parts)
    lengths = np.concatenate((np.ones(first, np.int64), expansions))
    places = np.cumsum(lengths) - lengths
    ends = np.cumsum(lengths[symbols])
    end = min(int(ends[-1]) if len(ends) else 0, end if end is not None else 1 << 62)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    symbols, ends = symbols[low:high], ends[low:high]
    own = lengths[symbols]
    before = int(ends[0] - own[0]) if len(ends) else 0
    at = np.repeat(places[symbols] - (ends - own), own) + np.arange(before, before + int(own.sum()))
    return table[at][start - before:end - before]


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Writes the ids of every row of ``docs``, each document followed by ``end_id``, in ascending doc_id order.

    The files are Parquet tables of shards: a shard holds whole documents (``doc_ids``, ``lengths``), its grammar (``rules``,
    ``expansions``) and its remaining ``symbols``. ``part`` and ``shard`` give the order. Null ids come first, equal ones are in
    the order of a hash of their texts; null and empty texts are just ``end_id``. An existing path is an error.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        doc_ids, waiting, n, shard = [], [], 0, 0

        def made() -> pd.DataFrame:
            first, rules, expansions, symbols = compressed(np.concatenate(waiting))
            known = [doc_id for doc_id in doc_ids if doc_id is not None]
            return pd.DataFrame([{
                "part": part, "shard": shard, "first_id": min(known, default=None), "last_id": max(known, default=None), "doc_ids": doc_ids, "lengths": [len(ids) for ids in waiting], "n_ids": n, "first_rule": first,
                "rules": _packed(rules), "expansions": _packed(expansions), "symbols": _packed(symbols)}])

        for batch in batches:
            for doc_id, missing, text in zip(batch["doc_id"], batch["missing"], batch["text"]):
                doc_ids.append(None if missing else doc_id)
                waiting.append(encode(text, end_id))
                n += len(waiting[-1])
                if n >= SHARD_IDS:
                    yield made()
                    doc_ids, waiting, n, shard = [], [], 0, shard + 1
        if waiting:
            yield made()

    rows = id_and_text(docs).select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("missing"), "text")
    order = [F.col("missing").desc(), "doc_id", F.xxhash64("text")]  # the hash spreads rows that share an id, or have none
    rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInPandas(write, STORE_COLUMNS).write.parquet(path)


def _grammar(row) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    rules, expansions, symbols = (np.frombuffer(row[c], "<u4") for c in ("rules", "expansions", "symbols"))
    return int(row["first_rule"]), rules.reshape(-1, 2), expansions.astype(np.int64), symbols


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from its shard alone; None if there is no such document."""
    row = spark.read.parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")) & F.array_contains("doc_ids", doc_id)).limit(1).toPandas()
    if row.empty:
        return None
    row = row.iloc[0]
    at = list(row["doc_ids"]).index(doc_id)
    start = int(sum(row["lengths"][:at]))
    return expanded(*_grammar(row), start, start + int(row["lengths"][at]))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Reads a store back: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32`` per document."""
    store = spark.read.parquet(path)
    # One row per shard, so the running sum over parts stays small; within a part it runs over the part's shards.
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("shard")
    starts = store.select("part", "shard", (F.sum("n_ids").over(in_part) - F.col("n_ids")).alias("shard_start"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                ids, ends = expanded(*_grammar(row)).astype("<u4"), np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pd.DataFrame({
                    "part": row["part"], "shard": row["shard"], "doc_id": pd.array(row["doc_ids"], "Int64"), "start": begins, "n_tokens": row["lengths"],
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)]})

    documents = store.mapInPandas(read, "part long, shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
