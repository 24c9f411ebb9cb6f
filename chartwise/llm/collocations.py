"""Phrases whose words stand together more often than chance, mined from documents with a sample's help."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm.common import mixed, saved, span_hashes

#: Share of the documents that propose phrases, and how often a phrase must stand there.
SAMPLE, SAMPLE_COUNT = 0.1, 2
#: Likely phrases are marked in a table of 2^24 bits, 2 MB whatever the corpus. Two phrases on one bit only cost work.
SLOT_BITS = 24
#: Bytes of text of one language that are counted at once, and phrases that a task returns at once.
_BLOCK, _ROWS = 1_000_000, 50_000
_PARTS = 16

# Bytes of a text: ASCII capitals become small letters, tabs spaces, and marks that end a piece line ends.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text, where its words start and end, and the number of each word's piece."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], (data != 32) & (data != 10), [False])).view(np.int8)))
    return data, edges[::2], edges[1::2], np.cumsum(data == 10, dtype=np.int32)[edges[::2]]


def _longer(hashes: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word, from those of the phrases and of all words."""
    with np.errstate(over="ignore"):
        return mixed(hashes[:-1] * _NEXT + single[len(single) - len(hashes) + 1:])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Marks:
    """A set of phrases as bits; None stands for all phrases."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = bits

    @classmethod
    def of(cls, phrases: DataFrame, longest: int) -> Marks:
        """Marks the ``phrase`` column of a table, whose phrases have up to ``longest`` words."""
        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, starts, ends, piece = _words("\n".join(batch.column(0).to_pylist()).encode())
                if len(starts):
                    words = np.bincount(piece)
                    hashes = single = span_hashes(data, starts, ends)
                    first = np.cumsum(words) - words
                    for n in range(1, longest + 1):
                        yield pa.RecordBatch.from_arrays([pa.array(_slots(hashes[first[words == n]]))], ["slot"])
                        hashes = _longer(hashes, single)

        found = phrases.select("phrase").mapInArrow(slots, "slot long").groupBy(F.shiftright("slot", 6).alias("at"))
        packed = found.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
        bits = np.zeros(1 << SLOT_BITS - 6, np.uint64)
        bits[packed["at"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def __or__(self, other: Marks) -> Marks:
        return Marks(self.bits | other.bits)

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(hashes), bool)
        slots = _slots(hashes)
        return (self.bits[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _blocks(text: bytes) -> Iterator[bytes]:
    """The text in blocks that end with a piece, with single spaces between words."""
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    at = 0
    while len(text) - at > _BLOCK:
        end = text.rfind(b"\n", at, at + _BLOCK)
        end = end if end >= 0 else text.find(b"\n", at + _BLOCK)
        if end < 0:
            break
        yield text[at:end]
        at = end + 1
    yield text[at:]


def block_counts(text: bytes, longest: int, likely: Marks, counted: Marks | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of a block by number of words: its bytes, where the phrases start and end there, and their counts.

    A phrase counts if both parts that lack one outer word are ``likely``, unless ``counted`` held both already. Single words
    only count while nothing is ``counted``.
    """
    data, starts, ends, piece = _words(text)
    if not len(starts):
        return
    single = hashes = span_hashes(data, starts, ends)
    for words in range(1, longest + 1):
        if words > 1:
            known = likely.marked(hashes)
            wanted = known[:-1] & known[1:] & (piece[:len(piece) - words + 1] == piece[words - 1:])
            if counted is not None:
                known = counted.marked(hashes)
                wanted &= ~(known[:-1] & known[1:])
            hashes = _longer(hashes, single)
        elif counted is None:
            wanted = np.ones(len(starts), bool)
        else:
            continue
        at = np.flatnonzero(wanted)
        _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
        yield data, starts[at[first]], ends[at[first] + words - 1], counts


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, after: bytes) -> pa.Array:
    """The byte ranges [start, end) of ``data``, each with ``after`` behind it, as strings."""
    lengths = ends - starts + len(after)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    text = data[np.minimum(at, len(data) - 1)]
    for k, byte in enumerate(after):
        text[offsets[1:] - len(after) + k] = byte
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))


def phrase_counts(docs: DataFrame, longest: int, likely: Marks, counted: Marks | None = None) -> DataFrame:
    """Exact counts over all of ``docs``: ``lang``, ``phrase``, ``words`` and ``n``; see ``block_counts`` for the phrases that count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def made(lang: str) -> Iterator[pa.RecordBatch]:
            sizes[lang] = 0
            for block in _blocks(b"\n".join(waiting.pop(lang))):
                for data, starts, ends, counts in block_counts(block, longest, likely, counted):
                    for at in range(0, len(starts), _ROWS):
                        rows = slice(at, at + _ROWS)
                        keys = _spans(data, starts[rows], ends[rows], f"\t{lang}".encode())
                        yield pa.RecordBatch.from_arrays([keys, pa.array(counts[rows], pa.int64())], ["key", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting[lang].append(text.as_py().encode().translate(_PLAIN))
                sizes[lang] += len(waiting[lang][-1])
                if sizes[lang] >= _BLOCK:
                    yield from made(lang)
        for lang in list(waiting):
            yield from made(lang)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))  # one short key makes small rows
    phrase = F.substring_index("key", "\t", 1)
    return counts.select(F.expr("substring(key, instr(key, '\t') + 1)").alias("lang"), phrase.alias("phrase"),
                         (F.length(phrase) - F.length(F.replace(phrase, F.lit(" "))) + 1).alias("words"), "n")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that stands ``least`` times or more in its language, with its exact count ``n``.

    Toivonen's method: a sample proposes phrases. A pass over all documents counts these and their border, the phrases that only
    the sample did not hold often enough though it did hold their parts. Frequent phrases of the border can be parts of further ones,
    which one more pass each counts, until a border holds none.
    """
    proposed = phrase_counts(docs.sample(SAMPLE, seed=1), longest - 1, Marks()).where(F.col("n") >= SAMPLE_COUNT)
    likely, counted, passes = Marks.of(proposed, longest - 1), None, None
    while True:
        found = saved(phrase_counts(docs, longest, likely, counted).where(F.col("n") >= least), "phrases")
        passes = found if passes is None else passes.unionAll(found)
        frequent = Marks.of(found.where(F.col("words") < longest), longest - 1)
        if not (frequent.bits & ~likely.bits).any():
            return passes
        likely, counted = likely | frequent, likely


def word_totals(docs: DataFrame) -> DataFrame:
    """The number of all words of each language, as ``lang`` and ``n``."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D.,;:!?]+"))
    return docs.groupBy(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).agg(F.sum(words).alias("n"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are runs of characters between spaces and tabs, with small ASCII letters; no phrase crosses ``.,;:!?`` or a line end. A
    phrase has 2 to ``longest`` words and stands ``a`` times, ``least`` or more, among the ``n`` words of its language. Cut after some
    word, its parts stand ``l`` and ``r`` times; the score is a million times a * a / (l * r), rounded down, for the cut where that is lowest
    (the first of equals). A phrase is left out if a longer frequent one around it stands ``covered_percent`` as often or more. Equal
    scores go by ``a``, then by the phrase's bytes. A null language is ``und``; null and empty texts have no words; repeated rows count
    each time. Counts may go up to 10^13.
    """
    counts = frequent_phrases(docs, least, longest)
    phrases = counts.where("words > 1")
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "words")
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    cuts = cuts.join(part.withColumnsRenamed({"part": "left", "part_n": "l"}), ["lang", "left"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "right", "part_n": "r"}), ["lang", "right"])
    score = F.expr("(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase inside a much longer one is also inside the one with a single word more, which is at least as frequent.
    around = phrases.where("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "n")
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks a whole language.
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(word_totals(docs), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
