"""Near-duplicate documents by SimHash fingerprints within a few bits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, per_text, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Variants that a task lays out for one slice of the variant space, on average.
SLICE_VARIANTS = 2_000_000

_SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_STRETCH = 50_000


def simhash(text: str, size: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if over half of the shingles' XXH64 hashes have it. A text without words gives zero.

    Words are cut at ASCII white space, and A-Z become small letters.
    """
    words = text.encode("utf-8", "replace").translate(_SMALL).split()
    if not words:
        return 0
    line, n = b" ".join(words), max(len(words) - size + 1, 1)
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[min(size, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, n, _STRETCH):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[k:k + _STRETCH], ends[k:k + _STRETCH])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


class VariantSlices:
    """All 64-bit variants within ``radius`` flips of a fingerprint, cut into 2^``parts`` slices.

    The 64 positions form ``parts`` groups; a variant's slice is the parity of its bits in each group. Few flips change
    few parities, so a fingerprint's variants lie in few slices, and fingerprints that resemble each other still spread
    over many.
    """

    def __init__(self, parts: int, radius: int):
        self.groups = [sum(1 << b for b in range(64) if b % parts == g) for g in range(parts)] if parts else []
        by_change = defaultdict(list)
        for k in range(radius + 1):
            for flipped in combinations(range(64), k):
                change = 0
                for b in flipped if parts else ():
                    change ^= 1 << b % parts
                by_change[change].append(sum(1 << b for b in flipped))
        self.masks = {change: np.array(masks, np.uint64) for change, masks in by_change.items()}

    def slice_of(self, fingerprints: np.ndarray) -> np.ndarray:
        out = np.zeros(len(fingerprints), np.int64)
        for g, mask in enumerate(self.groups):
            out |= (np.bitwise_count(fingerprints & np.uint64(mask)) & 1).astype(np.int64) << g
        return out


def forest(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node that its links reach."""
    root = np.arange(n)
    while len(pairs):
        low, high = root[pairs].min(axis=1), root[pairs].max(axis=1)
        pairs = pairs[low != high]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
    return root


def _check_even(max_bits: int) -> None:
    if max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}: two fingerprints meet halfway")


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a`` > ``b`` that join all distinct ``fingerprint`` values (long) within ``max_bits`` bits of each other.

    Two fingerprints are that close just if they share a variant within half the distance of both. Each fingerprint
    goes to every slice of the variant space that holds variants of it; the slice's task lays these out, sorts them and
    joins neighbours with an equal variant. From each slice only a spanning forest comes back, so a large group of near
    copies gives no more links than it has members. ``max_bits`` is even.
    """
    _check_even(max_bits)
    radius = max_bits // 2
    n = fingerprints.count()
    per_fingerprint = sum(len(list(combinations(range(64), k))) for k in range(radius + 1))
    parts = min(32, max(4, int(np.ceil(np.log2(max(1, n * per_fingerprint / SLICE_VARIANTS))))))

    @F.pandas_udf("array<long>")
    def slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        space = VariantSlices(parts, radius)
        changes = np.array(list(space.masks), np.int64)
        for batch in batches:
            yield pd.Series(list(space.slice_of(batch.to_numpy().view(np.uint64))[:, None] ^ changes))

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        space, own = VariantSlices(parts, radius), np.sort(group["fingerprint"].to_numpy()).view(np.uint64)
        change, variants, owners = space.slice_of(own) ^ key[0], [], []
        for c in np.unique(change):
            at, masks = np.flatnonzero(change == c), space.masks[int(c)]
            variants.append((own[at][:, None] ^ masks).ravel())
            owners.append(np.repeat(at, len(masks)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variants)
        variants, owners = variants[order], owners[order]
        same = variants[1:] == variants[:-1]
        pairs = np.stack([owners[:-1][same], owners[1:][same]], axis=1)
        pairs = pairs[np.bitwise_count(own[pairs[:, 0]] ^ own[pairs[:, 1]]) <= max_bits]
        root = forest(pairs, len(own))
        joined, signed = np.flatnonzero(root != np.arange(len(own))), own.view(np.int64)
        return pd.DataFrame({"a": signed[joined], "b": signed[root[joined]]})

    return (fingerprints.select("fingerprint", F.explode(slices("fingerprint")).alias("slice"))
            .groupBy("slice").applyInPandas(linked, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``.

    Each round links all neighbours of a node, and the node, to the smallest of them: first for larger neighbours, then
    for smaller ones. Paths shrink by a constant factor or more each round, and no step collects a node's neighbours.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
        following = saved(small.where("a != b").distinct(), "links")
        if following.count() == links.count() and following.exceptAll(links).isEmpty():
            break
        links = following
    stars = links.groupBy("a").agg(F.min("b").alias("b"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(stars.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest doc_id that
    links reach. Null, empty and blank texts have the fingerprint zero and link like any other. Repeated rows stay. A row
    without doc_id takes part; a group of only such rows has no component_id. An odd ``max_bits`` is an error.
    """
    _check_even(max_bits)
    def prepare():
        return lambda text: (int(np.uint64(simhash(text, shingle_words)).astype(np.int64)),)

    hashed = id_and_text(docs).select("doc_id", per_text(prepare, "fingerprint long")("text").alias("made"))
    hashed = saved(hashed.select("doc_id", F.col("made.fingerprint").alias("fingerprint")), "fingerprints")
    groups = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    reached = saved(components(near_links(groups, max_bits)), "components")
    named = groups.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(lowest, "component").select("fingerprint", "component_id")
    return hashed.join(ids, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
