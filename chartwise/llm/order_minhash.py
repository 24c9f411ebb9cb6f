"""Order MinHash fingerprints: signatures of texts that follow their edit distance, built from SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a k-mer, and bins of a signature as a power of two; each bin keeps its two smallest k-mers.
KMER_WORDS = 3
BIN_BITS = 6

# A k-mer is a long: its hash above its place in the text. No string holds 2^30 words.
_PLACE_BITS = 30
_PLACE = (1 << _PLACE_BITS) - 1


def _kmer(value: Column) -> Column:
    return F.shiftright(value, _PLACE_BITS)


def _placed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(_kmer(hashed), _PLACE_BITS).bitwiseOR(place)


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def with_signature(df: DataFrame, text: str, signature: str) -> DataFrame:
    """``df`` with the Order MinHash signature of column ``text`` as the new column ``signature`` (array of long).

    Each k-mer (three words in a row, fewer at the text's end) is numbered by its occurrence, so that repeated passages
    count. A hash deals the numbered k-mers to 64 bins. Each bin keeps its two smallest, in the order in which they stand in
    the text, and hashes them together: two texts agree in a bin if they share both k-mers in the same order. White space
    only separates words. A null, empty or blank text has an empty signature.

    The steps are separate columns, as each reads the array before it many times. All take time in proportion to the
    text's length, but for two sorts.
    """
    words, kmers, runs, numbered = (f"{signature}_{step}" for step in ("words", "kmers", "runs", "numbered"))
    # Three words hash as one value; words that are missing at the end are null, which the hash skips.
    df = df.withColumn(words, F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "), " "), ""))
    df = df.withColumn(kmers, F.sort_array(F.transform(words, lambda word, i: _placed(
        F.xxhash64(word, *(F.get(words, i + k) for k in range(1, KMER_WORDS))), i.cast("long")))))
    # Equal k-mers are neighbours now, in text order: a k-mer's number is its distance from the start of its run.
    last = F.size(kmers)
    df = df.withColumn(runs, F.filter(F.transform(kmers, lambda kmer, i: F.when(
        (i == 0) | (_kmer(kmer) != _kmer(F.get(kmers, i - 1))), i)), lambda start: start.isNotNull()))
    df = df.withColumn(numbered, F.sort_array(F.flatten(F.transform(runs, lambda start, i: F.transform(
        F.slice(kmers, start + 1, F.coalesce(F.get(runs, i + 1), last) - start),
        lambda kmer, number: _placed(F.xxhash64(_kmer(kmer), number), kmer.bitwiseAND(F.lit(_PLACE))))))))
    df = df.withColumn(numbered, F.filter(numbered, lambda kmer, i: (i < 2) | (_bin(kmer) != _bin(F.get(numbered, i - 2)))))

    def of_bin(kmer: Column, i: Column) -> Column:
        other = F.get(numbered, i + 1)
        other = F.when(_bin(other) == _bin(kmer), other)
        swapped = other.bitwiseAND(F.lit(_PLACE)) < kmer.bitwiseAND(F.lit(_PLACE))
        hashed = F.when(swapped, F.xxhash64(_kmer(other), _kmer(kmer))).otherwise(F.xxhash64(_kmer(kmer), _kmer(other)))
        first = (i == 0) | (_bin(kmer) != _bin(F.get(numbered, i - 1)))
        return F.when(first, (_bin(kmer) + (1 << BIN_BITS - 1)) * (1 << 24) + hashed.bitwiseAND(F.lit((1 << 24) - 1)))

    df = df.withColumn(signature, F.filter(F.transform(numbered, of_bin), lambda value: value.isNotNull()))
    return df.drop(words, kmers, runs, numbered)


def fingerprint(signature: Column | str) -> Column:
    """A signature as text: eight hexadecimal digits for each bin in use."""
    return F.array_join(F.transform(signature, lambda value: F.lpad(F.lower(F.hex(value)), 8, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """The part of the bins in which two signatures agree, 0 to 1. Two empty signatures are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)
