"""Token counts, packing and the token store against the tokenizers themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from chartwise.llm.common import shared_path
from chartwise.llm.encoding import TextEncoder
from chartwise.llm.packing import SumOfSquares, packed_sequences
from chartwise.llm.token_counts import PieceCounter, token_counts
from chartwise.llm.token_store import compressed, expanded, read_document, stored_documents, write_token_store
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def ids_of(path: str, text: str | None, end: int) -> np.ndarray:
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_word_by_word_encoding_equals_the_tokenizer(path):
    encode = TextEncoder(path)
    for text in ["", " ", "a  b", "\n\na b", "a \nb c", "x\n", "it's don't ' s", "a\tb \tc\n\td", "É a.. b!? c'd", "<|endoftext|> x", "a b　c",
                 "Ab\n Cd\nEf", "12a b3 4%%% D%%%", "a <|endoftext|> b", "<|startoftext|>", "x İ! İa? aİ.", "x" * 300 + "! " + "x" * 300, prose(3, 500)]:
        assert encode(text, 7).tolist() == ids_of(path, text, 7).tolist(), text


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_random_texts_have_the_tokenizers_own_ids(path):
    encode, tokenizer, pick = TextEncoder(path), Tokenizer.from_file(path), random.Random(8)
    parts = ["a", "B", "é", "e\u0301", "İ", "ß", "ǅ", "ﬁ", "ʼn", "K", "字", "กำ", "1", "²", "'s", "'", "!", "?!", "…", "_", "\u200d", "🙂", " ", " ", "  ", "\n", "\n\n", "\t", "<|endoftext|>", "<|end"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 9)))
        assert encode(text, 7).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7], repr(text)


def test_unigram_counts_equal_the_tokenizer():
    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0), ("c", -4.0), ("bc", -5.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    count = PieceCounter(pieces)
    for text in ["a", "ab", "abab", "ab abcab", "cabba  ab", "bcbcbc", "aaaa bbbb abab"]:
        assert count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).tokens), text
    assert count("") == 0
    assert count("aéa") == 1 + 2 + 1  # an unknown character counts as its bytes
    # Sums of these scores are rounded differently at different places of a text.
    pieces = [("▁", -0.1), ("a", -0.7), ("b", -0.1), ("ab", -0.8), ("▁a", -0.8), ("ba", -0.8), ("aba", -1.5), ("▁ab", -0.9)]
    tokenizer, count, pick = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0)), PieceCounter(pieces), random.Random(4)
    for _ in range(5000):
        text = "".join(pick.choice("ab ") for _ in range(pick.randrange(1, 30)))
        assert count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).tokens), text


def test_token_counts_keep_every_row(spark):
    rows = token_counts(documents(spark, ODD), os.path.join(FOLDER, "piece_bpe_32k.model")).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(i) for i, _ in ODD)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (1, 2)} == {0}


def test_pieces_cover_each_document_once(spark):
    texts = {i: text for i, (_, text) in enumerate(ODD)}
    rows = packed_sequences(documents(spark, list(texts.items())), WORDS, end_id=1, size=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids, at = ids_of(WORDS, text, 1), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at:at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        total = sum(n for _, n in spans)
        assert total <= 64 and total & (total - 1) == 0
    assert packed_sequences(documents(spark, []), WORDS).count() == 0


def test_pieces_go_where_squared_level_counts_are_least():
    random, levels, counts = np.random.default_rng(1), SumOfSquares(16), [0] * 17
    for n in random.integers(1, 16, 400).tolist():
        def after(level):
            new = counts[:]
            new[level] -= level > 0
            new[level + n] += 1
            return sum(c * c for c in new[1:16])
        best = min(after(h) for h in range(17 - n) if h == 0 or counts[h])
        levels.put("piece", n)
        counts = [0, *(len(levels.open[h]) for h in range(1, 16)), 0]
        assert sum(c * c for c in counts) == best


@pytest.mark.parametrize("ids", [[], [5], [3] * 1000, [1, 2] * 500, list(range(300)), np.random.default_rng(2).integers(0, 9, 5000).tolist()])
def test_grammar_round_trip(ids):
    ids = np.array(ids, np.uint32)
    grammar = compressed(ids, least=8)
    assert expanded(*grammar).tolist() == ids.tolist()
    for start, end in ((0, 1), (len(ids) // 3, len(ids) // 2), (len(ids), len(ids))):
        assert expanded(*grammar, start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("ids", [list(range(1000)) * 100, [3] * 5000, np.random.default_rng(3).zipf(1.3, 60_000).clip(max=5000).tolist()])
def test_no_frequent_pair_is_left(ids):
    *_, symbols = compressed(np.array(ids, np.uint32), least=32)
    counts, free = defaultdict(int), defaultdict(int)
    for i, pair in enumerate(zip(symbols.tolist(), symbols[1:].tolist())):
        if i >= free[pair]:  # without overlaps
            counts[pair] += 1
            free[pair] = i + 2
    assert max(counts.values(), default=0) < 32


def test_store_round_trip(spark):
    path = shared_path(spark, "store")
    write_token_store(documents(spark, ODD), BYTES, path)
    rows = sorted(stored_documents(spark, path).collect(), key=lambda r: r["start"])
    ordered = sorted(ODD, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    at = 0
    for r, (doc_id, text) in zip(rows, ordered, strict=True):
        ids = ids_of(BYTES, text, 2)
        assert tuple(r) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert read_document(spark, path, 7).tolist() == ids_of(BYTES, prose(2, 300), 2).tolist()
    assert read_document(spark, path, 77) is None
