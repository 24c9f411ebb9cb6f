"""Token ids of texts with a remembered encoding for each word."""

from __future__ import annotations

import os
import re
import struct
from functools import cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

from chartwise.llm.common import MEMO_WORDS, REMEMBERED, WORD_CUT

#: Also before a single line end between two visible characters, which stays with the word after it.
_CUT = re.compile(WORD_CUT.pattern + r"|(?=\n\S)(?<=\S)")


def words_of(text: str) -> list[str]:
    """The text cut at each single space, and before each single line end, that stands between visible characters."""
    words = text.replace("\n", " \n").split(" ")
    return _CUT.split(text) if "" in words or "\n" in words else words


class WordIds(dict):
    """Packed ids of words, each with the space before it; a word that starts with a line end has no space.

    Unknown words are encoded when first asked for. Marks after letters are a pre-token of their own, and ASCII letters
    go to the tokenizer's model at once, in the form that its earlier steps give them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.marks = tokenizer, tokenizer.model, {}
        normalised = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        #: Letters that get a mark of their own when they are normalised, which is then no letter.
        self.uneven = frozenset(c for c in map(chr, range(128, 0x110000)) if c.isalpha() and not normalised(c).isalpha())
        plain = normalised(" A")
        (form, _), = tokenizer.pre_tokenizer.pre_tokenize_str(plain)
        self.before, self.lower = form[:-1], form[-1] == "a"

    def packed(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if not letters.isalpha() or not self.uneven.isdisjoint(letters):
            ids = self.packed(word if word[:1] == "\n" else " " + word)
        elif len(letters) < len(word):
            mark = word[len(letters):]
            marks = self.marks.get(mark) or self.packed(mark)
            if len(mark) <= REMEMBERED:
                self.marks[mark] = marks
            ids = self[letters] + marks
        elif letters.isascii():
            tokens = self.model.tokenize(self.before + (letters.lower() if self.lower else letters))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = self.packed(" " + word)
        if len(word) <= REMEMBERED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, word by word.

    Valid for tokenizers whose pre-tokens end before a single space or line end between two visible characters, as
    byte-level and word-end BPE do: a text's ids are then those of its words in order. A text that holds the string of an added
    token, such as an end mark, is encoded whole and gets that token's id, as the tokenizer does it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # single words hold no added token, and needn't be searched for one
        self.words = WordIds(tokenizer)
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str, end_id: int) -> np.ndarray:
        """The text's ids and then ``end_id``, as little-endian unsigned 32-bit integers."""
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
            self.words.marks.clear()
        if any(token in text for token in self.added):
            self.words.tokenizer.encode_special_tokens = False
            ids = self.words.packed(text) + struct.pack("<I", end_id)
            self.words.tokenizer.encode_special_tokens = True
            return np.frombuffer(ids, "<u4")
        first, *words = words_of(text)
        return np.frombuffer(b"".join((self.words.packed(first), *map(self.words.__getitem__, words), struct.pack("<I", end_id))), "<u4")


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and worker process, so that later tasks know the words of earlier ones."""
    return TextEncoder(path)
