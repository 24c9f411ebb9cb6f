"""Token counts of a unigram tokenizer without building its tokens."""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartwise.llm.common import MEMO_WORDS, REMEMBERED, WORD_CUT, id_and_text, per_text

#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of the best-scoring segmentation of a text under a unigram vocabulary.

    An automaton lists the vocabulary pieces ending at each character; dynamic programming carries the best score and
    its number of pieces. Of equal scores the segmentation whose last piece starts first wins, as in unigram
    tokenizers. A character that is no piece itself costs the lowest score less 10; it counts as its UTF-8 bytes.
    Spaces become U+2581, with one before the text. An empty text has no tokens.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Words are counted one by one only if no piece continues past a word's end and sums of scores are never rounded.
        self.by_word = not any("▁" in piece.lstrip("▁") or score % 1 for piece, score in pieces)
        self.known: dict[str, int] = {}

    def best(self, word: str) -> int:
        scores, counts = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        odd = not self.single.issuperset(word)
        done = 0

        def close(end: int) -> None:
            """Offers unknown characters as pieces at all ends up to ``end``, after the vocabulary's own pieces."""
            nonlocal done
            while done < end:
                score = scores[done] + self.unknown
                if word[done] not in self.single and score > scores[done + 1]:
                    scores[done + 1], counts[done + 1] = score, counts[done] + len(word[done].encode("utf-8", "replace"))
                done += 1

        for last, (length, score) in self.matches.iter(word):
            if odd and done < last:
                close(last)
            start = last + 1 - length
            score += scores[start]
            if score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[start] + 1
        if odd:
            close(len(word))
        return counts[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        total = 0
        for word in WORD_CUT.split(text) if self.by_word else [text]:
            count = self.known.get(word)
            if count is None:
                if len(self.known) >= MEMO_WORDS:
                    self.known.clear()
                count = self.best("▁" + word.replace(" ", "▁"))
                if len(word) <= REMEMBERED:
                    self.known[word] = count
            total += count
        return total


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` for every row of ``docs``; repeated rows stay, null texts count as empty.

    ``model_path`` is a SentencePiece model file that every executor can read; its pieces and scores are the vocabulary.
    """
    def prepare():
        counter = PieceCounter(read_pieces(model_path))
        return lambda text: (counter(text),)

    made = id_and_text(docs).select("doc_id", per_text(prepare, "n_tokens long")("text").alias("made"))
    return made.select("doc_id", F.col("made.n_tokens").alias("n_tokens"))
