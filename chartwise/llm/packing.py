"""Packs the token ids of documents into training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chartwise.llm.common import id_and_text
from chartwise.llm.encoding import text_encoder

SEQUENCE = 2048
END_ID = 1
#: Pieces that a task returns at once.
_ROWS = 20_000

_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class SumOfSquares:
    """Online packing by fill levels.

    A piece goes to the level where the sum of squared level counts becomes smallest. With c(h) windows filled to level h,
    moving one from h to h + n changes that sum by 2 c(h + n) + 1 and 1 - 2 c(h); a full window no longer counts, and a new
    one comes from level 0 for nothing. Of equal changes the fullest window wins. A window is a list of pieces.
    """

    def __init__(self, size: int = SEQUENCE):
        self.size = size
        self.open: list[list[list]] = [[] for _ in range(size)]
        self.gained = np.ones(size + 1, np.int64)
        self.gained[size] = 0
        self.lost = np.full(size + 1, 1 << 40)
        self.lost[0] = 0

    def _count(self, level: int) -> None:
        n = len(self.open[level])
        self.gained[level], self.lost[level] = 2 * n + 1, 1 - 2 * n if n else 1 << 40

    def put(self, piece, length: int) -> list | None:
        """Places a piece shorter than the window; returns the window if that fills it."""
        highest = self.size - length
        level = highest - int(np.argmin((self.gained[length:] + self.lost[:highest + 1])[::-1]))
        window = self.open[level].pop() if level else []
        if level:
            self._count(level)
        window.append(piece)
        if level == highest:
            return window
        self.open[level + length].append(window)
        self._count(level + length)
        return None

    def rest(self) -> list[tuple[int, list]]:
        """The windows still open, as (level, window), fullest first."""
        return [(level, window) for level in range(self.size - 1, 0, -1) for window in self.open[level]]


def filled_up(windows: list[tuple[int, list[tuple]]], size: int) -> Iterator[list[tuple]]:
    """Cuts the pieces of the emptiest windows to fill the fullest ones; the last one ends in powers of two.

    Pieces are (document, start, end). At most one window is left that isn't full, and it becomes sequences whose
    lengths are powers of two, so nothing is padded.
    """
    windows, spare, at = windows[:], [], 0
    while at < len(windows):
        level, window = windows[at]
        at += 1
        while level < size and (spare or at < len(windows)):
            if not spare:
                spare = windows.pop()[1]
            document, start, end = spare.pop()
            n = min(end - start, size - level)
            window.append((document, start, start + n))
            level += n
            if start + n < end:
                spare.append((document, start + n, end))
        if level == size:
            yield window
        else:
            spare = window
    while spare:
        total = sum(end - start for _, start, end in spare)
        left, window = 1 << min(total, size).bit_length() - 1, []
        while left:
            document, start, end = spare.pop()
            n = min(end - start, left)
            window.append((document, start, start + n))
            left -= n
            if start + n < end:
                spare.append((document, start + n, end))
        yield window


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, size: int = SEQUENCE) -> DataFrame:
    """Packs every row of ``docs`` into sequences of at most ``size`` ids; returns one row for each piece of a document.

    A document is its ids and ``end_id``. It fills whole windows first; its rest is placed by ``SumOfSquares``. Columns:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each task packs its own rows, so nothing is shuffled and a repeated task packs alike; no
    sequence needs padding, as those shorter than ``size`` have a power of two as their length. Null and empty texts are
    just ``end_id``. Repeated rows are packed each by itself. ``tokenizer_path`` is a file that every executor can read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, levels = text_encoder(tokenizer_path), SumOfSquares(size)
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def write(window: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for (doc_id, n_tokens, first, ids), start, end in window:
                crc = zlib.crc32(ids[start - first:end - first].tobytes())
                rows.append((doc_id, start, end - start, crc, n_tokens, sequence, offset))
                offset += end - start
            sequence += 1

        def made() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * 7
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py(), end_id)
                n, rest = len(ids), len(ids) % size
                for start in range(0, n - rest, size):
                    write([((doc_id, n, 0, ids), start, start + size)])
                if rest:
                    own = (doc_id, n, n - rest, ids[n - rest:].copy())
                    if window := levels.put((own, n - rest, n), rest):
                        write(window)
                if len(rows) >= _ROWS:
                    yield made()
        for window in filled_up(levels.rest(), size):
            write(window)
            if len(rows) >= _ROWS:
                yield made()
        yield made()

    names = [column.split()[0] for column in _COLUMNS.split(", ")]
    return id_and_text(docs).mapInArrow(pack, _COLUMNS)
