"""Packing documents into fixed-size training sequences.

Documents go to tiers by length, one tier for each context size. A long document first fills
whole windows of its own. What is left of it, and every shorter document, waits in its tier.
Windows are opened from the longest tier down, each as long as its tier's context size. A window
takes the longest waiting piece that still fits, from its own tier first and then from shorter
ones; what nothing fits is filled by cutting the next piece. So only the last window of a task
can hold padding. A task packs short stretches of its documents, each to its end before the next,
so sequences follow the order of the documents and keep their mixture of sources. Finished windows are dealt to step groups of equal count so that length and
attention cost (the sum of squared lengths) are nearly equal in each.

Each task packs the documents of its own partition, holding a bounded number of windows, so
no document is shuffled and a lost task is simply packed again.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from anonlytics.llm.tokenizing import tokenizer_of

WINDOW = 4096
TIERS = (512, 1024, 2048, 4096)
STEP_SEQUENCES = 8
# Windows' worth of tokens in a stretch of documents that is packed together.
STRETCH = 128
_SEQUENCES_PER_TASK = 1 << 32

PIECE_SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
                "sequence_id long, offset long, step_group long")


_ARROW = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                    for name, kind in (c.split() for c in PIECE_SCHEMA.split(", "))])


class _Piece:
    __slots__ = ("doc_id", "start", "ids", "doc_tokens", "length")

    def __init__(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens
        self.length = len(ids)

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return (_Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens),
                _Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens))


class _Tiers:
    """Waiting pieces by context-size tier, each tier sorted by length."""

    def __init__(self):
        self._tiers: list[list[_Piece]] = [[] for _ in TIERS]
        self.tokens = 0

    def add(self, piece: _Piece) -> None:
        bisect.insort(self._tiers[bisect.bisect_left(TIERS, piece.length)], piece, key=lambda p: p.length)
        self.tokens += piece.length

    def longest(self, fits: int = WINDOW) -> _Piece | None:
        """Take the longest waiting piece of at most ``fits`` tokens."""
        for tier in reversed(self._tiers[: bisect.bisect_left(TIERS, fits) + 1]):
            if at := bisect.bisect_right(tier, fits, key=lambda p: p.length):
                piece = tier.pop(at - 1)
                self.tokens -= piece.length
                return piece
        return None

    def fill(self, pieces: list[_Piece]) -> int:
        """Fill a window that holds ``pieces``, the first of which set its context size; return what stays free.

        An empty window gets the longest waiting piece first.
        """
        if not pieces:
            pieces.append(self.longest())
        gap = TIERS[bisect.bisect_left(TIERS, pieces[0].length)] - sum(p.length for p in pieces)
        while gap and (piece := self.longest(gap)):
            pieces.append(piece)
            gap -= piece.length
        if gap and (piece := self.longest()):
            head, rest = piece.cut(gap)
            pieces.append(head)
            self.add(rest)
            gap = 0
        return gap


def _numbered(windows: list[list[_Piece]], first: int) -> pa.RecordBatch:
    """Rows of finished windows, dealt to step groups forth and back by attention cost."""
    windows.sort(key=lambda w: -sum(p.length ** 2 for p in w))
    groups = -(-len(windows) // STEP_SEQUENCES)
    rows = []
    for rank, window in enumerate(windows):
        turn, place = divmod(rank, groups)
        group = first // STEP_SEQUENCES + (place if turn % 2 == 0 else groups - 1 - place)
        offset = 0
        for p in window:
            rows.append((p.doc_id, p.start, p.length, p.ids.tobytes(), p.doc_tokens, group * STEP_SEQUENCES + turn, offset, group))
            offset += p.length
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each document is its token
    ids followed by ``end_id``; a NULL text counts as empty, so it is one token. Repeated rows are
    packed as often as they occur, a NULL ``doc_id`` is kept, and an empty table gives no rows.
    Returns one row per piece: its document, where it starts there, its ids (unsigned 32-bit,
    little-endian), the document's length, its sequence, its offset there and the step group.
    """
    end = np.array([end_id], dtype="<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary)
        tiers, windows, begun, gathered = _Tiers(), [], [], 0
        number = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK

        def empty_tiers() -> None:
            """Pack all that waits; a window that is not full yet is the first to be filled next time."""
            nonlocal begun
            while tiers.tokens:
                if not tiers.fill(begun):
                    windows.append(begun)
                    begun = []

        def finished(count: int) -> pa.RecordBatch:
            nonlocal number, windows
            rows = _numbered(windows[:count], number)
            number += -(-count // STEP_SEQUENCES) * STEP_SEQUENCES
            windows = windows[count:]
            return rows

        for batch in batches:
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])):
                ids = np.append(text_ids, end)
                tokens = len(ids)
                last = (tokens - 1) // WINDOW * WINDOW
                for start in range(0, last, WINDOW):
                    windows.append([_Piece(doc_id, start, ids[start:start + WINDOW], tokens)])
                tiers.add(_Piece(doc_id, last, ids[last:], tokens))
                gathered += tokens
                if gathered >= STRETCH * WINDOW:
                    empty_tiers()
                    yield finished(len(windows) // STEP_SEQUENCES * STEP_SEQUENCES)
                    gathered = 0
        empty_tiers()
        if begun:
            windows.append(begun)
        if windows:
            yield finished(len(windows))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
